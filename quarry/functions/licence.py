"""Licence expressions: the open-licence test and the canonical licence name."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.text import py_strip


def is_open_license(c: Column, markers: list[str] | None = None) -> Column:
    """True when the lower-cased licence contains any open marker; NULL or ``''`` is closed."""
    markers = markers or vocab.OPEN_LICENSE_MARKERS
    pattern = "|".join(re.escape(m) for m in markers)
    return F.lower(F.coalesce(c, F.lit(""))).rlike(pattern)


# Creative Commons variants tested in order; the first one found names the licence.
_CC_VARIANTS = ["cc by-nc-nd", "cc by-nc-sa", "cc by-nc", "cc by-nd", "cc by-sa"]


def normalize_license(c: Column) -> Column:
    """Canonical licence name (CC0, CC BY 4.0, ODbL, ...); unknown texts are returned unchanged.

    The Creative Commons family carries the first ``digits.digits`` version found
    in the text, so ``CC-BY-NC-4.0`` becomes ``CC BY 4.0``.
    """
    s = F.lower(py_strip(c))
    ver = F.regexp_extract(s, r"(?U)(\d+\.\d+)", 1)
    v = F.when(ver != "", F.concat(F.lit(" "), ver)).otherwise(F.lit(""))
    expr = F.when(s.contains("cc0") | s.contains("public domain"), F.lit("CC0"))
    for name in _CC_VARIANTS:
        expr = expr.when(s.contains(name), F.concat(F.lit(name.upper()), v))
    expr = (
        expr.when(s.contains("cc by") | s.contains("cc-by"), F.concat(F.lit("CC BY"), v))
        .when(s.contains("odbl"), F.lit("ODbL"))
        .when(s.contains("odc-by"), F.lit("ODC-By"))
        .when(s.contains("pddl"), F.lit("PDDL"))
        .otherwise(c)
    )
    return F.when(c.isNotNull(), expr)
