"""Payload sniffing: is a held or fetched head really an HTML page, or a broken ZIP?"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry import vocab


def head_text(head: Column, n: int = vocab.SNIFF_BYTES) -> Column:
    """The first ``n`` bytes read as ISO-8859-1 (every byte maps to one character); NULL is empty."""
    h = F.coalesce(head, F.expr("X''"))
    return F.decode(F.substring(h, 1, n), "ISO-8859-1")


def is_html(head: Column, name: Column) -> Column:
    """The head contains ``<html`` or ``<!doctype`` in any case, or a ``.xml`` file does not start with ``<``."""
    low = F.lower(head_text(head))
    xml_bad = F.coalesce(name, F.lit("")).endswith(".xml") & ~head_text(head, 1).startswith("<")
    return low.contains("<html") | low.contains("<!doctype") | xml_bad


def bad_zip(head: Column, name: Column) -> Column:
    """A ``.zip`` file whose head does not start with ``PK`` (suffix test is case-sensitive)."""
    return F.coalesce(name, F.lit("")).endswith(".zip") & ~head_text(head, 2).startswith("PK")


def last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)
