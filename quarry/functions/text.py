"""Text cleaning expressions with the semantics of Python's ``str`` methods."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
WHITE_SPACE = "".join(c for c in map(chr, range(0x10000)) if c.isspace())


def py_strip(c: Column) -> Column:
    """Strip white space at both ends, Unicode-aware (Python ``str.strip()``).

    A pattern would be tried at every character of a long text, trimming only looks at the ends.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def split_strip(c: Column, sep: str = ";") -> Column:
    """Split on ``sep``, strip each piece and drop blank pieces, keeping order and repeats."""
    pieces = F.split(F.coalesce(c, F.lit("")), sep, -1)
    return F.filter(F.transform(pieces, py_strip), lambda x: x != "")


def strip_join(arr: Column, sep: str) -> Column:
    """Strip every element, drop blanks and join the rest with ``sep``."""
    kept = F.filter(F.transform(F.coalesce(arr, F.array()), py_strip), lambda x: x != "")
    return F.array_join(kept, sep)


def _unicode_digits() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


# Every non-ASCII Unicode decimal digit and its ASCII equivalent, built from
# the Unicode database rather than written out.
UNICODE_DIGITS_FROM, UNICODE_DIGITS_TO = _unicode_digits()


def ascii_digits(c: Column) -> Column:
    """Replace Unicode decimal digits by ASCII ones, so integers parse like Python's ``int``."""
    return F.translate(c, UNICODE_DIGITS_FROM, UNICODE_DIGITS_TO)


def parse_int(c: Column) -> Column:
    """Python ``int(s.strip())`` semantics: NULL where that would raise."""
    s = ascii_digits(py_strip(c))
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))
