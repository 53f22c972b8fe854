"""Text helpers that keep receipt parsing inside Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's trim() sees it: ASCII space characters, the
# vertical tab, NEL, every Unicode separator (Zs, Zl, Zp) and the byte-order mark.
WS_CLASS = r"[\s\x{0B}\x{85}\p{Z}\x{FEFF}]"

# Longest decimal-number prefix, as parseFloat reads it after trimming.
FLOAT_PREFIX = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

# Leading integer, as parseInt(text, 10) reads it (white space, sign, digits).
INT_PREFIX = r"^" + WS_CLASS + r"*([+-]?[0-9]+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space, newlines and Unicode spaces."""
    return F.regexp_replace(_col(c), r"^" + WS_CLASS + r"+|" + WS_CLASS + r"+$", "")


def leading_float(c: str | Column) -> Column:
    """Double from the longest numeric prefix of the trimmed text, else NULL."""
    m = F.regexp_extract(trim_ws(c), FLOAT_PREFIX, 0)
    return F.when(m != "", m.try_cast("double"))


def leading_int(c: str | Column) -> Column:
    """Integer from the leading digits (after white space and sign), else NULL."""
    m = F.regexp_extract(_col(c), INT_PREFIX, 1)
    return F.when(m != "", m.try_cast("int"))
