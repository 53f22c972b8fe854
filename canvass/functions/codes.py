"""Contest and precinct code handling.

Codes are text and their leading zeros matter. Feeds often drop the zeros, so
codes are padded on the left to eight characters before they are compared.
Longer codes are never cut: cutting could merge two distinct precincts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_WIDTH = 8

# Contest categories, keyed by the first three characters of the contest code,
# in their fixed display order (the position in this list is display_order).
CATEGORIES: list[tuple[str, str]] = [
    ("003", "Senator"),
    ("011", "Party List"),
    ("004", "Governor"),
    ("005", "Vice Governor"),
    ("007", "House of Reps"),
    ("006", "Provincial Board"),
    ("008", "Mayor"),
    ("009", "Vice Mayor"),
    ("010", "Councilor"),
    ("012", "BARMM Party Rep"),
    ("014", "BARMM Parliament"),
]

UNKNOWN_CATEGORY = "Unknown"

# Prefixes of the two nationwide contests (senate and party list).
NATIONAL_PREFIXES = ("003", "011")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c: str | Column, width: int = CODE_WIDTH) -> Column:
    """Left-pad a code with zeros to ``width``; longer codes pass unchanged.

    ``lpad`` alone would truncate longer input, hence the length guard.
    NULL stays NULL.
    """
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def category_of(code: str | Column) -> Column:
    """Display category for a contest code, ``Unknown`` when no prefix matches."""
    prefix = F.substring(_col(code), 1, 3)
    expr = None
    for p, name in CATEGORIES:
        expr = (F.when(prefix == p, F.lit(name)) if expr is None
                else expr.when(prefix == p, F.lit(name)))
    return expr.otherwise(F.lit(UNKNOWN_CATEGORY))


def display_order_of(code: str | Column) -> Column:
    """1-based display position of the code's category; NULL for Unknown."""
    prefix = F.substring(_col(code), 1, 3)
    expr = None
    for i, (p, _) in enumerate(CATEGORIES, start=1):
        expr = (F.when(prefix == p, F.lit(i)) if expr is None
                else expr.when(prefix == p, F.lit(i)))
    return expr.otherwise(F.lit(None).cast("int"))


def is_national(code: str | Column) -> Column:
    return F.substring(_col(code), 1, 3).isin(*NATIONAL_PREFIXES)


def normalize_contest_arg(contest: str | None) -> str | None:
    """Validate a contest argument: digits only, compared numerically.

    Returns the code without leading zeros (``'0'`` for all zeros), or None
    for an empty argument. Raises ``ValueError`` for non-digit input.
    """
    if contest is None or contest == "":
        return None
    text = str(contest)
    if not text.isdigit() or not text.isascii():
        raise ValueError(f"contest must be digits, got {contest!r}")
    return text.lstrip("0") or "0"


def numeric_code_equals(code: str | Column, stripped: str) -> Column:
    """True where an all-digit ``code`` equals ``stripped`` numerically.

    Works on the text so arbitrarily long codes compare exactly, and stays a
    deterministic expression of the column, so it prunes partitions when the
    column is a partition column.
    """
    c = _col(code)
    return c.rlike(r"^[0-9]+$") & (F.regexp_replace(c, r"^0+(?=.)", "") == F.lit(stripped))
