"""Column expressions shared by the operators (codes, text, time)."""

from canvass.functions.codes import (
    CATEGORIES,
    category_of,
    display_order_of,
    numeric_code_equals,
    pad_code,
)
from canvass.functions.text import (
    leading_float,
    leading_int,
    trim_ws,
)

__all__ = [
    "CATEGORIES",
    "category_of",
    "display_order_of",
    "numeric_code_equals",
    "pad_code",
    "leading_float",
    "leading_int",
    "trim_ws",
]
