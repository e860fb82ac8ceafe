"""Column expressions shared by the operators: money, keys, dates and text."""

from tillroll.functions.money import merge_money_parts, money_parts, money_total, round_money
from tillroll.functions.text import (
    date_format_class,
    dmy_date,
    four_digit_year,
    is_blank,
    strip_line_breaks_expr,
    valid_key,
    year_token,
)

__all__ = [
    "date_format_class",
    "dmy_date",
    "four_digit_year",
    "is_blank",
    "merge_money_parts",
    "money_parts",
    "money_total",
    "round_money",
    "strip_line_breaks_expr",
    "valid_key",
    "year_token",
]
