"""Column expressions used by the operators: names, numbers and rounding."""

from panelatlas.functions.names import clean_name, strip_whitespace
from panelatlas.functions.numbers import (
    decimal_text,
    is_missing_token,
    parse_decimal,
    round_export,
    round_trend,
)

__all__ = [
    "clean_name",
    "decimal_text",
    "is_missing_token",
    "parse_decimal",
    "round_export",
    "round_trend",
    "strip_whitespace",
]
