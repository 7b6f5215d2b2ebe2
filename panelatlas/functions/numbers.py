"""Number parsing, decimal text and the two rounding rules of the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelatlas.functions.names import strip_whitespace

# A plain decimal number: optional sign, digits with an optional point and
# fraction or a point and digits, then an optional exponent.
PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
# Texts that spreadsheets and CSV writers use for "no value" (compared after
# trimming, ignoring case).
MISSING_TOKENS = ("-", "na", "n/a", "nan", "null", "none")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: str | Column) -> Column:
    """Indicator text as a double, or null when it is not a plain decimal.

    Surrounding white space is ignored; ``'-'``, ``''``, ``'NA'``, ``'NaN'``,
    ``'inf'``, Java literals like ``'1d'`` and decimal commas like ``'67,89'``
    give null. The result is never NaN.
    """

    def number(t: Column) -> Column:
        return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))

    # Most texts are plain as they stand; white space is only looked for in the others.
    return F.coalesce(number(_col(c)), number(strip_whitespace(c)))


def is_missing_token(c: str | Column) -> Column:
    """True when the text is empty or a missing-value token after trimming."""
    t = F.lower(strip_whitespace(c))
    return (t == "") | t.isin(*MISSING_TOKENS)


def decimal_text(c: str | Column) -> Column:
    """Shortest decimal text that reads back as the same double.

    Always plain notation with at least one digit after the point:
    70.5 gives ``'70.5'``, 70 gives ``'70.0'``, 1e7 gives ``'10000000.0'``.
    Null stays null.
    """
    s = _col(c).cast("string")
    # Java prints magnitudes outside [1e-3, 1e7) as d.dddE±n; shift the point.
    mant = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = exp + 1
    n = F.length(digits)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."),
                            digits.substr(point + 1, n - point)))
    )
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.when(s.contains("E"), F.concat(sign, plain)).otherwise(s)


def round_export(c: str | Column) -> Column:
    """Round to two decimals from the exact binary value, halves to even.

    2.675 gives 2.67 because the double 2.675 lies just below the tie; 0.125
    gives 0.12. This is how the exports round means, latest values and
    national figures. Null stays null.
    """
    return F.call_function("format_number", _col(c), F.lit("0.00")).try_cast("double")


def round_trend(c: str | Column) -> Column:
    """Trend rounding: scale by 100 in double, round half to even, unscale.

    2.675 gives 2.68 and 0.015 gives 0.02, unlike :func:`round_export`.
    """
    return F.rint(_col(c) * 100) / 100
