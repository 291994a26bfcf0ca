"""Text comparison and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shop text keys (emails, game names, categories) compare ignoring case and
# accents but not white space.
KEY_COLLATION = "UNICODE_CI_AI"

_WS = r"[\s\p{Z}\x{FEFF}]"


def ci_ai(col: Column) -> Column:
    """The value under the case- and accent-insensitive collation, for joins,
    grouping and equality."""
    return F.collate(col, KEY_COLLATION)


def utrim(col: Column) -> Column:
    """Trim white space of any kind, tabs and no-break spaces included."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def blank_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def day_first(date_col: Column) -> Column:
    """dd/MM/yyyy, empty text for a missing date."""
    return blank_if_null(F.date_format(date_col, "dd/MM/yyyy"))


def two_decimals(x: Column) -> Column:
    """Exactly two decimals, rounded from the exact binary value with ties to
    even, no thousands separator."""
    return F.call_function("format_number", x, F.lit("0.00"))


def round_cents_half_away(x: Column) -> Column:
    """Round a double to cents from its exact binary value, an exact half going
    away from zero, as a browser's ``toFixed(2)`` does.

    A double lies exactly halfway between two cents only when eight times it
    is an odd integer; every other value is rounded to nearest by
    ``format_number``, which works on the exact binary value.
    """
    eight = x * F.lit(8.0)
    tie = (eight == F.floor(eight)) & (F.pmod(F.floor(eight), F.lit(2)) == 1)
    away = F.signum(x) * (F.floor(F.abs(x) * F.lit(100.0)) + F.lit(1.0)) / F.lit(100.0)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(tie, away).otherwise(
        F.regexp_replace(two_decimals(x), ",", "").cast("double"))


def _digits_and_point(text: Column) -> tuple[Column, Column]:
    """Significant digits of a decimal text (plain or with an exponent) and
    the position of the decimal point relative to the first of them."""
    mantissa = F.regexp_extract(text, r"^([0-9.]+)", 1)
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    whole = F.regexp_extract(mantissa, r"^([0-9]*)", 1)
    every = F.regexp_replace(mantissa, r"\.", "")
    significant = F.regexp_replace(every, "^0+", "")
    leading = F.length(every) - F.length(significant)
    digits = F.regexp_replace(significant, "0+$", "")
    return digits, F.length(whole) - leading + exponent


def js_number_text(x: Column) -> Column:
    """A double as a browser prints it: the shortest digits that read back as
    the same double, no '.0' on whole numbers, plain notation from 1e-6 up to
    1e21, else an exponent such as '1e+21' or '1.5e-7'.

    The JVM's own printing gives round-trip digits that are shortest for
    nearly every value; one digit fewer is also tried, and kept when it reads
    back as the same double."""
    a = F.abs(x)
    java_digits, java_point = _digits_and_point(a.cast("string"))
    fewer = F.greatest(F.length(java_digits) - 2, F.lit(0)).cast("string")
    shorter = F.call_function("format_string", F.concat(F.lit("%."), fewer, F.lit("e")), a)
    short_digits, short_point = _digits_and_point(shorter)
    use_short = (F.length(java_digits) >= 2) & (shorter.try_cast("double") == a)
    digits = F.when(use_short, short_digits).otherwise(java_digits)
    n = F.when(use_short, short_point).otherwise(java_point)
    k = F.length(digits)
    exp = n - 1
    body = (F.when((k <= n) & (n <= 21), F.concat(digits, F.repeat(F.lit("0"), n - k)))
            .when((n > 0) & (n <= 21), F.concat(F.substring(digits, F.lit(1), n), F.lit("."),
                                                F.substr(digits, n + F.lit(1))))
            .when((n > -6) & (n <= 0), F.concat(F.lit("0."), F.repeat(F.lit("0"), -n), digits))
            .otherwise(F.concat(F.substring(digits, 1, 1),
                                F.when(k > 1, F.concat(F.lit("."), F.substr(digits, F.lit(2))))
                                .otherwise(F.lit("")),
                                F.lit("e"), F.when(exp >= 0, F.lit("+")).otherwise(F.lit("-")),
                                F.abs(exp).cast("string"))))
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == F.lit(float("inf")), F.lit("Infinity"))
            .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
            .when(x == 0, F.lit("0"))
            .otherwise(F.concat(sign, body)))


def display_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; a missing part is skipped with its
    space, and the result is null when both are missing."""
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat_ws(" ", first, last))
