"""Coerce untrusted text to numbers without raising, whether or not ANSI mode is enabled."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Stricter than a cast, which also accepts `nan`, `1d`, `2f` and hexadecimal floats.
NUMBER_PATTERN = r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))"
_PADDED_NUMBER = rf"\A\p{{IsWhite_Space}}*+({NUMBER_PATTERN})\p{{IsWhite_Space}}*+\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from `text`."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def null_to_zero(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def parse_number(text: Column) -> Column:
    """Parse a decimal or `inf`/`infinity` string as a double, returning null for anything else."""
    # Fast path: nearly all values contain only digits and a decimal point, so they skip the much slower regex.
    is_plain_decimal = F.btrim(text, F.lit("0123456789.")) == ""
    return (
        F.when(is_plain_decimal, text)
        .otherwise(F.regexp_extract(text, _PADDED_NUMBER, 1))
        .try_cast("double")
    )


def is_infinite(number: Column | str) -> Column:
    """Check whether `number` is positive or negative infinity, returning false for null."""
    return F.abs(number).eqNullSafe(float("inf"))


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def exact_int(number: Column) -> Column:
    """Cast `number` to int, returning null if it is fractional or does not fit in 32 bits."""
    return F.when(number == F.rint(number), number.try_cast("int"))


def non_negative(number: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(F.lit(0.0), number)


def clamp_to_bigint(number: Column | str, max_value: int) -> Column:
    """Clamp `number` to 0..`max_value` and truncate it to a bigint. Null becomes 0."""
    return F.least(non_negative(number), F.lit(float(max_value))).cast("bigint")
