"""Cleaning and strict parsing of text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, format_string, lit, nullif, substring, when

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def blank_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty.

    Trimming a character set is slow, so strings that start and end with visible ASCII skip it.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    is_already_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    trimmed = nullif(btrim(text, lit(WHITESPACE)), lit(""))
    return when(is_already_trimmed, text).when(text != "", trimmed)


def whole_number(text: Column) -> Column:
    """Parse one to nine ASCII digits as an int, returning null for any other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def finite_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent as a double, or null if invalid.

    A plain cast would also accept `NaN`, `Infinity`, `1d` and hexadecimal.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def format_percent(fraction: Column, decimals: int = 0) -> Column:
    """Format a fraction as a percentage string, e.g. 0.196 becomes `20%`."""
    return format_string(f"%.{decimals}f%%", fraction * 100)
