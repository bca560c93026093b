"""Column expressions for shares, ratios and means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, try_divide, when, zeroifnull
from pyspark.sql.types import DecimalType

DECIMALS = 4

# Wide enough to sum 10^11 values below `_DECIMAL_OVERFLOW_THRESHOLD`.
EXACT_SUM_TYPE = DecimalType(38, 18)

_DECIMAL_OVERFLOW_THRESHOLD = 1e9
_OVERFLOW_SCALE_FACTOR = 2.0**64


def share(part: Column | str, total: Column | str) -> Column:
    """Return `part / total` rounded half up to the published precision, or null if `total` is 0."""
    return F.round(try_divide(part, total), DECIMALS)


def relative_change(before: Column | str, after: Column | str) -> Column:
    """Return the unrounded change as a fraction of `before`, or null if `before` is 0."""
    return try_divide(after, before) - 1


def to_exact_decimal(column: str) -> Column:
    """Cast a double to the decimal it prints as, or null if it is NaN or too large to sum."""
    return when(
        F.abs(column) < _DECIMAL_OVERFLOW_THRESHOLD, col(column).cast(EXACT_SUM_TYPE)
    )


def overflow_value(column: str) -> Column:
    """Return the value if it is NaN or too large for `to_exact_decimal`, otherwise null."""
    return when(F.abs(column) >= _DECIMAL_OVERFLOW_THRESHOLD, col(column))


def rounded_mean(exact_sum: Column, overflow: Column, value_count: Column) -> Column:
    """Compute the mean, rounded half up, over rows that each represent `value_count` values.

    Each row has either the `exact_sum` of its values or a single `overflow` value they all equal.
    Decimal arithmetic makes the sum order-independent and rounds ties exactly. Large values are
    scaled down before summing to avoid overflow.
    """
    total_count = F.sum(value_count)
    decimal_part = try_divide(F.sum(exact_sum), total_count)
    overflow_part = (
        try_divide(F.sum(overflow / _OVERFLOW_SCALE_FACTOR * value_count), total_count)
        * _OVERFLOW_SCALE_FACTOR
    )
    combined = overflow_part + zeroifnull(decimal_part).cast("double")
    return coalesce(
        F.round(combined, DECIMALS), F.round(decimal_part, DECIMALS).cast("double")
    )


def mean_of(column: str) -> Column:
    """Aggregate a double column with `rounded_mean`, ignoring nulls."""
    return rounded_mean(
        to_exact_decimal(column), overflow_value(column), isnotnull(column).cast("long")
    )
