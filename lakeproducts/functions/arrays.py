"""Column expressions for arrays that may be null, empty or contain null elements."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    expr,
    flatten,
    lit,
)


def has_elements(values: Column | str) -> Column:
    """Return whether the array is non-empty, or false if it is null."""
    return coalesce(array_size(values) > 0, lit(False))


def distinct_present(values: Column | str) -> Column:
    """Deduplicate a string array and drop nulls, preserving first-seen order."""
    return array_except(values, expr("array(CAST(NULL AS STRING))"))


def distinct_filled(values: Column | str) -> Column:
    """Deduplicate a string array and drop nulls and empty strings, preserving first-seen order."""
    return array_except(values, expr("array(NULL, '')"))


def concatenated(lists: Column | str) -> Column:
    """Flatten nested arrays, skipping null inner arrays that would make `flatten` return null."""
    return flatten(array_compact(lists))


def coalesce_to_empty_array(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())
