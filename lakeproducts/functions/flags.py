"""Helpers for boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import equal_null, lit


def is_true(condition: Column | str) -> Column:
    """Treat a null condition as false. Unlike `coalesce`, supports Parquet predicate pushdown."""
    return equal_null(condition, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))
