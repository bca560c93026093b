"""Shared DataFrame helpers: document keys and scratch space for intermediate results."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeproducts.storage.files import Location
from lakeproducts.storage.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a `doc` key that sorts by id, with a text hash to distinguish null or duplicate ids."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("digest")).alias(
        "doc"
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` to `docs` and add the columns returned by `build_columns`.

    `build_columns` receives the matching result row as a struct, or null if there is no match.
    `results` must have at most one row per `document_key`. The key is computed before the join, so
    the text is shuffled only if it is needed downstream.
    """
    result_col = f"found_{uuid4().hex}"
    key_col = f"key_{uuid4().hex}"
    packed = results.select(struct("*").alias(result_col))
    keyed = docs.withColumn(key_col, document_key())
    joined = keyed.join(packed, col(key_col) == col(result_col)["doc"], "left").drop(
        key_col
    )

    # Use temporary names: in a lambda, Spark resolves same-projection aliases before input columns.
    columns = build_columns(col(result_col))
    temp_names = {name: f"{result_col}_{name}" for name in columns}
    staged = joined.withColumns(
        {temp_names[name]: value for name, value in columns.items()}
    )
    annotated = staged.withColumns(
        {name: col(temp_name) for name, temp_name in temp_names.items()}
    )
    return annotated.drop(result_col, *temp_names.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than on every Spark lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Location]:
    """Yield a shared scratch directory for an operator's intermediate results, removed on exit.

    Within the context, each step's shuffle files are deleted as soon as its result is written, so
    peak disk usage is that of the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with create_scratch_folder(spark) as scratch_dir:
            yield scratch_dir
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
