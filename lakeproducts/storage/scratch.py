"""Scratch space on shared storage that all executors can access and that survives executor loss."""

import tempfile
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from lakeproducts.storage.files import FreshLocation, Location
from lakeproducts.storage.formats import PARQUET, WriteResult

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class MaterializedResult(WriteResult):
    """An intermediate result, computed once. Its `rows` are read from files and have no lineage."""

    rows: DataFrame

    def join_side(self) -> DataFrame:
        """Prepare the rows for a join using the module-level `join_side`."""
        return join_side(self.rows, self.row_count)


def join_side(materialized_df: DataFrame, row_count: int) -> DataFrame:
    """Prepare a file-backed DataFrame for joining to a table that may be much larger and skewed.

    Spark broadcasts it only if its file size is under the broadcast threshold. Small compressed
    files can hold many rows, so the row count is checked too. Above either limit, both sides are
    shuffled directly into the join, which lets adaptive query execution split skewed partitions.
    """
    if not row_count:
        return materialized_df.filter("false")
    return (
        materialized_df
        if row_count <= MAX_BROADCAST_ROWS
        else materialized_df.hint("merge")
    )


def create_scratch_folder(spark: SparkSession) -> FreshLocation:
    """Create a folder on the cluster's shared storage, deleted when the application exits."""
    folder = FreshLocation(
        Location(spark, _get_shared_folder(spark)), prefix="lakeproducts-"
    )
    folder.discard_at_exit()
    return folder


def materialize(
    rows: DataFrame, parent: Location | None = None, **measures: Column
) -> MaterializedResult:
    """Write `rows` to a new folder, by default in scratch space, and compute `measures`."""
    spark = rows.sparkSession
    folder = FreshLocation(parent or create_scratch_folder(spark))
    result = PARQUET.write(rows, folder, measures=measures)
    materialized_df = PARQUET.read(spark, [str(folder)], rows.schema)
    return MaterializedResult(
        folder, result.row_count, result.measures, materialized_df
    )


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master == "local" or context.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )
