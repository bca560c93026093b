"""The lake's file formats. Reads use declared schemas and writes go to new folders."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lakeproducts.session import create_literal_df
from lakeproducts.storage.files import FreshLocation


@dataclass(frozen=True)
class WriteResult:
    """The output folder, row count and observed metrics of a completed write."""

    folder: FreshLocation
    row_count: int
    measures: Mapping[str, Any]


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed to round-trip its values."""

    source: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        **options: str
    ) -> DataFrame:
        """Read the rows under `paths`, or return an empty DataFrame if `paths` is empty."""
        if not paths:
            return create_literal_df(spark, [], schema)
        return spark.read.load(
            list(paths), self.source, schema, **self.read_options, **options
        )

    def read_stream(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the files under `path`. By default, each micro-batch reads all new files."""
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        options = {**self.read_options, **rate_limit, "maxFileAge": _UNLIMITED_FILE_AGE}
        return spark.readStream.load(path, self.source, schema, **options)

    def save(
        self, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write `rows` to `path`, which must not exist yet."""
        rows.write.partitionBy(*partition_by).save(
            path, self.source, **self.write_options
        )

    def write(
        self,
        rows: DataFrame,
        folder: FreshLocation,
        partition_by: Sequence[str] = (),
        measures: Mapping[str, Column] | None = None,
        metric_only_cols: Sequence[str] = (),
    ) -> WriteResult:
        """Write `rows`, computing the aggregate metrics in `measures` in the same pass.

        The write tasks collect the metrics, and each task counts once regardless of retries.
        `metric_only_cols` are observed but not written. A failed write deletes its output.
        """
        observation = Observation()
        metric_exprs = [
            measure.alias(name) for name, measure in (measures or {}).items()
        ]
        observed_df = rows.observe(
            observation, expr("count(*) AS row_count"), *metric_exprs
        )
        try:
            self.save(observed_df.drop(*metric_only_cols), str(folder), partition_by)
        except BaseException:
            folder.discard()
            raise
        metrics = observation.get
        return WriteResult(folder, metrics.pop("row_count"), metrics)


# By default, a stream ignores files a week older than its newest, which could skip restored files.
_UNLIMITED_FILE_AGE = "36500d"

# Quotes are escaped by doubling; no other character is special. The last option keeps NUL literal.
_CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
_STRICT_CSV_OPTIONS = _CSV_DIALECT | {
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})

JSON_LINES = FileFormat("json", {"mode": "FAILFAST"})

FILE_LISTING = FileFormat("binaryFile", {"recursiveFileLookup": "true"})

# CSV from external sources, with auto-detected line endings.
CSV = FileFormat("csv", _STRICT_CSV_OPTIONS)

# CSV written by the lake. Gzip files are not splittable, so records per file are capped.
GZIPPED_CSV = FileFormat(
    "csv",
    _STRICT_CSV_OPTIONS | {"lineSep": "\n"},
    _CSV_DIALECT
    | {
        "lineSep": "\n",
        "compression": "gzip",
        "maxRecordsPerFile": "1000000",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
