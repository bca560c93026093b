"""Read sources with a declared schema, inferring the file format from the path's extension."""

import re
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, DataType, StructType

from lakeproducts.errors import SourceFormatError
from lakeproducts.storage.files import Location
from lakeproducts.storage.formats import CSV, JSON_LINES, PARQUET, FileFormat

MAX_LOOKUP_BYTES = 2**20


def infer_file_format(path: str) -> FileFormat:
    """Return CSV for `.csv`, JSON Lines for `.json` and `.jsonl`, else Parquet. Ignore `.gz`."""
    name = path.rstrip("/").removesuffix(".gz")
    if name.endswith(".csv"):
        return CSV
    return JSON_LINES if name.endswith((".json", ".jsonl")) else PARQUET


def read_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read only the columns in `schema` from a file or folder. Malformed text fails the read."""
    return infer_file_format(path).read(spark, [path], schema)


def read_validated_source(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read a source, validating Parquet with `require_fields`. Use for input to table updates."""
    if infer_file_format(path) is PARQUET:
        require_fields(spark, path, schema, optional)
    return read_source(spark, path, schema)


def require_fields(
    spark: SparkSession,
    parquet_path: str,
    schema: StructType,
    optional: Collection[str] = (),
) -> None:
    """Raise if the files lack any field of `schema`, at any depth, that is not in `optional`.

    With a declared schema, Spark would silently read a missing field as null.
    """
    present = {*_iter_leaf_paths(spark.read.parquet(parquet_path).schema), *optional}
    missing = [leaf for leaf in _iter_leaf_paths(schema) if leaf not in present]
    if missing:
        raise SourceFormatError(f"{parquet_path} has no column {', '.join(missing)}")


def read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lookup table, broadcasting it if its files total at most `MAX_LOOKUP_BYTES`."""
    df = read_source(spark, path, schema)
    _, size_bytes = Location(spark, path).size()
    return broadcast(df) if size_bytes <= MAX_LOOKUP_BYTES else df


def stream_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of incoming files, or a single file, as a stream."""
    stream_path = path if Location(spark, path).is_folder() else _to_literal_glob(path)
    return infer_file_format(path).read_stream(
        spark, stream_path, schema, files_per_batch
    )


def _iter_leaf_paths(data_type: DataType, path: tuple[str, ...] = ()) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_paths(field.dataType, (*path, field.name.lower()))
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_paths(data_type.elementType, path)
    else:
        yield ".".join(path)


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only `path`, as file streams accept folders and globs, not files."""
    return re.sub(r"([^/]+)\Z", r"{\1}", path)
