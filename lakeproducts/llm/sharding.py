"""Split rows into contiguous shards of roughly equal byte size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    struct,
)

from lakeproducts.llm.frames import document_key, text_or_empty
from lakeproducts.operators.prefix_sums import with_prefix_sums
from lakeproducts.storage.formats import PARQUET

RECORD_OVERHEAD = 8

_OUTPUT_COLUMNS = ("size", "shard", "slot")


def record_size() -> Column:
    """Return the UTF-8 byte length of a document's text (0 if null) plus `RECORD_OVERHEAD`."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's `size`, which must be positive, and its zero-based `shard` and `slot`.

    Rows are sorted by `order_by`, nulls first, and their cumulative size is split into equal
    ranges. Each row goes to the shard containing its midpoint, so a shard is within one row's size
    of the target size, and can be empty only next to a row larger than that target. Tied and
    duplicate rows each get their own slot within a shard.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = df.select(
        struct("*").alias("row"),
        struct(*order_by).alias("key"),
        size.cast("long").alias("size"),
    )
    with_offsets = with_prefix_sums(
        packed, ["key", "size"], offset=col("size"), index=lit(1)
    )
    total_size = with_offsets.agg(F.sum("size")).first()[0] or 1

    twice_midpoint = (2 * col("offset") + col("size")).cast("decimal(20)")
    shard = call_function("div", twice_midpoint * num_shards, lit(2 * total_size)).cast(
        "int"
    )
    sharded = with_offsets.withColumn("shard", shard)
    shard_starts = sharded.groupBy("shard").agg(F.min("index").alias("first"))
    passthrough_columns = [
        name for name in df.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    return (
        sharded.join(broadcast(shard_starts), "shard", "left")
        .withColumn("slot", col("index") - col("first"))
        .select(
            *(col("row")[name].alias(name) for name in passthrough_columns),
            *_OUTPUT_COLUMNS
        )
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents in id order to new partition directories `path/shard=<number>`.

    Multiple tasks write to each shard, each producing a file sorted by `slot`.
    """
    sharded = assign_shards(docs, num_shards, record_size(), [document_key()])
    PARQUET.save(sharded.sortWithinPartitions("shard", "slot"), path, ["shard"])
