"""Run streaming queries until all available files have been processed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeproducts.storage.files import Location

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def process_batches(
    stream_df: DataFrame, folder: Location, handler: Callable[[DataFrame], object]
) -> None:
    """Pass each micro-batch to `handler`, resuming from the checkpoint in `folder`.

    For streaming aggregations, a batch contains only the changed groups with their updated totals.
    """
    process_batches_with_id(
        stream_df, folder, lambda batch_df, _batch_id: handler(batch_df)
    )


def process_batches_with_id(
    stream_df: DataFrame, folder: Location, handler: Callable[[DataFrame, int], object]
) -> None:
    """Like `process_batches`, but also pass the batch ID, which is stable across replays."""
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", str(folder / "checkpoint"))
        .trigger(availableNow=True)
        .foreachBatch(handler)
    )
    with _default_to_rocksdb_state_store(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already configured.

    These streams accept arbitrarily late data, so their state is unbounded and must stay off-heap.
    """
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
