"""Streaming ingestion of the daily feed."""

from datetime import date

from pyspark.sql import DataFrame

from lakeproducts.jobs.feed_load import upsert_landed
from lakeproducts.plans import running_totals
from lakeproducts.plans.feed import (
    VERSION_KEY,
    merge_delivered_versions,
    aggregate_delivered_versions,
)
from lakeproducts.storage.keyed import KeyedTable
from lakeproducts.storage.lake import Lake
from lakeproducts.storage.scratch import create_scratch_folder
from lakeproducts.storage.table import TableVersion, VersionedTable
from lakeproducts.streaming.runner import process_batches, process_batches_with_id


def stream_works(lake: Lake) -> None:
    """Upsert the daily deliveries landed since the last run into the works table.

    A batch may span any number of days, which are applied chronologically. Superseded deliveries
    are skipped, so re-landing a day unblocks a stream stuck on a corrupt delivery.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with create_scratch_folder(lake.spark) as scratch:
            upsert_landed(lake, lake.feed_landing.without_superseded(batch_df), scratch)

    process_batches(
        lake.feed_landing.read_stream(), lake.stream("works"), process_batch
    )


def stream_country_year(lake: Lake, as_of: date) -> DataFrame:
    """Upsert works like `stream_works`, and update the country-year metrics after each batch.

    Each batch subtracts the replaced rows from the totals and adds the new rows. The totals
    record which works snapshot they reflect and are fully recomputed when stale: after an
    interruption between the two writes, after a load by another job, or when the year changes.
    """
    folder = lake.stream("country_year")
    totals = VersionedTable(folder / "totals", running_totals.TOTALS)

    def build_properties(works_version: TableVersion) -> dict:
        return {"works_changed_at": works_version.changed_at, "year": as_of.year}

    def recompute_if_stale() -> None:
        works_version = lake.works.current()
        if totals.current().properties != build_properties(works_version):
            totals.replace(
                running_totals.initial(lake.works.read(works_version), as_of),
                **build_properties(works_version)
            )

    def process_batch(batch_df: DataFrame) -> None:
        works_before = lake.works.current()
        totals_version = totals.current()
        with create_scratch_folder(lake.spark) as scratch:
            changes = upsert_landed(
                lake, lake.feed_landing.without_superseded(batch_df), scratch
            )
            works_after = lake.works.current()
            is_only_commit = (
                changes.row_count and works_after.number == works_before.number + 1
            )
            if is_only_commit and totals_version.properties == build_properties(
                works_before
            ):
                replaced_df = lake.works.read(works_before).join(
                    changes.join_side(), "id", "left_semi"
                )
                updated_df = running_totals.updated(
                    totals.read(totals_version), replaced_df, changes.rows, as_of
                )
                totals.replace(
                    updated_df, totals_version, **build_properties(works_after)
                )
        recompute_if_stale()

    recompute_if_stale()
    process_batches(lake.feed_landing.read_stream(), folder, process_batch)
    return running_totals.totals_to_metrics(totals.read())


def stream_versions(lake: Lake, feed_df: DataFrame) -> DataFrame:
    """Maintain a table with one row per record version delivered by the `feed_df` stream.

    The table is the only state. It stores the last committed batch ID so replays are skipped.
    """
    folder = lake.stream("versions")
    table = KeyedTable(
        folder / "versions", aggregate_delivered_versions(feed_df).schema, VERSION_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table_version = table.current()
        if batch_id > table_version.properties.get("batch", -1):
            combined_df = table.read(table_version).unionByName(
                aggregate_delivered_versions(batch_df)
            )
            table.replace(
                merge_delivered_versions(combined_df), table_version, batch=batch_id
            )

    process_batches_with_id(feed_df, folder, process_batch)
    return table.read()
