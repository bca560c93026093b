"""Run a load repeatedly and report the changes made by each attempt.

Each attempt uses its own `Lake`, so state is shared only through storage. An attempt that hits a
storage error is still reported, and the next attempt resumes from the persisted state.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lakeproducts.jobs.release_load import load_release
from lakeproducts.jobs.snapshot_load import SnapshotRelease, load_snapshot
from lakeproducts.operators.compare import diff_by_key
from lakeproducts.operators.history import count_history_rows
from lakeproducts.plans.releases import get_latest_release
from lakeproducts.schemas import BIGINT, BOOLEAN, INT, struct
from lakeproducts.session import create_literal_df
from lakeproducts.sources.register import open_register
from lakeproducts.storage.lake import Lake

log = logging.getLogger(__name__)

RELEASE_ATTEMPTS_SCHEMA = struct(
    attempt=INT,
    found_release=BOOLEAN,
    stored_version=INT,
    closed=BIGINT,
    inserted=BIGINT,
    current_rows=BIGINT,
    history_rows=BIGINT,
)


def attempt_snapshot_load(lakes: Sequence[Lake], release: SnapshotRelease) -> DataFrame:
    """Run a snapshot load per `Lake` and summarize the table diff in one row per attempt."""
    summary_dfs = []
    for attempt, lake in enumerate(lakes, start=1):
        found_release = release.date > lake.watermark.get()
        before_df = lake.works.read().select("id", "updated_date")
        with _suppress_storage_errors(attempt):
            load_snapshot(lake, release)
        after_df = lake.works.read().select("id", "updated_date")
        summary_df = diff_by_key(before_df, after_df, ["id"], ["updated_date"]).agg(
            lit(attempt).alias("attempt"),
            lit(found_release).alias("found_release"),
            lit(lake.watermark.get()).alias("watermark"),
            expr("count_if(change = 'added') AS inserted"),
            expr("count_if(change = 'changed') AS updated"),
            expr("count_if(change = 'removed') AS removed"),
        )
        summary_dfs.append(
            summary_df.withColumn(
                "table_rows", after_df.selectExpr("count(*)").scalar()
            )
        )
    return reduce(DataFrame.union, summary_dfs)


def attempt_release_load(lakes: Sequence[Lake], register_path: str) -> DataFrame:
    """Run a release load per `Lake` and summarize history count changes in one row per attempt."""
    spark = lakes[0].spark
    latest_release = get_latest_release(open_register(spark, register_path).folders())
    counts_before = count_history_rows(lakes[0].history.read())
    summary_rows = []
    for attempt, lake in enumerate(lakes, start=1):
        found_release = latest_release.version > lake.release_version.get()
        with _suppress_storage_errors(attempt):
            load_release(lake, register_path)
        counts_after = count_history_rows(lake.history.read())
        deltas = (
            counts_after.closed - counts_before.closed,
            counts_after.rows - counts_before.rows,
        )
        stored_version = lake.release_version.get()
        summary_rows.append(
            (
                attempt,
                found_release,
                stored_version,
                *deltas,
                counts_after.current,
                counts_after.rows,
            )
        )
        counts_before = counts_after
    return create_literal_df(spark, summary_rows, RELEASE_ATTEMPTS_SCHEMA)


@contextmanager
def _suppress_storage_errors(attempt: int) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        log.warning("attempt %d failed: %s", attempt, error)
