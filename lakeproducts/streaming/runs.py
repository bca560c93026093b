"""Streaming jobs over the run log. Rows may be out of order, duplicated or arbitrarily late."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from lakeproducts.plans.operations import (
    aggregate_daily_outcomes,
    compute_job_health,
    newest_runs,
    build_run_facts,
)
from lakeproducts.storage.keyed import KeyedTable
from lakeproducts.storage.lake import Lake
from lakeproducts.storage.scratch import create_scratch_folder, materialize
from lakeproducts.streaming.runner import process_batches


def stream_job_problems(
    lake: Lake, runs: DataFrame, watched: DataFrame, now: datetime
) -> DataFrame:
    """Upsert each job's latest run into a table and return the watched jobs that are unhealthy.

    Health is evaluated at read time because an overdue job produces no row to trigger an update.
    """
    folder = lake.stream("newest_runs")
    latest_runs_df = newest_runs(runs)
    table = KeyedTable(folder / "newest_runs", latest_runs_df.schema, ["job_name"])

    def process_batch(batch_df: DataFrame) -> None:
        with create_scratch_folder(lake.spark) as scratch:
            table.upsert(materialize(batch_df, scratch))

    process_batches(latest_runs_df, folder, process_batch)
    return (
        compute_job_health(table.read(), watched, now)
        .filter("problem IS NOT NULL")
        .select("job_name", "problem", "run_id", "status", "start_date")
    )


def stream_outcomes(lake: Lake, runs: DataFrame) -> DataFrame:
    """Maintain and return a table of run counts, failures and run time per job kind and day.

    Runs are deduplicated in a keyed table because stateful deduplication would shuffle every
    duplicate of a run to one task. Each batch then re-aggregates the affected days.
    """
    folder = lake.stream("run_outcomes")
    facts = KeyedTable(
        folder / "runs", build_run_facts(runs).schema, ["run_day", "run_id"]
    )
    outcomes = KeyedTable(
        folder / "outcomes",
        aggregate_daily_outcomes(build_run_facts(runs)).schema,
        ["job_kind", "run_day"],
    )

    def process_batch(batch_df: DataFrame) -> None:
        with create_scratch_folder(lake.spark) as scratch:
            distinct_days = collect_set(col("run_day").cast("string"))
            batch_facts = materialize(
                build_run_facts(batch_df), scratch, days=distinct_days
            )
            facts.upsert(batch_facts)
            is_affected_day = col("run_day").isin(
                *map(date.fromisoformat, batch_facts.measures["days"])
            )
            outcomes.upsert(
                materialize(
                    aggregate_daily_outcomes(facts.read().filter(is_affected_day)),
                    scratch,
                )
            )

    process_batches(runs, folder, process_batch)
    return outcomes.read()
