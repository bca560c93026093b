"""Platform monitoring: job health and data product freshness."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lead,
    lit,
    max_by,
    nullif,
    regexp_replace,
    struct,
    substring_index,
    try_divide,
    when,
)

from lakeproducts.functions.times import (
    hours_between,
    seconds_between,
    timestamp_literal,
)
from lakeproducts.operators.skew import hot_keys, salted_join
from lakeproducts.operators.upsert import get_latest_per_key

# Run statuses.
SUCCEEDED = "SUCCEEDED"
RUNNING = "RUNNING"
FAILED = "FAILED"
FAILED_STATUSES = (FAILED, "TIMED_OUT", "ABORTED")

# Sort key that orders a job's runs from earliest to latest.
RUN_ORDER = ("start_date", "run_id")


def newest_runs(runs: DataFrame) -> DataFrame:
    """Return each job's latest run by start time, breaking ties by highest run ID."""
    return get_latest_per_key(runs, ["job_name"], RUN_ORDER)


def compute_job_health(
    latest_runs: DataFrame, monitored_jobs: DataFrame, now: datetime
) -> DataFrame:
    """Return each monitored job with its latest run and its `problem`, if any.

    A schedule that stops firing fails silently, so a job is also flagged as 'overdue' when its
    last run started more than `limit_hours` ago. A running job is never overdue.
    """
    is_past_limit = _hours_since(now, "start_date") > col("limit_hours")
    problem = (
        when(isnull("run_id"), "no run")
        .when(_has_failed(), "failed")
        .when((col("status") != RUNNING) & is_past_limit, "overdue")
    )
    return monitored_jobs.join(latest_runs, "job_name", "left").select(
        "job_name",
        "run_id",
        "status",
        "start_date",
        problem.alias("problem"),
        when(_has_failed(), _error_or_null()).alias("error"),
    )


def format_job_problems(job_health: DataFrame) -> DataFrame:
    """Format one human-readable `line` per unhealthy job, sorted by job name."""
    message_sql = """
        concat(job_name, ': ', CASE problem
            WHEN 'no run' THEN 'has never run'
            WHEN 'overdue' THEN concat('overdue, last started ', start_date, ' UTC')
            ELSE concat('run ', run_id, ' of ', start_date, ' UTC ended as ', status,
                        coalesce(concat(' (', error, ')'), '')) END)"""
    line = regexp_replace(expr(message_sql), r"\R", " ").alias("line")
    return job_health.filter("problem IS NOT NULL").select(line).orderBy("line")


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Summarize each job's failures since its last success: count, start time and latest error.

    This distinguishes transient failures from persistent ones.
    """
    sort_key = struct(*RUN_ORDER)
    last_successes = (
        runs.filter(_has_succeeded())
        .groupBy("job_name")
        .agg(F.max(sort_key).alias("good"))
    )
    failures = runs.filter(_has_failed())
    hot_key_counts = hot_keys(failures, ["job_name"])
    return (
        salted_join(
            failures.distinct(), last_successes, ["job_name"], "left", hot_key_counts
        )
        .filter(isnull("good") | (sort_key > col("good")))
        .groupBy("job_name")
        .agg(
            count("*").alias("failed_runs"),
            F.min("start_date").alias("failing_since"),
            F.max("good.start_date").alias("last_success"),
            max_by(_error_or_null(), sort_key).alias("last_error"),
        )
    )


def build_run_facts(runs: DataFrame) -> DataFrame:
    """Return deduplicated runs with their job kind, UTC date and duration in seconds."""
    return runs.select(
        col("start_date").cast("date").alias("run_day"),
        "run_id",
        substring_index("job_name", "-", 1).alias("job_kind"),
        "status",
        seconds_between(col("start_date"), col("stop_date")).alias("seconds"),
    ).distinct()


def aggregate_daily_outcomes(run_facts: DataFrame) -> DataFrame:
    """Return run counts by outcome and mean successful run duration, per job kind and day."""
    success_seconds = when(_has_succeeded(), col("seconds"))
    return run_facts.groupBy("job_kind", "run_day").agg(
        count("*").alias("runs"),
        count_if(_has_succeeded()).alias("succeeded"),
        count_if(_has_failed()).alias("failed"),
        try_divide(F.sum(success_seconds).cast("double"), count(success_seconds)).alias(
            "mean_seconds"
        ),
    )


def product_freshness(
    products: DataFrame, commits: DataFrame, now: datetime
) -> DataFrame:
    """Return each product's last write time, age and freshness SLA status."""
    last_writes = commits.groupBy(col("table_name").alias("product_name")).agg(
        F.max("committed_at").alias("last_write")
    )
    status_sql = """
        CASE WHEN last_write IS NULL THEN 'no write'
             WHEN coalesce(freshness_sla_hours, 0) = 0 THEN 'no target'
             WHEN age_hours <= freshness_sla_hours THEN 'ok'
             ELSE 'late' END AS status"""
    return (
        products.join(last_writes, "product_name", "left")
        .withColumn("age_hours", _hours_since(now, "last_write"))
        .selectExpr(
            "product_name",
            "kind",
            "freshness_sla_hours",
            "last_write",
            "age_hours",
            status_sql,
        )
    )


def freshness_breaches(
    products: DataFrame, commits: DataFrame, now: datetime
) -> DataFrame:
    """Find gaps between writes that exceed the freshness SLA; `next_write` is null if ongoing.

    SLAs are whole hours, so only the first and last write of each hour can border a breach.
    Hourly buckets keep each window partition to one row per hour, regardless of write frequency.
    """
    hour_bucket = floor(-_hours_since(now, "committed_at")).alias("hour")
    hourly_writes = commits.groupBy(
        col("table_name").alias("product_name"), hour_bucket
    ).agg(
        F.min("committed_at").alias("first_write"),
        F.max("committed_at").alias("last_write"),
    )
    next_write = lead("first_write").over(
        Window.partitionBy("product_name").orderBy("hour")
    )
    gap_hours = hours_between(
        col("last_write"), coalesce("next_write", timestamp_literal(now))
    )
    return (
        hourly_writes.join(
            products.filter("freshness_sla_hours > 0").hint("merge"), "product_name"
        )
        .withColumn("next_write", next_write)
        .withColumn("pause_hours", gap_hours)
        .filter("pause_hours > freshness_sla_hours")
        .select(
            "product_name",
            "freshness_sla_hours",
            "last_write",
            "next_write",
            "pause_hours",
        )
    )


def _has_succeeded() -> Column:
    return col("status") == SUCCEEDED


def _has_failed() -> Column:
    return col("status").isin(*FAILED_STATUSES)


def _error_or_null() -> Column:
    return nullif("error", lit(""))


def _hours_since(now: datetime, timestamp_col: str) -> Column:
    return hours_between(col(timestamp_col), timestamp_literal(now))
