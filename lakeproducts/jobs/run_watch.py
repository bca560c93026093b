"""Check that every monitored job ran on time and succeeded."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lakeproducts.plans.operations import (
    compute_job_health,
    newest_runs,
    format_job_problems,
)
from lakeproducts.schemas import JOB_RUNS, WATCHED_JOBS
from lakeproducts.sources.files import read_source
from lakeproducts.storage.files import FreshLocation, Location
from lakeproducts.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobHealthResult:
    """Health per monitored job, the unhealthy job count, and the report path if any are unhealthy."""

    health: DataFrame
    problems: int
    report_path: str | None


def check_job_health(
    spark: SparkSession,
    runs_path: str,
    watched_path: str,
    reports_path: str,
    now: datetime,
) -> JobHealthResult:
    """Check each monitored job's latest run and write one line per problem to a new report folder."""
    latest_runs_df = newest_runs(read_source(spark, runs_path, JOB_RUNS))
    monitored_jobs_df = read_source(spark, watched_path, WATCHED_JOBS)
    health = materialize(
        compute_job_health(latest_runs_df, monitored_jobs_df, now),
        problems=count("problem"),
    )
    problem_count = health.measures["problems"]
    if not problem_count:
        log.info("all %d watched jobs are healthy", health.row_count)
        return JobHealthResult(health.rows, 0, None)

    report_path = str(
        FreshLocation(Location(spark, reports_path), prefix=f"{now:%Y%m%dT%H%M%S}-")
    )
    format_job_problems(health.rows).write.text(report_path)
    log.warning(
        "%d of %d watched jobs need attention: %s",
        problem_count,
        health.row_count,
        report_path,
    )
    return JobHealthResult(health.rows, problem_count, report_path)
