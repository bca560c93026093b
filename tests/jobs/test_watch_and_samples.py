"""Tests for the job health check, the run log it reads, and sampling."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakeproducts import schemas
from lakeproducts.dates import utc_now
from lakeproducts.errors import BadKeyError
from lakeproducts.jobs.run_log import run_with_logging
from lakeproducts.jobs.run_watch import check_job_health
from lakeproducts.jobs.samples import sample_works
from tests.comparing import collect_sorted_tuples
from tests.rows import run, work

NOW = datetime(2026, 10, 6, 12)
FRESHNESS_CUTOFF = NOW - timedelta(hours=26)


@pytest.fixture
def watched(parquet):
    return lambda *names: parquet(
        schemas.WATCHED_JOBS, *({"job_name": name, "limit_hours": 26} for name in names)
    )


def test_health_check_reports_one_line_per_problem(spark, parquet, watched, tmp_path):
    runs_path = parquet(
        schemas.JOB_RUNS,
        run(1, "at limit", FRESHNESS_CUTOFF),
        run(2, "late", FRESHNESS_CUTOFF - timedelta(seconds=1)),
        run(3, "stuck", NOW - timedelta(days=9), "RUNNING"),
        run(4, "recovered", NOW, "FAILED"),
        run(5, "recovered", NOW),
        run(6, "broken", NOW, "TIMED_OUT", error="two\nlines"),
        run(7, "unwatched", NOW, "FAILED"),
    )
    jobs_path = watched("at limit", "late", "stuck", "recovered", "broken", "idle")
    result = check_job_health(
        spark, runs_path, jobs_path, str(tmp_path / "reports"), NOW
    )
    report = "".join(
        path.read_text() for path in sorted(Path(result.report_path).glob("part-*"))
    )
    assert result.problems == 3
    assert report.splitlines() == [
        "broken: run 6 of 2026-10-06 12:00:00 UTC ended as TIMED_OUT (two lines)",
        "idle: has never run",
        "late: overdue, last started 2026-10-05 09:59:59 UTC",
    ]


def test_health_check_writes_no_report_when_jobs_are_healthy(
    spark, parquet, watched, tmp_path
):
    runs_path = parquet(schemas.JOB_RUNS, run(1, "feed", NOW))
    result = check_job_health(
        spark, runs_path, watched("feed"), str(tmp_path / "reports"), NOW
    )
    assert (result.problems, result.report_path) == (0, None)
    assert not (tmp_path / "reports").exists()


def test_health_check_reports_logged_runs_without_exception_messages(
    spark, new_lake, watched, tmp_path
):
    lake = new_lake()
    assert run_with_logging(lake, "good", lambda: True)
    assert not run_with_logging(lake, "unhappy", lambda: False)
    with pytest.raises(ValueError, match="private"):
        run_with_logging(lake, "crashing", lambda: int("private") > 0)

    jobs_path = watched("good", "unhappy", "crashing")
    result = check_job_health(
        spark, str(lake.run_log), jobs_path, str(tmp_path / "reports"), utc_now()
    )
    assert collect_sorted_tuples(result.health, "job_name", "problem", "error") == [
        ("crashing", "failed", "ValueError"),
        ("good", None, None),
        ("unhappy", "failed", "ProblemsFound"),
    ]


def test_sample_is_written_sorted_by_id(frame, tmp_path):
    works_df = frame(schemas.WORKS, *(work(f"W{i}") for i in range(300)))
    sample_works(works_df, str(tmp_path / "sample"), size=40)
    ids = pq.read_table(tmp_path / "sample")["id"].to_pylist()
    assert len(ids) == 40
    assert ids == sorted(set(ids))


def test_sample_with_duplicate_id_is_not_written(frame, tmp_path):
    with pytest.raises(BadKeyError):
        sample_works(
            frame(schemas.WORKS, work("W1"), work("W1")), str(tmp_path / "sample")
        )
    assert not (tmp_path / "sample").exists()


def test_sample_does_not_overwrite_existing_path(frame, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        sample_works(frame(schemas.WORKS, work("W1")), str(tmp_path))
