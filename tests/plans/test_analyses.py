"""Test edge cases of the additional analyses against small, hand-calculated examples."""

from datetime import timedelta

from lakeproducts import schemas
from lakeproducts.plans import collaboration, emissions_insights, operations, snapshot
from tests import rows
from tests.comparing import collect_sorted_tuples
from tests.datasets import NOW
from tests.rows import july_timestamp, run, snapshot_row, value, work


def test_returned_works_requires_update_after_latest_deletion(frame):
    deletion_days = {"back": ["19"], "same day": ["20"], "deleted again": ["01", "25"]}
    deletion_rows = [
        {"work_id": work_id, "deleted_date": f"2026-07-{day}"}
        for work_id in deletion_days
        for day in deletion_days[work_id]
    ]
    deletions_df = snapshot.get_deletions_since(
        frame(schemas.DELETED_WORKS, *deletion_rows), "2000-01-01"
    )
    snapshot_df = frame(
        rows.RAW_SNAPSHOT_SCHEMA,
        *(snapshot_row(work_id, version=20) for work_id in deletion_days),
    )
    returned_df = snapshot.returned_works(snapshot_df, deletions_df)
    assert collect_sorted_tuples(returned_df) == [
        ("back", "2026-07-19", july_timestamp(20))
    ]


def test_previous_total_is_null_for_year_missing_from_previous_version(frame):
    history_df = frame(
        schemas.AIR_RELEASES, value("F1", 1000.0, 11, 14), value("F1", 3000.0, 16)
    )
    assert collect_sorted_tuples(
        emissions_insights.emissions_restatement(history_df)
    ) == [
        (11, 2025, 1, 1.0, None, None),
        (16, 2025, 1, 3.0, 14, None),
    ]


def test_fractional_counts_sum_to_one_for_work_with_many_countries(frame):
    codes = [f"C{i}" for i in range(250)]
    works_df = frame(schemas.WORKS, work("W1", country_codes=[*codes, "C0", "", None]))
    pairs_df = collaboration.compute_country_collaboration(works_df)
    assert collect_sorted_tuples(
        pairs_df.selectExpr("count(*)", "round(sum(fractional_works), 9)")
    ) == [(31125, 1.0)]


def test_only_successful_run_resets_failure_streak(frame):
    statuses = ["FAILED", "SUCCEEDED", "ABORTED", "RUNNING", "FAILED"]
    start_times = [NOW + timedelta(days=day) for day in range(len(statuses))]
    runs = [
        run(n, "feed", start_times[n], status, error=f"E{n}")
        for n, status in enumerate(statuses)
    ]
    streaks_df = operations.failure_streaks(frame(schemas.JOB_RUNS, *runs, runs[-1]))
    assert collect_sorted_tuples(streaks_df) == [
        ("feed", 2, start_times[2], start_times[1], "E4")
    ]
