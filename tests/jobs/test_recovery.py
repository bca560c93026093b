"""Tests for load recovery over three attempts, where the first fails to save its checkpoint."""

from unittest.mock import patch

from lakeproducts.jobs.recovery import attempt_release_load, attempt_snapshot_load
from lakeproducts.queries import register_sql, works_sql
from lakeproducts.queries.context import QueryContext
from lakeproducts.storage.lake import Lake
from tests.comparing import assert_matches_sql


def make_three_lake_handles(lake):
    return [Lake(lake.spark, str(lake.root)) for _ in range(3)]


def test_snapshot_load_recovers_from_failed_watermark_write(spark, odd_data):
    context = QueryContext(spark, odd_data)
    lakes = make_three_lake_handles(context.sandbox(works=True))
    with patch.object(lakes[0].watermark, "set", side_effect=OSError):
        attempts_df = attempt_snapshot_load(lakes, context.snapshot_release)
    assert_matches_sql(attempts_df, odd_data, works_sql.SNAPSHOT_LOAD_RESTART)


def test_release_load_recovers_from_failed_version_write(spark, odd_data):
    context = QueryContext(spark, odd_data)
    lakes = make_three_lake_handles(context.sandbox(history=True))
    with patch.object(lakes[0].release_version, "set", side_effect=OSError):
        attempts_df = attempt_release_load(lakes, context.path("release_rows"))
    assert_matches_sql(attempts_df, odd_data, register_sql.RELEASE_LOAD_RESTART)
