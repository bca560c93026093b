"""Test reading date ranges from each supported snapshot layout."""

import json

import pyarrow.parquet as pq
import pytest

from lakeproducts.sources.snapshot import read_snapshot, read_release_date
from tests import rows
from tests.comparing import get_physical_plan, collect_sorted_tuples

PARTITION_DATES = ["2026-06-24", "2026-06-25", "2026-09-23", "2026-09-24"]
DATE_RANGE = "2026-06-24", "2026-09-23"
ROWS_IN_RANGE = [(day, day, rows.july_timestamp(20)) for day in PARTITION_DATES[1:3]]


@pytest.fixture(params=["partition_date", "updated_date"])
def folders(request, tmp_path):
    """Write daily partitions. Out-of-range files are deliberately corrupt and must not be read."""
    for day in PARTITION_DATES:
        path = tmp_path / "works" / f"{request.param}={day}" / "part-0.parquet"
        path.parent.mkdir(parents=True)
        table = rows.arrow(rows.RAW_SNAPSHOT_SCHEMA, [rows.snapshot_row(day)])
        pq.write_table(table.drop_columns("partition_date"), path)
        if day not in PARTITION_DATES[1:3]:
            path.write_text("not Parquet")
    (tmp_path / "works" / "deleted.csv").write_text("work_id,deleted_date\n")
    return str(tmp_path / "works")


def test_read_prunes_partitions_and_preserves_version_timestamps(spark, folders):
    snapshot_df = read_snapshot(spark, folders, *DATE_RANGE)
    assert (
        collect_sorted_tuples(snapshot_df, "id", "partition_date", "updated_date")
        == ROWS_IN_RANGE
    )


def test_range_without_partitions_returns_no_rows(spark, folders):
    assert read_snapshot(spark, folders, "2026-07-01", "2026-07-31").isEmpty()


def test_range_start_is_optional(spark, parquet):
    days = ["0001-01-01", *PARTITION_DATES]
    path = parquet(
        rows.RAW_SNAPSHOT_SCHEMA,
        *(rows.snapshot_row(day, partition_date=day) for day in days),
    )
    assert collect_sorted_tuples(
        read_snapshot(spark, path, None, PARTITION_DATES[0]), "id"
    ) == [(days[0],), (days[1],)]


def test_read_prunes_pii_and_abstract_columns(spark, folders):
    snapshot_df = read_snapshot(spark, folders, *DATE_RANGE)
    [read_schema] = [
        line
        for line in get_physical_plan(snapshot_df).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert not any(
        name in read_schema for name in ("author:", "affiliation", "abstract")
    )
    assert rows.PERSON not in str(snapshot_df.collect())


def test_range_filter_is_pushed_down_for_unpartitioned_files(spark, parquet):
    path = parquet(
        rows.RAW_SNAPSHOT_SCHEMA,
        *(rows.snapshot_row(day, partition_date=day) for day in PARTITION_DATES),
    )
    snapshot_df = read_snapshot(spark, path, *DATE_RANGE)
    assert (
        collect_sorted_tuples(snapshot_df, "id", "partition_date", "updated_date")
        == ROWS_IN_RANGE
    )
    assert "GreaterThan(partition_date,2026-06-24)" in get_physical_plan(snapshot_df)


@pytest.mark.parametrize("after", ["2026-09-23", "2026-09-24", "2026-6-24"])
def test_empty_or_malformed_range_raises(spark, tmp_path, after):
    with pytest.raises(ValueError, match=after):
        read_snapshot(spark, str(tmp_path), after, "2026-09-23")


def test_release_date_is_read_from_manifest(spark, tmp_path):
    manifest = tmp_path / "manifest.json"
    manifest.write_text(json.dumps({"date": "2026-09-23", "files": 12}))
    assert read_release_date(spark, str(manifest)) == "2026-09-23"
    manifest.write_text(json.dumps({"files": 12}))
    with pytest.raises(ValueError, match="expected a day"):
        read_release_date(spark, str(manifest))
