"""Test versioned tables: atomic replacement, upserts, compaction and version expiry."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from lakeproducts.dates import utc_now
from lakeproducts.errors import BadKeyError, ConcurrentWriteError
from lakeproducts.schemas import BIGINT, STRING, struct
from lakeproducts.storage.files import Location
from lakeproducts.storage.keyed import KeyedTable
from lakeproducts.storage.ledger import AppendOnlyLog, ProgressMarker
from lakeproducts.storage.scratch import materialize
from tests.comparing import get_physical_plan, collect_sorted_tuples

SCHEMA = struct(id=BIGINT, text=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(Location(spark, str(tmp_path / "a table")), SCHEMA, ["id"])


@pytest.fixture
def rows(frame):
    """Provide a function that builds a DataFrame with one row per ID, all with the same text."""
    return lambda text, *ids: frame(
        SCHEMA, *({"id": row_id, "text": text} for row_id in ids)
    )


def list_data_folders(table):
    return sorted(str(path) for path in Path(str(table.root), "data").iterdir())


def test_append_only_log_finds_last_record_at_every_length(spark, tmp_path):
    log = AppendOnlyLog(Location(spark, str(tmp_path / "ledger")))
    for number in range(18):
        assert log.last_number() == number
        log.append({"text": f"é{number}"})
    assert log.read(3) == {"text": "é2"}


def test_progress_marker_persists_across_instances(spark, tmp_path):
    def open_marker():
        return ProgressMarker(Location(spark, str(tmp_path / "marker")), initial=0)

    assert open_marker().get() == 0
    open_marker().set(16)
    open_marker().set(19)
    assert open_marker().get() == 19


def test_missing_table_reads_as_empty_with_declared_schema(table):
    assert table.read().schema == SCHEMA
    assert table.read().isEmpty()
    assert not table.root.exists()


def test_readers_have_snapshot_isolation(table, rows):
    table.replace(rows("old", 1, 2))
    snapshot_df = table.read()
    table.replace(rows("new", 3))
    assert collect_sorted_tuples(snapshot_df) == [(1, "old"), (2, "old")]
    assert collect_sorted_tuples(table.read()) == [(3, "new")]


def test_failed_write_leaves_table_unchanged_and_no_orphaned_files(spark, table, rows):
    table.replace(rows("old", 1))
    folders_before = list_data_folders(table)
    failing_col = when(col("id") == 99, raise_error("broken row")).otherwise("new")
    with pytest.raises(Exception, match="broken row"):
        table.replace(spark.range(100).withColumn("text", failing_col))
    assert collect_sorted_tuples(table.read()) == [(1, "old")]
    assert list_data_folders(table) == folders_before


def test_concurrent_write_fails_without_overwriting_first_commit(table, rows):
    base_version = table.current()
    committed_version = table.replace(rows("first", 1), after=base_version)
    with pytest.raises(ConcurrentWriteError):
        table.replace(rows("second", 2), after=base_version)
    assert collect_sorted_tuples(table.read()) == [(1, "first")]
    assert list_data_folders(table) == [str(committed_version.folder)]


def test_upserts_replace_rows_by_key_without_changing_adopted_files(
    table, rows, parquet
):
    adopted_path = Path(
        parquet(SCHEMA, {"id": 1, "text": "base"}, {"id": 2, "text": "base"})
    )
    original_bytes = adopted_path.read_bytes()
    table.adopt(str(adopted_path))
    table.upsert(materialize(rows("monday", 2, 3)))
    table.upsert(materialize(rows(None, 3, 4)))
    assert collect_sorted_tuples(table.read()) == [
        (1, "base"),
        (2, "monday"),
        (3, None),
        (4, None),
    ]
    assert adopted_path.read_bytes() == original_bytes


def test_adopt_raises_on_missing_path(table, tmp_path):
    with pytest.raises(FileNotFoundError):
        table.adopt(str(tmp_path / "typo"))


def test_adopt_raises_on_existing_table(table, rows, parquet):
    table.replace(rows("loaded", 1))
    with pytest.raises(FileExistsError):
        table.adopt(parquet(SCHEMA))


def test_writes_reject_null_keys(table, rows):
    for write in (table.replace, lambda df: table.upsert(materialize(df))):
        with pytest.raises(BadKeyError):
            write(rows("keyless", 1, None))
    assert (table.current().number, list_data_folders(table)) == (0, [])


def test_empty_upsert_creates_no_new_version(table, rows):
    table.replace(rows("base", 1))
    before = table.current(), list_data_folders(table)
    table.upsert(materialize(rows("none")))
    assert (table.current(), list_data_folders(table)) == before


def test_read_after_repeated_upserts_scans_one_file_without_shuffle(
    table, rows, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table.replace(rows("base", 0, 1, 2))
    for day in range(1, 5):
        table.upsert(materialize(rows(f"day {day}", day, day + 1)))
    expected = [
        (0, "base"),
        *((day, f"day {day}") for day in range(1, 5)),
        (5, "day 4"),
    ]
    assert collect_sorted_tuples(table.read()) == expected
    assert "Exchange" not in get_physical_plan(table.read())
    assert table.size()[0] == 1


def test_compaction_merges_small_files_with_zstd_and_is_idempotent(spark, table):
    table.replace(spark.range(400, numPartitions=40).withColumn("text", lit("")))
    before = collect_sorted_tuples(table.read()), table.current().changed_at
    assert table.size()[0] == 40
    assert table.compact()
    [file] = table.read().inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert (collect_sorted_tuples(table.read()), table.current().changed_at) == before
    assert not table.compact()


def test_old_versions_expire_but_current_version_is_retained(table, rows, parquet):
    table.adopt(parquet(SCHEMA, {"id": 0, "text": "adopted"}))
    old_version = table.replace(rows("old", 1))
    table.replace(rows("current", 2))
    assert table.expire(now=utc_now() + timedelta(days=6)) == []
    assert table.expire(now=utc_now() + timedelta(days=8)) == [str(old_version.folder)]
    assert table.expire() == [str(old_version.folder)]
    assert collect_sorted_tuples(table.read()) == [(2, "current")]


def test_copied_table_reads_from_new_location(spark, table, rows, tmp_path):
    table.replace(rows("base", 1))
    shutil.copytree(str(table.root), tmp_path / "elsewhere")
    copied_df = KeyedTable(
        Location(spark, str(tmp_path / "elsewhere")), SCHEMA, ["id"]
    ).read()
    assert collect_sorted_tuples(copied_df) == [(1, "base")]
    assert all("/elsewhere/" in file for file in copied_df.inputFiles())
