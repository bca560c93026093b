"""Tests for loading snapshots, applying deletions, and rebuilding the works table."""

from dataclasses import replace
from functools import partial

import pytest

from lakeproducts.errors import SourceFormatError
from lakeproducts.jobs.refresh import rebuild_works
from lakeproducts.jobs.snapshot_load import (
    SnapshotRelease,
    apply_deletions,
    load_snapshot,
    plan_snapshot,
)
from lakeproducts.schemas import DELETED_WORKS, STRING, WORKS, struct
from tests import rows
from tests.comparing import collect_sorted_tuples
from tests.rows import snapshot_row, work
from tests.stopping import (
    read_all_text,
    assert_recovers_from_any_crash,
    run_with_injected_failure,
    find_orphaned_paths,
)

STORED_WORKS = [
    work("updated"),
    work("ahead", version=25),
    work("untouched"),
    work("left", version=25),
    work("deleted"),
    work("deleted before"),
]


@pytest.fixture
def release(parquet):
    works_path = parquet(
        rows.RAW_SNAPSHOT_SCHEMA,
        *map(snapshot_row, ("updated", "ahead", "new", "new", "deleted")),
        snapshot_row("updated", version=15, title="superseded"),
        snapshot_row("left", subfield="other"),
        snapshot_row("never ours", subfield="other"),
        snapshot_row("untouched", partition_date="2026-06-24"),
        snapshot_row("next release", partition_date="2026-09-24"),
    )
    deletions_path = parquet(
        DELETED_WORKS,
        {"work_id": "deleted", "deleted_date": "2026-06-25"},
        {"work_id": "deleted", "deleted_date": "2026-12-01"},
        {"work_id": "deleted before", "deleted_date": "2026-06-24"},
        {"work_id": "untouched", "deleted_date": ""},
    )
    return SnapshotRelease(works_path, deletions_path, "2026-09-23")


def state(lake):
    return collect_sorted_tuples(lake.works.read(), "id", "title"), lake.watermark.get()


def test_load_applies_changed_partitions_and_timestamps_only_written_rows(
    new_lake, release
):
    lake = new_lake(works=STORED_WORKS)
    assert load_snapshot(lake, release)
    actual = collect_sorted_tuples(lake.works.read(), "id", "title", "loaded_at")
    assert [
        (work_id, title, loaded_at != rows.OLD_TIMESTAMP)
        for work_id, title, loaded_at in actual
    ] == [
        ("ahead", "stored", False),
        ("deleted before", "stored", False),
        ("new", "from the snapshot", True),
        ("untouched", "stored", False),
        ("updated", "from the snapshot", True),
    ]
    assert lake.watermark.get() == "2026-09-23"
    assert (lake.works.current().number, lake.works.size()[0]) == (2, 1)
    assert find_orphaned_paths(lake) == []
    assert not any(
        text in read_all_text(lake) for text in (rows.PERSON, rows.PLACE, rows.ABSTRACT)
    )


def test_initial_load_creates_table_from_all_partitions(new_lake, release):
    lake = new_lake()
    load_snapshot(lake, release)
    assert lake.works.read().schema == WORKS
    assert [work_id for work_id, _ in state(lake)[0]] == [
        "ahead",
        "new",
        "untouched",
        "updated",
    ]


def test_mostly_out_of_scope_snapshot_applies_only_relevant_changes(
    new_lake, release, parquet
):
    out_of_scope_ids = ["left", "came and left", *(f"unrelated {i}" for i in range(50))]
    path = parquet(
        rows.RAW_SNAPSHOT_SCHEMA,
        *(snapshot_row(work_id, version=15) for work_id in ("new", "came and left")),
        *(snapshot_row(work_id, subfield="other") for work_id in out_of_scope_ids),
    )
    lake = new_lake(works=[work("left"), work("untouched")])
    load_snapshot(lake, replace(release, works_path=path))
    assert collect_sorted_tuples(lake.works.read(), "id") == [("new",), ("untouched",)]


def test_load_filters_by_configured_subfield(new_lake, release):
    lake = new_lake()
    load_snapshot(lake, replace(release, subfield="other"))
    assert collect_sorted_tuples(lake.works.read(), "id") == [
        ("left",),
        ("never ours",),
    ]


@pytest.mark.parametrize("day", ["2026-06-24", "2026-01-01"])
def test_release_at_or_before_watermark_is_noop(spark, new_lake, release, day):
    lake = new_lake(works=STORED_WORKS)
    old_release = replace(release, date=day)
    before = lake.works.current(), lake.watermark.get()
    assert plan_snapshot(spark, old_release, lake.watermark.get()).isEmpty()
    assert not load_snapshot(lake, old_release)
    assert (lake.works.current(), lake.watermark.get()) == before


def test_malformed_dates_are_rejected(spark, release):
    with pytest.raises(ValueError, match="expected a day"):
        replace(release, date="2026-9-23")
    with pytest.raises(ValueError, match="expected a day"):
        plan_snapshot(spark, release, watermark="June")


@pytest.mark.parametrize("mistaken", ["works_path", "deletions_path"])
def test_schema_mismatch_fails_load_without_advancing_watermark(
    new_lake, release, parquet, mistaken
):
    lake = new_lake(works=STORED_WORKS)
    with pytest.raises(SourceFormatError, match="has no column"):
        load_snapshot(
            lake, replace(release, **{mistaken: parquet(WORKS, *STORED_WORKS)})
        )
    assert lake.watermark.get() == "2026-06-24"


@pytest.mark.parametrize("in_folders", [False, True])
def test_missing_nested_field_fails_load_and_leaves_state_unchanged(
    new_lake, release, tmp_path, in_folders
):
    incomplete_schema = struct(
        rows.RAW_SNAPSHOT_SCHEMA, primary_topic=struct(id=STRING, display_name=STRING)
    )
    partition_files = [
        tmp_path / "days" / f"updated_date=2026-08-0{day}" / "0.parquet"
        for day in (1, 2)
    ]
    invalid_path = rows.write(
        partition_files[0], incomplete_schema, [snapshot_row("updated")]
    )
    rows.write(partition_files[1], rows.RAW_SNAPSHOT_SCHEMA, [snapshot_row("new")])
    lake = new_lake(works=STORED_WORKS)
    before = state(lake)
    path = str(tmp_path / "days") if in_folders else invalid_path
    with pytest.raises(SourceFormatError, match="primary_topic.subfield.id"):
        load_snapshot(lake, replace(release, works_path=path))
    assert state(lake) == before


def test_load_recovers_from_crash_at_any_step(new_lake, release):
    job = partial(load_snapshot, release=release)
    assert_recovers_from_any_crash(partial(new_lake, works=STORED_WORKS), job, state)


def test_deletions_are_idempotent_and_do_not_advance_watermark(new_lake, release):
    lake = new_lake(works=STORED_WORKS)
    deleted_df = apply_deletions(lake, release.deletions_path)
    assert collect_sorted_tuples(deleted_df) == [
        ("deleted", "snapshot", 2025, "2026-12-01")
    ]
    assert lake.works.read().count() == len(STORED_WORKS) - 1

    version = lake.works.current()
    assert apply_deletions(lake, release.deletions_path).isEmpty()
    assert (lake.works.current(), lake.watermark.get()) == (version, "2026-06-24")


@pytest.fixture
def rebuild(release, parquet):
    feed_path = parquet(
        rows.RAW_FEED_SCHEMA,
        rows.feed_record("deleted"),
        rows.feed_record("new", version=1),
    )
    return partial(
        rebuild_works, snapshot=release, feed_path=feed_path, fetch_date="2026-10-06"
    )


def test_rebuild_replaces_existing_works_only_after_new_data_is_ready(
    new_lake, rebuild
):
    lake = new_lake(works=STORED_WORKS)
    assert run_with_injected_failure(1, partial(rebuild, lake))
    assert lake.works.read().count() == len(STORED_WORKS)
    rebuild(lake)
    assert dict(state(lake)[0]) == {
        "ahead": "from the snapshot",
        "deleted": "from fetch 6",
        "new": "from the snapshot",
        "untouched": "from the snapshot",
        "updated": "from the snapshot",
    }


def test_incremental_load_after_failed_rebuild_matches_clean_load(
    new_lake, release, rebuild
):
    clean_lake = new_lake(works=STORED_WORKS)
    failed_lake = new_lake(works=STORED_WORKS)
    with pytest.raises(Exception, match="mistyped"):
        rebuild(
            failed_lake,
            snapshot=replace(release, works_path=f"{release.works_path}-mistyped"),
        )
    assert run_with_injected_failure(1, partial(rebuild, failed_lake))
    for lake in (clean_lake, failed_lake):
        load_snapshot(lake, release)
    assert state(failed_lake) == state(clean_lake)


def test_rebuild_recovers_from_crash_at_any_step(new_lake, rebuild):
    assert_recovers_from_any_crash(
        partial(new_lake, works=STORED_WORKS), rebuild, state
    )
