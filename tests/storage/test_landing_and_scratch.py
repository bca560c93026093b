"""Test landing zones, file format round trips and the shared scratch space."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from lakeproducts.schemas import DOUBLE, STRING, struct
from lakeproducts.storage import scratch
from lakeproducts.storage.files import Location
from lakeproducts.storage.formats import GZIPPED_CSV, JSON_LINES
from lakeproducts.storage.landing import LandingZone
from tests.comparing import get_physical_plan, collect_sorted_tuples
from tests.datasets import EDGE_CASE_TEXTS

SCHEMA = struct(text=STRING, number=DOUBLE, note=STRING, day=STRING)


@pytest.fixture(params=[JSON_LINES, GZIPPED_CSV], ids=["json", "csv"])
def zone(request, spark, tmp_path):
    return LandingZone(
        Location(spark, str(tmp_path / "zone")), request.param, SCHEMA, "day"
    )


def test_strings_and_numbers_round_trip_unchanged(zone, frame):
    # Fuzz with random strings of characters that have special meaning in JSON or CSV.
    rng, alphabet = Random(11), '",\\\n\r\t #\0\ufeff\u2028{}aé😀'
    fuzz_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)
    ]
    numbers = [None, 0.1, -1e-300, 1.7976931348623157e308, 1234567890.1234567]
    records = [
        {
            "text": text,
            "number": rng.choice(numbers),
            "note": text[::-1],
            "day": "monday",
        }
        for text in [*EDGE_CASE_TEXTS, *fuzz_texts, "long " * 100_000]
    ]
    df = frame(SCHEMA, *records)
    assert zone.land(df, "monday") == len(records)
    assert collect_sorted_tuples(zone.read()) == collect_sorted_tuples(df)


def test_redelivery_replaces_only_its_own_partition(zone, frame):
    initial_df = frame(
        SCHEMA, *({"text": "first", "day": day} for day in ("1", "2", "3"))
    )
    assert zone.land_each(initial_df) == ["1", "2", "3"]
    zone.land(frame(SCHEMA, {"text": "second"}), "2")
    assert zone.land(frame(SCHEMA), "3") == 0
    assert collect_sorted_tuples(zone.read(), "day", "text") == [
        ("1", "first"),
        ("2", "second"),
    ]
    assert zone.superseded() == [f"{zone.root}/day={day}/delivery=1" for day in "23"]


def test_staged_files_are_invisible_and_deleted_unless_accepted(zone, frame):
    df = frame(SCHEMA, {"text": "good", "day": "1"}, {"text": "bad", "day": "2"})
    with zone.staged(df) as staged:
        assert zone.read().isEmpty()
        zone.accept(staged, "1")
    assert [path.name for path in Path(str(zone.root)).iterdir()] == ["day=1"]


def test_materialize_writes_to_checkpoint_dir_and_truncates_lineage(spark):
    materialized = scratch.materialize(spark.range(5))
    assert str(materialized.folder).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert materialized.row_count == materialized.rows.count() == 5
    assert "Range" not in get_physical_plan(materialized.rows)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


@pytest.mark.parametrize(
    ("rows", "join"), [(100, "BroadcastHashJoin"), (101, "SortMergeJoin")]
)
def test_join_side_is_broadcast_only_within_row_limit(spark, monkeypatch, rows, join):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 100)
    right_df = scratch.materialize(spark.range(rows)).join_side()
    assert join in get_physical_plan(
        spark.range(10**9).join(right_df.filter("id > 3").select("id"), "id")
    )
