"""Test streaming ingestion of the publisher's CSV folders. Malformed files are synthetic."""

import csv
import io
from functools import partial

import pytest

from lakeproducts.cli import main
from lakeproducts.streaming.releases import read_csv_arrivals, stream_csv_releases
from tests import rows
from tests.comparing import collect_sorted_tuples
from tests.rows import folder_of, raw_register_row, value
from tests.stopping import read_all_text, assert_recovers_from_any_crash


@pytest.fixture
def watched(tmp_path):
    return tmp_path / "watched"


@pytest.fixture
def arrive(watched):
    """Provide a function that adds a CSV folder with one row per amount, then `trailing_text`."""

    def write_release(folder, *amounts, omit_column="release_folder", trailing_text=""):
        columns = [
            name
            for name in rows.RAW_REGISTER_SCHEMA.names
            if name not in ("release_folder", omit_column)
        ]
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, columns[::-1], extrasaction="ignore")
        writer.writeheader()
        for i, amount in enumerate(amounts, start=1):
            writer.writerow(raw_register_row(0, f"F{i}", amount, city="two\r\nlines"))
        (watched / folder).mkdir(parents=True)
        (watched / folder / "air.csv").write_bytes(
            (buffer.getvalue() + trailing_text).encode("utf-8-sig")
        )

    return write_release


def test_stream_records_outcome_per_folder_and_continues_after_rejections(
    new_lake, watched, arrive
):
    lake = new_lake(history=[value("F1")])
    arrive("notes 100%", "1")
    arrive(folder_of(16), "1")
    arrive(folder_of(17), "6", "7")
    arrive(folder_of(17, 1), "8")
    arrive(folder_of(18), "about 5")
    assert len(stream_csv_releases(lake, str(watched))) == 5

    arrive(folder_of(18, 1), "9")
    arrive(folder_of(19), "9", omit_column="releases")
    arrive(folder_of(20), "9", trailing_text="too,few\r\n")
    arrive(folder_of(100), "6")
    assert len(stream_csv_releases(lake, str(watched))) == 4
    assert stream_csv_releases(lake, str(watched)) == []

    assert {
        folder: tuple(outcome)
        for folder, *outcome in collect_sorted_tuples(read_csv_arrivals(lake))
    } == {
        "notes 100%": (None, "not a release", None, 0, 0),
        folder_of(16): (16, "skipped", None, 0, 0),
        folder_of(17): (17, "applied", 2, 1, 2),
        folder_of(17, 1): (17, "skipped", None, 0, 0),
        folder_of(18): (18, "refused", 1, 0, 0),
        folder_of(18, 1): (18, "skipped", None, 0, 0),
        folder_of(19): (19, "refused", 1, 0, 0),
        folder_of(20): (20, "refused", 2, 0, 0),
        folder_of(100): (100, "applied", 1, 1, 0),
    }
    assert collect_sorted_tuples(
        lake.history.read_current(), "facility_id", "releases_kg"
    ) == [("F1", 6.0)]
    assert lake.release_version.get() == 100
    assert rows.PERSON not in read_all_text(lake)


def test_rejected_release_fails_only_the_run_that_processes_it(
    spark, tmp_path, watched, arrive
):
    arrive(folder_of(17), "about 5")
    argv = ["stream-history", f"--lake={tmp_path / 'lake'}", f"--register={watched}"]
    assert (main(argv), main(argv)) == (1, 0)


def test_history_and_outcomes_recover_from_crash_at_any_step(new_lake, watched, arrive):
    def read_state(lake):
        history = collect_sorted_tuples(lake.history.read().drop("loaded_at"))
        return (
            history,
            collect_sorted_tuples(read_csv_arrivals(lake)),
            lake.release_version.get(),
        )

    arrive(folder_of(17), "6", "7")
    job = partial(stream_csv_releases, watched_path=str(watched))
    assert_recovers_from_any_crash(
        partial(new_lake, history=[value("F1")]), job, read_state
    )
