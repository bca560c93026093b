"""Each stream produces the same result regardless of input batching and after crash recovery."""

from datetime import timedelta
from functools import partial
from itertools import count
from random import Random

import pytest
from pyspark.sql.types import StructType

from lakeproducts import schemas
from lakeproducts.jobs.feed_load import land_feed, load_feed
from lakeproducts.jobs.maintenance import maintain_lake
from lakeproducts.plans.research import countable_works, works_by_country_year
from lakeproducts.queries import streams_sql
from lakeproducts.sources.files import stream_source
from lakeproducts.streaming import feed, releases, runs
from tests import datasets, rows
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.datasets import NOW
from tests.rows import authorship, feed_record, raw_register_row, value, work
from tests.stopping import (
    read_all_text,
    assert_recovers_from_any_crash,
    run_with_injected_failure,
)

EDGE_CASE_TABLES = datasets.make_edge_case_tables()


@pytest.fixture
def watched(tmp_path):
    source_dir = tmp_path / "watched"
    source_dir.mkdir()
    return source_dir


@pytest.fixture
def arrive(watched):
    """Return a function that writes rows to a new Parquet file in the watched directory."""
    file_ids = count()
    return lambda schema, records: rows.write(
        watched / f"{next(file_ids)}.parquet", schema, records
    )


def split_into_three_batches(records):
    shuffled = Random(2).sample(records, len(records))
    return [shuffled[offset::3] for offset in range(3)]


def get_feed_records_for_day(day):
    return [
        record
        for record in EDGE_CASE_TABLES["feed_records"]
        if record["fetch_date"] == f"2026-10-0{day}"
    ]


def test_works_stream_matches_sql_with_replayed_day(new_lake, parquet, odd_data):
    lake = new_lake(works=EDGE_CASE_TABLES["works"])
    for day in (1, 2, 1, 6):
        land_feed(lake, parquet(rows.RAW_FEED_SCHEMA, *get_feed_records_for_day(day)))
        feed.stream_works(lake)
    works_df = lake.works.read().drop("loaded_at")
    assert_matches_sql(works_df, odd_data, streams_sql.FEED_STREAM_UPSERT)


def test_country_year_stream_matches_sql_with_replayed_day(new_lake, parquet, odd_data):
    lake = new_lake(works=EDGE_CASE_TABLES["works"])
    for day in (1, 2, 1, 6):
        land_feed(lake, parquet(rows.RAW_FEED_SCHEMA, *get_feed_records_for_day(day)))
        aggregates_df = feed.stream_country_year(lake, NOW.date())
    assert_matches_sql(aggregates_df, odd_data, streams_sql.FEED_STREAM_COUNTRY_YEAR)


@pytest.mark.parametrize(
    "stream", [feed.stream_works, partial(feed.stream_country_year, as_of=NOW.date())]
)
def test_relanding_a_day_replaces_its_malformed_batch(new_lake, parquet, stream):
    malformed_batch = [
        feed_record("only in the first"),
        feed_record("W1", publication_date="last week"),
    ]
    corrected_path = parquet(rows.RAW_FEED_SCHEMA, feed_record("W1"))
    stream_lake = new_lake(works=[work("W0")])
    batch_lake = new_lake(works=[work("W0")])
    land_feed(stream_lake, parquet(rows.RAW_FEED_SCHEMA, *malformed_batch))
    with pytest.raises(Exception, match="not an ISO date"):
        stream(stream_lake)
    land_feed(stream_lake, corrected_path)
    stream(stream_lake)
    load_feed(batch_lake, corrected_path, "2026-10-06")
    assert_same_rows(
        *(lake.works.read().drop("loaded_at") for lake in (stream_lake, batch_lake))
    )


def test_stream_and_batch_agree_on_rounding_ties_and_very_large_fwci(new_lake, parquet):
    fwci_by_country = {
        "XA": [1.0881, 2.8476],
        "XB": [1e19, 3.0],
        "XC": [1.7e308] * 2,
        "XE": [-1e-4, 0.0],
    }
    existing_works = [
        work(f"{code} {index}", fwci=fwci, country_codes=[code])
        for code in fwci_by_country
        for index, fwci in enumerate(fwci_by_country[code])
    ]
    lake = new_lake(
        works=[
            *existing_works,
            work("taken back", fwci=1e300, country_codes=["XA", "XB"]),
        ]
    )
    land_feed(
        lake,
        parquet(rows.RAW_FEED_SCHEMA, feed_record("taken back", is_retracted=True)),
    )
    aggregates_df = feed.stream_country_year(lake, NOW.date())
    expected_means = [("XA", 1.9679), ("XB", 5e18), ("XC", 1.7e308), ("XE", -1e-4)]
    for result_df in aggregates_df, works_by_country_year(
        countable_works(lake.works.read(), NOW.date())
    ):
        assert (
            collect_sorted_tuples(result_df, "country_code", "mean_fwci")
            == expected_means
        )


def test_aggregates_subtract_superseded_version_after_crash_at_any_step(
    new_lake, parquet
):
    updated_record = feed_record(
        "moved", authorships=[authorship(("I1", "XB"))], fwci=0.5
    )
    feed_path = parquet(
        rows.RAW_FEED_SCHEMA,
        updated_record,
        feed_record("retracted", is_retracted=True),
    )
    for step in count(1):
        lake = new_lake(works=[work("moved", fwci=9.0), work("retracted")])
        land_feed(lake, feed_path)
        run_stream = partial(feed.stream_country_year, lake, NOW.date())
        crashed = run_with_injected_failure(step, run_stream)
        assert collect_sorted_tuples(
            run_stream(), "country_code", "works", "mean_fwci"
        ) == [("XB", 1, 0.5)]
        if not crashed:
            break
    assert step > 3


def test_aggregates_reflect_table_overwrite_and_year_rollover(new_lake, frame):
    def get_streamed_years(as_of):
        aggregates_df = feed.stream_country_year(lake, as_of)
        return [
            year for (year,) in collect_sorted_tuples(aggregates_df, "publication_year")
        ]

    lake = new_lake(works=[work("W1")])
    assert get_streamed_years(NOW.date()) == [2025]
    new_works = [work(f"W{year}", publication_year=year) for year in (2026, 2027)]
    lake.works.replace(frame(schemas.WORKS, *new_works))
    assert get_streamed_years(NOW.date()) == [2026]
    assert get_streamed_years(NOW.date().replace(year=2027)) == [2026, 2027]


def test_aggregates_keep_updating_after_old_table_versions_expire(new_lake, parquet):
    lake = new_lake(works=[work("W1")])
    for day in (1, 2):
        land_feed(
            lake, parquet(rows.RAW_FEED_SCHEMA, feed_record(f"of day {day}", day=day))
        )
        aggregates_df = feed.stream_country_year(lake, NOW.date())
        reclaimable = maintain_lake(lake, retention=timedelta(0))
    assert collect_sorted_tuples(aggregates_df, "country_code", "works") == [("XA", 3)]
    assert any("/streams/country_year/totals/" in folder for folder in reclaimable)
    active_files = aggregates_df.inputFiles() + lake.works.read().inputFiles()
    assert not any(folder in file for folder in reclaimable for file in active_files)


def test_versions_stream_does_not_double_count_after_crash(
    spark, new_lake, watched, arrive, odd_data
):
    def run_stream():
        source_df = stream_source(
            spark, str(watched), schemas.FEED_RECORDS, files_per_batch=1
        )
        return feed.stream_versions(lake, source_df)

    lake = new_lake()
    for batch in split_into_three_batches(EDGE_CASE_TABLES["feed_records"]):
        arrive(rows.RAW_FEED_SCHEMA, batch)
    assert run_with_injected_failure(2, run_stream)
    assert_matches_sql(run_stream(), odd_data, streams_sql.FEED_STREAM_VERSIONS)


def test_job_problems_stream_handles_out_of_order_runs(
    spark, new_lake, frame, watched, arrive, odd_data
):
    lake = new_lake()
    jobs_df = frame(schemas.WATCHED_JOBS, *EDGE_CASE_TABLES["watched_jobs"])
    runs_df = stream_source(spark, str(watched), schemas.JOB_RUNS)
    run_stream = partial(runs.stream_job_problems, lake, runs_df, jobs_df, NOW)
    for batch in split_into_three_batches(EDGE_CASE_TABLES["job_runs"]):
        arrive(schemas.JOB_RUNS, batch)
        assert run_with_injected_failure(1, run_stream)
        problems_df = run_stream()
    assert_matches_sql(problems_df, odd_data, streams_sql.RUN_WATCH_STREAM)


def test_outcomes_stream_handles_out_of_order_runs(
    spark, new_lake, watched, arrive, odd_data
):
    runs_df = stream_source(spark, str(watched), schemas.JOB_RUNS)
    run_stream = partial(runs.stream_outcomes, new_lake(), runs_df)
    for step, batch in enumerate(
        [*split_into_three_batches(EDGE_CASE_TABLES["job_runs"]), []], start=1
    ):
        arrive(schemas.JOB_RUNS, batch)
        run_with_injected_failure(step, run_stream)
        outcomes_df = run_stream()
    assert_matches_sql(outcomes_df, odd_data, streams_sql.RUN_OUTCOMES_STREAM)


def test_release_stream_matches_sql_with_one_release_per_batch(
    new_lake, watched, arrive, odd_data
):
    lake = new_lake(history=EDGE_CASE_TABLES["air_releases"])
    for folder in [
        "",
        *map(rows.folder_of, (15, 17, 18, 19, 100)),
        rows.folder_of(100, 1),
    ]:
        batch = [
            row
            for row in EDGE_CASE_TABLES["release_rows"]
            if row["release_folder"] == folder
        ]
        arrive(rows.RAW_REGISTER_SCHEMA, batch)
        releases.stream_history(lake, str(watched))
    history_df = lake.history.read().drop("loaded_at")
    assert_matches_sql(history_df, odd_data, streams_sql.RELEASE_STREAM_HISTORY)
    assert lake.release_version.get() == 100
    assert rows.PERSON not in read_all_text(lake)


def test_rejected_version_is_not_retried_in_later_batch(new_lake, watched, arrive):
    lake = new_lake(history=[value("F1")])
    for row in (
        raw_register_row(17, "F1", "?"),
        raw_register_row(17, "F1", release_folder=rows.folder_of(17, 1)),
    ):
        arrive(rows.RAW_REGISTER_SCHEMA, [row])
        releases.stream_history(lake, str(watched))
    assert lake.release_version.get() == 16


def test_missing_column_fails_stream_instead_of_writing_nulls(
    new_lake, watched, arrive
):
    incomplete_schema = StructType(
        [field for field in rows.RAW_REGISTER_SCHEMA if field.name != "releases"]
    )
    arrive(incomplete_schema, [raw_register_row(17, "F1")])
    with pytest.raises(Exception, match="has no column releases"):
        releases.stream_history(new_lake(history=[value("F1")]), str(watched))


def test_release_stream_recovers_from_crash_at_any_step(new_lake, watched, arrive):
    arrive(
        rows.RAW_REGISTER_SCHEMA,
        [raw_register_row(17, "F1", "6"), raw_register_row(18, "F1", "?")],
    )
    assert_recovers_from_any_crash(
        partial(new_lake, history=[value("F1")]),
        partial(releases.stream_history, watched_path=str(watched)),
        lambda lake: (
            collect_sorted_tuples(lake.history.read().drop("loaded_at")),
            lake.release_version.get(),
        ),
    )
