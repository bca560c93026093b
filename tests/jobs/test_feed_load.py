"""Tests for landing and upserting the daily feed."""

import json
from functools import partial

import pytest

from lakeproducts.jobs.feed_load import (
    catch_up_feed,
    land_feed,
    load_feed,
    load_feed_pages,
)
from tests import rows
from tests.comparing import collect_sorted_tuples
from tests.rows import authorship, feed_record, work
from tests.stopping import (
    read_all_text,
    assert_recovers_from_any_crash,
    find_orphaned_paths,
)

TODAY = "2026-10-06"
STORED_WORKS = [work("updated"), work("ahead", version=25)]


@pytest.fixture
def feed(parquet):
    return parquet(
        rows.RAW_FEED_SCHEMA,
        *map(feed_record, ("updated", "ahead", "new", "new")),
        feed_record("updated", version=15, day=4),
        feed_record("new", day=4),
        {"id": "bare", "fetch_date": TODAY},
    )


def state(lake):
    return collect_sorted_tuples(
        lake.works.read(), "id", "title"
    ), collect_sorted_tuples(lake.feed_landing.read(), "id")


def test_landing_flattens_records_and_drops_personal_data(new_lake, parquet):
    record = feed_record(
        "W1",
        authorships=[
            authorship(("I2", "XB"), ("I1", None)),
            {"author": {"display_name": rows.PERSON}},
            None,
            authorship(("", ""), ("I2", "XA")),
        ],
        primary_topic={"id": "T7", "display_name": "Gels", "score": 0.9},
        sustainable_development_goals=[{"id": "G9"}, {"id": "G9"}],
        created_date="2026-09-01",
    )
    lake = new_lake()
    land_feed(
        lake, parquet(rows.RAW_FEED_SCHEMA, record, {"id": "bare", "fetch_date": TODAY})
    )
    columns = (
        "id",
        "institution_ids",
        "country_codes",
        "sdg_ids",
        "topic_name",
        "created_date",
    )
    assert collect_sorted_tuples(lake.feed_landing.read(), *columns) == [
        (
            "W1",
            ["I2", "I1"],
            ["XB", "XA"],
            ["G9", "G9"],
            "Gels",
            "2026-09-01T00:00:00.000000",
        ),
        ("bare", [], [], [], None, None),
    ]
    assert "Gels" in read_all_text(lake)
    assert not any(text in read_all_text(lake) for text in (rows.PERSON, rows.PLACE))


def test_load_upserts_and_timestamps_only_new_or_updated_works(new_lake, feed):
    lake = new_lake(works=STORED_WORKS)
    assert load_feed(lake, feed, TODAY) == 3
    actual = collect_sorted_tuples(
        lake.works.read(), "id", "source", "is_xpac", "loaded_at"
    )
    assert [
        (*columns, loaded_at != rows.OLD_TIMESTAMP) for *columns, loaded_at in actual
    ] == [
        ("ahead", "snapshot", False, False),
        ("bare", "api", False, True),
        ("new", "api", False, True),
        ("updated", "api", False, True),
    ]
    assert lake.feed_landing.values() == [TODAY]
    assert lake.watermark.get() == "2026-06-24"
    assert find_orphaned_paths(lake) == []


def test_loads_json_lines_partitioned_by_fetch_date(new_lake, tmp_path):
    record = feed_record("W1", referenced_works=["not declared"])
    partition_dir = tmp_path / "feed.jsonl" / f"fetch_date={record.pop('fetch_date')}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "page-1.json").write_text(json.dumps(record))
    lake = new_lake()
    load_feed(lake, str(partition_dir.parent), TODAY)
    assert collect_sorted_tuples(lake.works.read(), "id", "country_codes") == [
        ("W1", ["XA"])
    ]


@pytest.mark.parametrize("day", [TODAY, "2026-10-05"], ids=["again", "empty day"])
def test_load_without_changes_creates_no_table_version(new_lake, feed, day):
    lake = new_lake()
    load_feed(lake, feed, TODAY)
    version = lake.works.current()
    assert load_feed(lake, feed, day) == 0
    assert lake.works.current() == version


def test_malformed_fetch_date_is_rejected(new_lake, feed):
    with pytest.raises(ValueError, match="expected a day"):
        load_feed(new_lake(), feed, "../2026-10-06")


@pytest.mark.parametrize("column", ["publication_date", "created_date", "updated_date"])
def test_malformed_date_fails_load_even_in_superseded_record(new_lake, parquet, column):
    lake = new_lake(works=STORED_WORKS)
    malformed_record = feed_record("W1", version=1, **{column: "last week"})
    with pytest.raises(Exception, match="not an ISO date"):
        load_feed(
            lake,
            parquet(rows.RAW_FEED_SCHEMA, feed_record("W1"), malformed_record),
            TODAY,
        )
    assert lake.works.read().count() == len(STORED_WORKS)
    assert find_orphaned_paths(lake) == []


def test_catch_up_matches_sequential_daily_loads(new_lake, feed):
    catch_up_lake = new_lake(works=STORED_WORKS)
    daily_lake = new_lake(works=STORED_WORKS)
    summary_df = catch_up_feed(catch_up_lake, feed)
    for day in ("2026-10-04", TODAY):
        load_feed(daily_lake, feed, day)
    assert state(catch_up_lake) == state(daily_lake)
    assert collect_sorted_tuples(summary_df) == [
        ("2026-10-04", 2, 1, 1, 0, 3),
        (TODAY, 5, 1, 1, 2, 4),
    ]
    assert collect_sorted_tuples(
        catch_up_feed(catch_up_lake, feed), "inserted", "updated"
    ) == [(0, 0), (0, 0)]


@pytest.mark.parametrize("job", [partial(load_feed, fetch_date=TODAY), catch_up_feed])
def test_feed_load_recovers_from_crash_at_any_step(new_lake, feed, job):
    job = partial(job, records_path=feed)
    assert_recovers_from_any_crash(partial(new_lake, works=STORED_WORKS), job, state)


def undated(work_id, **columns):
    record = feed_record(work_id, **columns)
    del record["fetch_date"]
    return record


def test_missing_fetch_date_defaults_to_requested_date_or_fails(new_lake, tmp_path):
    path = tmp_path / "feed.jsonl"
    path.write_text(json.dumps(undated("W1")))
    lake = new_lake()
    with pytest.raises(Exception, match="has no fetch_date"):
        land_feed(lake, str(path))
    assert load_feed(lake, str(path), TODAY) == 1
    assert collect_sorted_tuples(lake.feed_landing.read(), "id", "fetch_date") == [
        ("W1", TODAY)
    ]


@pytest.fixture
def pages(tmp_path_factory):
    """Return a factory that writes one page file per string or record list to a new directory."""

    def write_pages(*contents):
        pages_dir = tmp_path_factory.mktemp("pages")
        for page_number, content in enumerate(contents):
            page = {"meta": {"count": 0}, "results": content}
            text = content if isinstance(content, str) else json.dumps(page, indent=1)
            (pages_dir / f"{page_number}.json").write_text(text)
        return str(pages_dir)

    return write_pages


def test_all_pages_land_in_requested_date_partition(new_lake, pages):
    lake = new_lake(works=STORED_WORKS)
    pages_dir = pages(
        [undated("updated"), undated("ahead")], [], [undated("new", title='é "\n')]
    )
    result = load_feed_pages(lake, pages_dir, TODAY)
    assert result.landed == 3
    changed = collect_sorted_tuples(result.changes.rows, "id", "title")
    assert changed == [("new", 'é "\n'), ("updated", "from fetch 6")]
    assert rows.PERSON not in read_all_text(lake)

    version = lake.works.current()
    assert load_feed_pages(lake, pages([]), TODAY).landed == 0
    assert (lake.works.current(), lake.feed_landing.read().count()) == (version, 0)


# These pages are deliberately corrupt.
@pytest.mark.parametrize(
    ("page", "complaint"),
    [
        ('{"results": [{"id": "W1"}', "MALFORMED"),
        ('{"results": []}{"results": [{"id": "W1"}]}', "MALFORMED"),
        ('{"results": [{"id": "W1", "cited_by_count": "many"}]}', "MALFORMED"),
        ('{"error": "try again later"}', "not one page"),
        ('{"results": [{"title": "nameless"}]}', "has no id"),
        ('{"results": [null]}', "has no id"),
        ("", "empty file"),
    ],
)
def test_malformed_page_fails_load(new_lake, pages, page, complaint):
    lake = new_lake()
    with pytest.raises(Exception, match=complaint):
        load_feed_pages(lake, pages([undated("sound")], page), TODAY)
    assert (lake.feed_landing.values(), lake.works.current().number) == ([], 0)
