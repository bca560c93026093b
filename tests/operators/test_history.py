"""Tests for versioned (SCD Type 2) history: applying releases and querying the resulting changes."""

from random import Random

import pytest

from lakeproducts.operators import history
from lakeproducts.schemas import DOUBLE, INT, STRING, struct
from tests.comparing import collect_sorted_tuples

RELEASE_SCHEMA = struct(key=STRING, amount=DOUBLE, label=STRING)
HISTORY_SCHEMA = struct(RELEASE_SCHEMA, valid_from_version=INT, valid_to_version=INT)
KEY_COLUMNS = ["key"]


@pytest.fixture
def table(frame):
    """Return a factory that builds a DataFrame from tuples in schema column order."""
    return lambda schema, *rows: frame(
        schema, *(dict(zip(schema.names, row)) for row in rows)
    )


def test_release_closes_changed_or_withdrawn_rows_and_inserts_new_versions(table):
    before_df = table(
        HISTORY_SCHEMA,
        ("same", 1.0, "a", 3, None),
        ("withheld", None, None, 3, None),
        ("revised", 2.0, "a", 3, None),
        ("relabelled", 3.0, "a", 3, None),
        ("disclosed", None, "a", 3, None),
        ("withdrawn", 4.0, "a", 3, None),
        ("back", 5.0, "a", 2, 3),
    )
    release_df = table(
        RELEASE_SCHEMA,
        ("same", 1.0, "a"),
        ("withheld", None, None),
        ("revised", 2.5, "a"),
        ("relabelled", 3.0, "A"),
        ("disclosed", 0.0, "a"),
        ("back", 5.0, "a"),
        ("new", None, None),
    )
    after_df = history.apply_release(before_df, release_df, KEY_COLUMNS, 4)
    assert collect_sorted_tuples(after_df) == [
        ("back", 5.0, "a", 2, 3),
        ("back", 5.0, "a", 4, None),
        ("disclosed", None, "a", 3, 4),
        ("disclosed", 0.0, "a", 4, None),
        ("new", None, None, 4, None),
        ("relabelled", 3.0, "A", 4, None),
        ("relabelled", 3.0, "a", 3, 4),
        ("revised", 2.0, "a", 3, 4),
        ("revised", 2.5, "a", 4, None),
        ("same", 1.0, "a", 3, None),
        ("withdrawn", 4.0, "a", 3, 4),
        ("withheld", None, None, 3, None),
    ]
    assert collect_sorted_tuples(
        history.apply_release(after_df, release_df, KEY_COLUMNS, 4)
    ) == collect_sorted_tuples(after_df)


def test_release_closes_all_current_rows_for_key_if_any_differs(table):
    duplicate_rows = [("copies", 1.0, "a", 3, None)] * 2
    before_df = table(
        HISTORY_SCHEMA,
        *duplicate_rows,
        ("rivals", 1.0, "a", 2, None),
        ("rivals", None, "a", 3, None),
    )
    release_df = table(RELEASE_SCHEMA, ("copies", 1.0, "a"), ("rivals", 1.0, "a"))
    assert collect_sorted_tuples(
        history.apply_release(before_df, release_df, KEY_COLUMNS, 4)
    ) == [
        *duplicate_rows,
        ("rivals", None, "a", 3, 4),
        ("rivals", 1.0, "a", 2, 4),
        ("rivals", 1.0, "a", 4, None),
    ]


def test_as_of_version_reconstructs_every_release(table):
    rng = Random(5)
    releases = {
        version: [
            (f"k{key}", rng.choice([None, 1.0, 2.0]), rng.choice([None, "a"]))
            for key in rng.sample(range(40), size)
        ]
        for version, size in {1: 30, 2: 30, 4: 0, 5: 25, 6: 40}.items()
    }
    history_df = table(HISTORY_SCHEMA)
    for version, release in releases.items():
        updated_df = history.apply_release(
            history_df, table(RELEASE_SCHEMA, *release), KEY_COLUMNS, version
        )
        history_df = table(HISTORY_SCHEMA, *updated_df.collect())

    for version, release in releases.items():
        snapshot = collect_sorted_tuples(
            history.as_of_version(history_df, version), *RELEASE_SCHEMA.names
        )
        assert snapshot == collect_sorted_tuples(table(RELEASE_SCHEMA, *release))
    assert history.violations(history_df, KEY_COLUMNS).isEmpty()
    assert history.find_version_overlaps(history_df, KEY_COLUMNS, "amount").isEmpty()


def test_diff_release_lists_columns_that_differ_in_any_current_row(table):
    current_df = table(
        HISTORY_SCHEMA,
        ("k", 1.0, "old", 2),
        ("k", 7.0, "new", 3),
        ("gone", 2.0, "a", 3),
    )
    release_df = table(RELEASE_SCHEMA, ("k", 1.0, "new"), ("fresh", 3.0, "a"))
    assert collect_sorted_tuples(
        history.diff_release(current_df, release_df, KEY_COLUMNS, "amount")
    ) == [
        ("fresh", "new", [], None, 3.0),
        ("gone", "withdrawn", [], 2.0, None),
        ("k", "changed", ["amount", "label"], 7.0, 1.0),
    ]


def test_revisions_join_closed_row_to_all_immediate_successors(table):
    history_df = table(
        HISTORY_SCHEMA,
        ("forked", 1.0, "", 1, 2),
        ("forked", 2.0, "", 2, None),
        ("forked", None, "", 2, None),
        ("paused", 3.0, "", 1, 2),
        ("paused", 3.0, "", 3, None),
        ("hollow", 4.0, "", 2, 2),
    )
    revisions_df = history.get_revisions(history_df, KEY_COLUMNS, "amount")
    assert collect_sorted_tuples(
        revisions_df, "key", "previous", "revised", "change_type"
    ) == [
        ("forked", 1.0, None, "revised"),
        ("forked", 1.0, 2.0, "revised"),
        ("hollow", 4.0, 4.0, "revised"),
        ("paused", 3.0, None, "withdrawn"),
    ]


def test_detects_integrity_violations_and_version_overlaps(table):
    history_df = table(
        HISTORY_SCHEMA,
        ("touching", 1.0, "", 1, 2),
        ("touching", 2.0, "", 2, None),
        ("doubled", 1.0, "", 1, None),
        ("doubled", None, "", 3, None),
        ("doubled", 9.0, "", 4, 4),
        ("crossing", 1.0, "", 1, 3),
        ("crossing", 2.0, "", 2, None),
        ("crossing", 9.0, "", 2, 1),
    )
    assert collect_sorted_tuples(history.violations(history_df, KEY_COLUMNS)) == [
        ("crossing", "empty or reversed range"),
        ("doubled", "empty or reversed range"),
        ("doubled", "two current rows"),
    ]
    assert collect_sorted_tuples(
        history.find_version_overlaps(history_df, KEY_COLUMNS, "amount")
    ) == [
        ("crossing", 2, 2, 1.0, 2.0),
        ("doubled", 3, 2, 1.0, 1.0),
        ("doubled", 4, 2, 1.0, 1.0),
    ]
    assert history.count_history_rows(history_df) == (8, 4, 4)
