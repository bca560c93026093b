"""Test upserts against a plain Python reference that applies changes sequentially."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, count

from lakeproducts.operators import upsert
from lakeproducts.schemas import BOOLEAN, INT, STRING, struct
from tests.comparing import collect_sorted_tuples

TARGET_SCHEMA = struct(key=STRING, version=INT, text=STRING)
CHANGES_SCHEMA = struct(TARGET_SCHEMA, in_scope=BOOLEAN)
BATCHES_SCHEMA = struct(TARGET_SCHEMA, batch=INT)

ABSENT = "absent"


def row(key, version, text="stored", **columns):
    return {"key": key, "version": version, "text": text, **columns}


def test_latest_per_key_sorts_null_versions_last_and_keeps_entire_row(frame):
    df = frame(
        TARGET_SCHEMA,
        row("a", None),
        row("a", 1),
        row("a", 2, text=None),
        row("b", None),
    )
    latest_df = upsert.get_latest_per_key(df, ["key"], ["version"], copies=count("*"))
    assert collect_sorted_tuples(latest_df) == [
        ("a", 2, None, 3),
        ("b", None, "stored", 1),
    ]


MERGE_CASES = {
    "later": (1, [(2, True)], upsert.UPDATE),
    "equal": (2, [(2, True)], upsert.KEEP),
    "earlier": (2, [(1, True)], upsert.KEEP),
    "stored without version": (None, [(2, True)], upsert.KEEP),
    "incoming without version": (1, [(None, True)], upsert.KEEP),
    "new": (ABSENT, [(1, True), (1, True)], upsert.INSERT),
    "new without version": (ABSENT, [(None, True)], upsert.INSERT),
    "left in an earlier version": (5, [(1, False)], upsert.DELETE),
    "left and came back": (1, [(2, False), (3, True)], upsert.UPDATE),
    "came and left": (ABSENT, [(1, True), (2, False)], None),
    "untouched": (1, [], upsert.KEEP),
}


@pytest.fixture
def merge_inputs(frame):
    target_rows = [
        row(key, target_version)
        for key, (target_version, _, _) in MERGE_CASES.items()
        if target_version != ABSENT
    ]
    changes = [
        row(key, version, "incoming", in_scope=in_scope)
        for key, (_, incoming, _) in MERGE_CASES.items()
        for version, in_scope in incoming
    ]
    return frame(TARGET_SCHEMA, *target_rows), frame(CHANGES_SCHEMA, *changes)


def test_merge_actions(merge_inputs):
    actions_df = upsert.classify_merge_actions(*merge_inputs, ["key"], "version")
    expected = {key: action for key, (_, _, action) in MERGE_CASES.items() if action}
    assert dict(collect_sorted_tuples(actions_df, "key", "action")) == expected


def test_merge_applies_actions_and_is_idempotent(merge_inputs):
    merged_df = upsert.merge(*merge_inputs, ["key"], "version")
    text_by_action = {
        upsert.KEEP: "stored",
        upsert.INSERT: "incoming",
        upsert.UPDATE: "incoming",
    }
    expected = {
        key: text_by_action[action]
        for key, (*_, action) in MERGE_CASES.items()
        if action in text_by_action
    }
    assert dict(collect_sorted_tuples(merged_df, "key", "text")) == expected
    assert collect_sorted_tuples(
        upsert.merge(merged_df, merge_inputs[1], ["key"], "version")
    ) == collect_sorted_tuples(merged_df)


def test_deletion_takes_precedence_over_any_version(frame):
    target_df = frame(
        TARGET_SCHEMA, row("stored", 9), row("updated", 1), row("spared", 1)
    )
    changes_df = frame(
        CHANGES_SCHEMA, row("updated", 2, in_scope=True), row("new", 2, in_scope=True)
    )
    deletions_df = frame(
        TARGET_SCHEMA,
        *(row(key, 0) for key in ("stored", "updated", "new", "new", "other")),
    )
    merged_df = upsert.merge(target_df, changes_df, ["key"], "version", deletions_df)
    assert collect_sorted_tuples(merged_df, "key") == [("spared",)]


@pytest.fixture(scope="module")
def every_history():
    """Generate one key per combination of target state and incoming versions in three batches."""
    version_cases = [[], [None], [1], [2], [3], [None, 1], [3, 2, 2]]
    target_rows, changes = [], []
    for key, (target_version, *batches) in enumerate(
        product([ABSENT, None, 2], version_cases, version_cases, version_cases)
    ):
        if target_version != ABSENT:
            target_rows.append(row(str(key), target_version))
        for batch, versions in enumerate(batches):
            changes += [
                row(str(key), version, f"batch {batch}", batch=batch)
                for version in versions
            ]
    return target_rows, changes


def apply_batches_sequentially(target_rows, changes):
    """Apply each batch's latest rows in order; return upserted rows and actions per key and batch."""
    table = {record["key"]: record for record in target_rows}
    upserted, actions = {}, {}
    for change in sorted(
        changes, key=lambda record: (record["batch"], -(record["version"] or 0))
    ):
        key = change["key"]
        key_batch = (change["key"], change["batch"])
        if key_batch in actions:
            continue
        if key not in table:
            actions[key_batch] = upsert.INSERT
        elif table[key]["version"] and (change["version"] or 0) > table[key]["version"]:
            actions[key_batch] = upsert.UPDATE
        else:
            actions[key_batch] = upsert.KEEP
            continue
        table[key] = upserted[key] = change
    return upserted, actions


def test_upserted_rows_match_sequential_reference(frame, every_history):
    target_rows, changes = every_history
    inputs = frame(TARGET_SCHEMA, *target_rows), frame(BATCHES_SCHEMA, *changes)
    actual = upsert.get_rows_to_upsert(
        *inputs, ["key"], "version", col("batch")
    ).collect()
    expected, _ = apply_batches_sequentially(target_rows, changes)
    assert len(actual) == len(expected)
    assert {record.key: record.asDict() for record in actual} == expected


def test_upsert_actions_match_sequential_reference(frame, every_history):
    target_rows, changes = every_history
    inputs = frame(TARGET_SCHEMA, *target_rows), frame(BATCHES_SCHEMA, *changes)
    _, actions = apply_batches_sequentially(target_rows, changes)
    record_counts = Counter((change["key"], change["batch"]) for change in changes)
    expected = sorted(
        (*key_batch, record_counts[key_batch], action)
        for key_batch, action in actions.items()
    )
    assert (
        collect_sorted_tuples(
            upsert.classify_upsert_actions(*inputs, ["key"], "version", "batch")
        )
        == expected
    )
