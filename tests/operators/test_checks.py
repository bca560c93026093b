"""Tests for data quality checks, schema contracts and table diffs."""

import json

from lakeproducts.operators import checks
from lakeproducts.operators.compare import diff_by_key
from lakeproducts.operators.contracts import Contract, ValidationResult
from lakeproducts.schemas import BIGINT, INT, STRING, struct
from tests.comparing import collect_sorted_tuples

SCHEMA = struct(name=STRING, size=INT)


def make_rows(*pairs):
    return [{"name": name, "size": size} for name, size in pairs]


def test_unique_check_counts_duplicates_and_ignores_keys_with_nulls(frame):
    df = frame(
        SCHEMA, *make_rows(("a", 1), ("a", 1), ("a", 2), ("A", None), ("A", None))
    )
    assert collect_sorted_tuples(checks.unique("name").violations(df)) == [
        ("A", 2),
        ("a", 3),
    ]
    assert collect_sorted_tuples(checks.unique("name", "size").violations(df)) == [
        ("a", 1, 2)
    ]


def test_nulls_violate_only_not_null_check(frame):
    df = frame(
        SCHEMA, *make_rows((None, None), ("", 0), ("it's", 1), ("b", 3), ("b", 4))
    )
    assert collect_sorted_tuples(checks.not_null("name").violations(df)) == [
        (None, None)
    ]
    assert collect_sorted_tuples(checks.within_range("size", 1, 3).violations(df)) == [
        ("", 0),
        ("b", 4),
    ]
    assert collect_sorted_tuples(
        checks.accepted_values("name", "it's", "b").violations(df)
    ) == [("", 0)]


def test_audit_reports_row_once_per_failed_check(frame):
    df = frame(SCHEMA, *make_rows(("a", 1), ("b", 9)))
    quality_checks = [
        checks.unique("name"),
        checks.within_range("size", 0, 5),
        checks.accepted_values("name", "a"),
    ]
    audit = checks.audit_table("things", df, ["name"], quality_checks)
    assert len(audit.checks) == 3
    assert [
        (*check, json.loads(record))
        for *check, record in collect_sorted_tuples(audit.violations)
    ] == [
        ("things", "name", "accepted_values", {"name": "b", "size": 9}),
        ("things", "size", "within_range", {"name": "b", "size": 9}),
    ]


def test_contract_validates_column_names_and_types_but_ignores_order():
    contract = Contract(SCHEMA)
    assert contract.judge_columns(struct(size=INT, name=STRING)).accepted
    result = contract.judge_columns(struct(Name=STRING, size=BIGINT))
    assert result == ValidationResult(("name",), ("Name",), ("size",))
    assert not result.accepted


def test_diff_distinguishes_missing_rows_from_null_values(frame):
    before_df = frame(
        SCHEMA, *make_rows(("same", None), ("filled", None), ("gone", None), ("up", 1))
    )
    after_df = frame(
        SCHEMA, *make_rows(("same", None), ("filled", 1), ("new", None), ("up", 2))
    )
    assert collect_sorted_tuples(
        diff_by_key(before_df, after_df, ["name"], ["size"])
    ) == [
        ("filled", "changed", None, 1),
        ("gone", "removed", None, None),
        ("new", "added", None, None),
        ("up", "changed", 1, 2),
    ]
