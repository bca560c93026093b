"""Declarative data quality checks that return violating rows instead of raising."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from lakeproducts.functions.flags import any_of


class CheckId(NamedTuple):
    """Identifier of a check on a table."""

    table_name: str
    column_name: str
    check_name: str


@dataclass(frozen=True)
class RowCheck:
    """Row-level check on a single column. Rows where `is_broken` evaluates to null pass."""

    name: str
    column: str
    is_broken: Callable[[Column], Column]

    def condition(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""
        return self.is_broken(col(self.column))

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        return df.filter(self.condition())


@dataclass(frozen=True)
class UniqueCheck:
    """Uniqueness check on `key`. Rows with a null in any key column are ignored."""

    key: tuple[str, ...]
    name = "unique"

    @property
    def column(self) -> str:
        """The key column's name, or 'key' for a composite key."""
        return self.key[0] if len(self.key) == 1 else "key"

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each duplicate key with its `count`."""
        non_null_df = df.filter(~any_of(map(isnull, self.key)))
        return non_null_df.groupBy(*self.key).count().filter("count > 1")


Check = RowCheck | UniqueCheck


def unique(*key: str) -> Check:
    """Require the columns to form a unique key."""
    return UniqueCheck(key)


def not_null(column: str) -> Check:
    """Require the column to be non-null. Empty strings pass."""
    return RowCheck("not_null", column, isnull)


def within_range(column: str, low: float, high: float) -> Check:
    """Require the column to be between `low` and `high`, inclusive. Nulls pass."""
    return RowCheck("within_range", column, lambda value: ~value.between(low, high))


def accepted_values(column: str, *values: object) -> Check:
    """Require the column to be one of `values`. Nulls pass."""
    return RowCheck("accepted_values", column, lambda value: ~value.isin(*values))


@dataclass(frozen=True)
class Audit:
    """A set of checks and a lazily evaluated DataFrame of their violations.

    Each violation has the `CheckId` fields and a JSON `record` that identifies the failing row.
    Checks listed in `warnings` never fail a run.
    """

    checks: tuple[CheckId, ...]
    violations: DataFrame
    warnings: tuple[CheckId, ...] = ()

    def warning_of(self, check_name: str) -> "Audit":
        """Return a copy with `warnings` set to the checks named `check_name`."""
        return replace(
            self, warnings=tuple(c for c in self.checks if c.check_name == check_name)
        )

    def counts(self) -> Column:
        """Return an aggregate expression that counts violations per check, in `checks` order."""
        check_id = struct(*CheckId._fields)
        return array(
            *(
                count_if(check_id == struct(*_check_id_columns(check)))
                for check in self.checks
            )
        )


def expect_empty(check: CheckId, violations_df: DataFrame) -> Audit:
    """Build an audit from a query, treating every row it returns as a violation."""
    return Audit(
        (check,),
        violations_df.select(*_check_id_columns(check), _to_json_record(["*"])),
    )


def audit_rows(
    df: DataFrame, rules: Mapping[CheckId, Column], record_cols: Iterable[str]
) -> Audit:
    """Evaluate `rules` in a single pass over `df`. A row violates each rule that is true for it."""
    failed_checks = array(
        *(
            when(rule, struct(*_check_id_columns(check)))
            for check, rule in rules.items()
        )
    )
    invalid_df = df.filter(any_of(rules.values()))
    record = _to_json_record(dict.fromkeys(record_cols))
    return Audit(
        tuple(rules), invalid_df.select(inline(array_compact(failed_checks)), record)
    )


def build_row_rules(table_name: str, checks: Iterable[Check]) -> dict[CheckId, Column]:
    """Convert the row-level checks in `checks` to rules for `audit_rows`."""
    row_checks = (check for check in checks if isinstance(check, RowCheck))
    return {
        CheckId(table_name, check.column, check.name): check.condition()
        for check in row_checks
    }


def audit_table(
    table_name: str, df: DataFrame, key: Sequence[str], checks: Sequence[Check]
) -> Audit:
    """Apply `checks` to a table. Row checks share one scan of `key` and the checked columns."""
    audits = [
        expect_empty(
            CheckId(table_name, check.column, check.name), check.violations(df)
        )
        for check in checks
        if isinstance(check, UniqueCheck)
    ]
    if rules := build_row_rules(table_name, checks):
        audits.append(
            audit_rows(df, rules, [*key, *(check.column_name for check in rules)])
        )
    return Audit(
        tuple(check for audit in audits for check in audit.checks),
        reduce(DataFrame.union, (audit.violations for audit in audits)),
    )


def _check_id_columns(check: CheckId) -> list[Column]:
    return [lit(value).alias(field) for field, value in check._asdict().items()]


def _to_json_record(columns: Iterable[str]) -> Column:
    return to_json(struct(*columns)).alias("record")
