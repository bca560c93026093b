"""Data contracts: the column names, types and not-null constraints that consumers can rely on."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import count_if, isnull
from pyspark.sql.types import StructType

from lakeproducts.functions.flags import any_of


@dataclass(frozen=True)
class ValidationResult:
    """The contract violations found in a table, if any."""

    missing_columns: tuple[str, ...] = ()
    extra_columns: tuple[str, ...] = ()
    wrong_types: tuple[str, ...] = ()
    null_rows: int = 0

    @property
    def accepted(self) -> bool:
        """Whether validation found no violations."""
        return self == ValidationResult()

    def __str__(self) -> str:
        messages = (
            f"{name.replace('_', ' ')}: {value}"
            for name, value in vars(self).items()
            if value
        )
        return "; ".join(messages) or "accepted"


@dataclass(frozen=True)
class Contract:
    """Requires exactly the columns of `schema`, in any order, and no nulls in `required` ones."""

    schema: StructType
    required: tuple[str, ...] = ()

    def judge_columns(self, actual_schema: StructType) -> ValidationResult:
        """Validate column names and types without reading any data."""
        expected = _types_by_name(self.schema)
        actual = _types_by_name(actual_schema)
        return ValidationResult(
            missing_columns=tuple(name for name in expected if name not in actual),
            extra_columns=tuple(name for name in actual if name not in expected),
            wrong_types=tuple(
                name
                for name, dtype in expected.items()
                if actual.get(name, dtype) != dtype
            ),
        )

    def null_rows(self, actual_schema: StructType) -> Column:
        """Return an aggregate counting rows with a null in any required column that is present."""
        null_conditions = [
            isnull(name) for name in self.required if name in actual_schema.names
        ]
        return count_if(any_of(null_conditions))


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
