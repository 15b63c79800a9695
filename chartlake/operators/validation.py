"""Compare a table's columns with a declared schema. No rows are read."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

_TYPE_NAMES = {
    "string": "string",
    "bigint": "bigint",
    "int": "int",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp",
    "date": "date",
}

# (actual, expected) types that are cast on load instead of rejected: narrower or wider integers,
# and dates that a catalog declares as strings because they come from partition directory names.
_CONVERTIBLE = {("int", "bigint"), ("bigint", "int"), ("string", "date")}


class SchemaError(ValueError):
    """Raised when required columns are missing or have incompatible types."""


class ColumnCheck(NamedTuple):
    """Validation result for one column: `status` is `ok`, `missing`, `extra` or `wrong_type`."""

    column_name: str
    expected_type: str | None
    actual_type: str | None
    status: str


def compare_schemas(
    expected_schema: StructType, actual_schema: StructType
) -> list[ColumnCheck]:
    """Check every column in either schema, ignoring order and nullability."""
    expected = {field.name: _type_name(field.dataType) for field in expected_schema}
    actual = {field.name: _type_name(field.dataType) for field in actual_schema}
    return [
        _check_column(c, expected.get(c), actual.get(c)) for c in {**expected, **actual}
    ]


def require_columns(
    expected_schema: StructType, actual_schema: StructType, table: str
) -> None:
    """Raise a `SchemaError` listing any missing or incompatible columns in `table`."""
    errors = [
        (
            f"{check.column_name} is missing"
            if check.status == "missing"
            else f"{check.column_name} is {check.actual_type}, not {check.expected_type}"
        )
        for check in compare_schemas(expected_schema, actual_schema)
        if check.status in ("missing", "wrong_type")
        and (check.actual_type, check.expected_type) not in _CONVERTIBLE
    ]
    if errors:
        raise SchemaError(
            f"{table} does not have the required columns: {'; '.join(errors)}"
        )


def conform_to_schema(
    df: DataFrame, expected_schema: StructType, table: str
) -> DataFrame:
    """Select and cast the expected columns; raise `SchemaError` if `df` is incompatible."""
    require_columns(expected_schema, df.schema, table)
    return df.select(
        *[col(field.name).cast(field.dataType) for field in expected_schema]
    )


def _type_name(data_type: DataType) -> str:
    return _TYPE_NAMES.get(data_type.simpleString(), "other")


def _check_column(name: str, expected: str | None, actual: str | None) -> ColumnCheck:
    if actual is None:
        status = "missing"
    elif expected is None:
        status = "extra"
    else:
        status = "ok" if expected == actual else "wrong_type"
    return ColumnCheck(name, expected, actual, status)
