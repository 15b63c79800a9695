"""Strict JSON parsing: a string is valid only if it is exactly one JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_text"

# The variant types that each SQL type accepts.
_JSON_TYPE_PATTERNS = {
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "int": "^BIGINT",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def with_json_object(
    df: DataFrame, input_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse `input_col` into `output_col`, which is null unless the input is exactly one JSON object.

    `from_json` stops after the first value, so it would accept a second document or trailing data.
    To reject these, the input is wrapped in an array with a sentinel as its second element. The
    parser reaches the sentinel only if the input is one complete value. The sentinel holds a hash
    of the input, so the input cannot spoof it.
    """
    checksum = xxhash64(input_col)
    wrapped = concat(
        lit("["),
        input_col,
        lit(f',{{"{_END_SENTINEL}":'),
        checksum.cast("string"),
        lit("}]"),
    )
    element_schema = StructType(
        [*schema.fields, StructField(_END_SENTINEL, LongType())]
    )
    # A generator runs once per row. A projection would be inlined into every filter pushed past it.
    parse_once = explode(
        array(from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS))
    )
    value = get(output_col, 0)
    sentinel = get(output_col, 1)
    is_single_value = (size(output_col) == 2) & (sentinel[_END_SENTINEL] == checksum)
    return df.withColumn(output_col, parse_once).withColumn(
        output_col, when(is_single_value, value.dropFields(_END_SENTINEL))
    )


def cast_variant_strict(value: Column, sql_type: str) -> Column:
    """Cast the variant `value` to `sql_type`, returning null if its JSON type does not match.

    Supports string, boolean, int, bigint, double and arrays of these. An array is null unless every
    element matches the element type.
    """
    if sql_type.startswith("array<"):
        element_type = sql_type.removeprefix("array<").removesuffix(">")
        variant_array = value.try_cast("array<variant>")
        elements = transform(
            variant_array, lambda element: cast_variant_strict(element, element_type)
        )
        return when(forall(elements, lambda element: element.isNotNull()), elements)
    if sql_type not in _JSON_TYPE_PATTERNS:
        raise ValueError(f"JSON has no values of the type {sql_type!r}.")
    return when(
        schema_of_variant(value).rlike(_JSON_TYPE_PATTERNS[sql_type]),
        value.try_cast(sql_type),
    )
