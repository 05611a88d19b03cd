"""Strictly typed extraction of JSON values from variant columns.

A cast would coerce ``"12"`` to a number and ``1`` to ``true``. Such values indicate a broken feed,
so a JSON type mismatch returns null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

# Epoch seconds at the end of the year 9999.
_MAX_EPOCH_SECONDS = 253_402_300_800


def _array_item_sql(array: str, index: int) -> str:
    return f"try_variant_get({array}, '$[{index}]', 'variant')"


def _is_number(value: str) -> str:
    return f"substring_index(schema_of_variant({value}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"


def _is_integer(value: str) -> str:
    return f"{_is_number(value)} AND try_cast({value} AS double) = try_cast({value} AS int)"


def _is_integer_array(value: str) -> str:
    return f"forall(try_cast({value} AS array<variant>), item -> is_variant_null(item) OR {_is_integer('item')})"


_TYPE_CHECKS = {
    "double": _is_number,
    "timestamp": _is_number,
    "int": _is_integer,
    "array<int>": _is_integer_array,
    "string": "schema_of_variant({}) = 'STRING'".format,
    "boolean": "schema_of_variant({}) = 'BOOLEAN'".format,
}


def typed_item(array: str, index: int, data_type: DataType) -> Column:
    """Extract a JSON array element as ``data_type``, or null if it is missing or invalid for that type."""
    return typed_value(array, data_type, f"$[{index}]")


def typed_value(document: str, data_type: DataType, path: str = "$") -> Column:
    """Extract the JSON value at ``path`` as ``data_type``, or null if it is missing or invalid for that type.

    Timestamps are parsed from epoch seconds within the years 1970 to 9999, to the nearest microsecond.
    """
    type_name = data_type.simpleString()
    extract_sql = f"try_variant_get({document}, '{path}', '{{}}')".format
    is_valid = _TYPE_CHECKS[type_name](extract_sql("variant"))
    value = extract_sql(type_name)
    if type_name == "timestamp":
        is_valid += f" AND floor({extract_sql('double')}) BETWEEN 0 AND {_MAX_EPOCH_SECONDS - 1}"
        value = f"timestamp_seconds({extract_sql('decimal(18,6)')})"
    return expr(f"if({is_valid}, {value}, NULL)")


def has_item(array: str, index: int) -> Column:
    """Check whether the value is a JSON array with an element at ``index``."""
    return expr(f"{_array_item_sql(array, index)} IS NOT NULL")


def item_is_null(array: str, index: int) -> Column:
    """Check whether the array element at ``index`` is a JSON ``null``."""
    return expr(f"is_variant_null({_array_item_sql(array, index)})")


def items(array: str) -> Column:
    """Return the elements of a JSON array, or null if the value is not an array."""
    return expr(f"try_cast({array} AS array<variant>)")
