"""Strictly typed accessors for VARIANT values.

`try_variant_get` coerces types where possible, so it would read "7" or 7.5 as the integer 7. These
accessors return null unless the JSON value has the requested type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _get_if_type(expected_type: str, column: Column | str, path: str) -> Column:
    actual_type = F.schema_of_variant(F.try_variant_get(column, path, "variant"))
    return F.when(
        actual_type == expected_type, F.try_variant_get(column, path, expected_type)
    )


def get_integer(column: Column | str, path: str) -> Column:
    return _get_if_type("BIGINT", column, path)


def get_boolean(column: Column | str, path: str) -> Column:
    return _get_if_type("BOOLEAN", column, path)


def get_string(column: Column | str, path: str) -> Column:
    return _get_if_type("STRING", column, path)


def get_array(column: Column | str, path: str) -> Column:
    return F.try_variant_get(column, path, "array<variant>")
