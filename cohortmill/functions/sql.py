"""Helpers for building safely escaped SQL fragments.

Expressions that are repeated across dozens of columns are built as SQL
strings, because the Column API makes a JVM call for every expression node.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list_sql(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def number(value: float | None) -> str:
    """Format `value` as a double literal that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def number_array_sql(values: Iterable[float | None]) -> str:
    return f"array({', '.join(map(number, values))})"


def value_at_position_sql(values: Iterable[float | None]) -> str:
    """Build SQL that indexes `values` by `position`, which identifies the source column in an unpivoted table."""
    return f"{number_array_sql(values)}[position]"


def squared_distance(names: Iterable[str], point_sql: str) -> str:
    """Build SQL for the squared Euclidean distance between the named columns and the array expression `point_sql`."""
    diffs = [f"({quoted(name)} - {point_sql}[{i}])" for i, name in enumerate(names)]
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def text(value: str) -> str:
    """Format a string literal, hex-encoded unless it is a plain ASCII word, so no parser setting can alter it."""
    if value.isascii() and value.replace("_", "").isalnum():
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def string_list_sql(values: Iterable[str]) -> str:
    return ", ".join(map(text, values))


def string_array_sql(values: Iterable[str]) -> str:
    return f"array({string_list_sql(values)})"


def nested_literal(value: list | tuple | dict, data_type: DataType | str) -> Column:
    """Encode nested lists and dicts as a single literal, so the query plan does not grow with their contents."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_int_values(name: str, mapping: Mapping[int, int]) -> Column:
    """Map an integer column to bigint values using `mapping`. Null and unmapped keys return null."""
    entries = ", ".join(f"{key:d}L, {value:d}L" for key, value in mapping.items())
    return F.expr(
        f"try_element_at(map({entries}), bigint({quoted(name)}))"
        if mapping
        else "bigint(NULL)"
    )
