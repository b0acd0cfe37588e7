"""Helpers for comparing Spark results against DuckDB."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwind.queries import Query, load_reference_sql
from tillwind.sources.datasets import SOURCE_TABLES

# These settings make Spark plan a few thousand rows as it would a large table.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or "*")).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_strings(df: DataFrame, *columns: str) -> list[tuple]:
    """Like `collect_rows`, but cast all values to strings so that decimal scale is visible."""
    return collect_rows(
        df.select(*(df[c].cast("string") for c in columns or df.columns))
    )


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def final_plan(df: DataFrame) -> list[str]:
    """Return the executed plan lines of a collected DataFrame, without AQE's initial plans."""
    plan_lines, skip_depth = [], None
    for line in physical_plan(df, "simple").splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is None or depth < skip_depth:
            skip_depth = depth if "Initial Plan" in line else None
            plan_lines.append(line)
    return plan_lines


def assert_matches_sql(df: DataFrame, query: Query, data_dir: str) -> int:
    """Assert that `df` matches the query's reference SQL, and return the row count."""
    expected = connect_duckdb(data_dir).sql(load_reference_sql(query)).to_arrow_table()
    assert_same_table(df.toArrow(), expected)
    return expected.num_rows


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats are compared with a tolerance."""
    assert _get_schema(actual) == _get_schema(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual), _sort_rows(expected)
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _get_schema(table: pa.Table) -> list[tuple[str, str]]:
    relation = duckdb.from_arrow(table)
    return list(zip(relation.columns, map(str, relation.types)))


def _sort_rows(table: pa.Table) -> list[pa.ChunkedArray]:
    """Return the columns in canonical row order. Arrays are cast to text so NaNs compare equal."""
    types = dict(_get_schema(table))
    columns = (
        f'"{c}"::TEXT AS "{c}"' if "[]" in dtype else f'"{c}"'
        for c, dtype in types.items()
    )
    exact_keys = [f'"{c}"' for c, dtype in types.items() if dtype != "DOUBLE"]
    rounded_keys = [
        f'round("{c}", 6)' for c, dtype in types.items() if dtype == "DOUBLE"
    ]
    relation = (
        duckdb.from_arrow(table)
        .select(", ".join(columns))
        .order(", ".join(exact_keys + rounded_keys))
    )
    return relation.to_arrow_table().columns
