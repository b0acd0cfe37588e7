"""Check every query expressible in plain SQL against its reference SQL in DuckDB."""

import inspect
import re

import pytest

from tests.compare import assert_matches_sql, physical_plan
from tests.samples import write_data_dir
from tillwind.queries import all_queries, load_reference_sql

QUERIES = all_queries()
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_reference_sql(query)]
)
def test_matches_reference_sql_on_dirty_data(spark, rough_data, name):
    result = QUERIES[name](spark, rough_data)
    assert assert_matches_sql(result, QUERIES[name], rough_data) > 0
    assert not SLOW_OPERATORS.search(physical_plan(result))


@pytest.mark.parametrize(
    "name, rows",
    [
        ("daily_sales_gap_filled", 28),
        ("dropped_lines_audit", 6),
        ("ingest_raw_zone", 8),
        ("key_integrity_report", 10),
        ("loyalty_rfm_scores", 0),
        ("purge_and_audit", 2),
        ("sales_rollup", 0),
        ("stream_backlog", 10),
        ("stream_new_orders", 0),
        ("truck_daily_sales_trend", 0),
    ],
)
def test_empty_tables(spark, tmp_path, name, rows):
    empty_data_dir = write_data_dir(tmp_path)
    assert (
        assert_matches_sql(
            QUERIES[name](spark, empty_data_dir), QUERIES[name], empty_data_dir
        )
        == rows
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not inspect.getdoc(query)] == []
