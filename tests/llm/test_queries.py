"""Compare the corpus queries that have a SQL equivalent against their reference SQL in DuckDB."""

import duckdb
import pytest

from tests.compare import assert_same_table
from tillwind.llm import queries
from tillwind.queries import load_reference_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.documents_without_repeats,
        queries.documents_without_common_lines,
    ],
)
def test_matches_reference_sql_on_dirty_data(spark, corpus, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
    expected = connection.sql(load_reference_sql(query)).to_arrow_table()
    assert_same_table(query(spark, corpus).toArrow(), expected)
