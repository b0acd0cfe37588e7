import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import find_component_roots, pagerank_scores
from tests.compare import LARGE_DATA_CONF, physical_plan, collect_rows
from tests.samples import make_df
from tillwind.operators.changes import diff_snapshots
from tillwind.operators.components import connected_components
from tillwind.operators.pagerank import pagerank
from tillwind.operators.ranks import with_quantile_scores
from tillwind.operators.series import forward_fill, consecutive_runs
from tillwind.operators.skew import skew_join, with_previous
from tillwind.session import default_settings

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), st.integers(-20, 20)), min_size=20
    )
)
def test_chunked_lag_matches_window_lag(rows):
    events = make_df("key int, at int", *rows)
    result = with_previous(events, ["key"], ["at"], F.expr("at div 4"))
    expected = events.withColumn(
        "lag", F.lag("at").over(Window.partitionBy("key").orderBy("at"))
    )
    assert collect_rows(result, "key", "at", "previous.at") == collect_rows(expected)


@few_examples
@given(
    st.lists(
        st.integers(-3, 3) | st.integers(10**18, 10**18 + 9), min_size=1, max_size=40
    )
)
def test_quantile_scores_are_exact(unscaled_values):
    values = [Decimal(n).scaleb(-4) for n in unscaled_values]
    df = make_df("value decimal(38,4)", *[(str(value),) for value in values])
    expected = [
        (v, math.ceil(Fraction(5 * sum(other <= v for other in values), len(values))))
        for v in sorted(values)
    ]
    assert collect_rows(with_quantile_scores(df, {"score": "value"}, 5)) == expected


def test_connected_components_handles_long_chain_star_and_cycles():
    chain = np.random.default_rng(3).permutation(200).tolist()
    edges = list(zip(chain, chain[1:])) + [(900, n) for n in range(500, 560)]
    edges += [(700, 700), (-2, -1), (-1, -2), (-1, -2)]
    roots = find_component_roots(edges)
    result = connected_components(make_df("a bigint, b bigint", *edges, (None, 5)))
    assert collect_rows(result) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize(
    "edges",
    [
        {(1, 2): 3, (1, 3): 1, (2, 1): 2, (3, 4): 1},
        {(n, n % 5 + 1): 1 for n in range(1, 6)},
        {},
    ],
    ids=["dead ends", "ring", "no edges"],
)
def test_pagerank_matches_reference_scores(edges):
    nodes = [1, 2, 3, 4, 5]
    scores = pagerank(
        make_df("node bigint", *zip(nodes)),
        make_df(
            "source bigint, target bigint, weight bigint",
            *[(*e, w) for e, w in edges.items()],
        ),
    )
    assert dict(collect_rows(scores)) == pytest.approx(
        pagerank_scores(nodes, edges), abs=1e-11
    )


def test_forward_filled_gaps_form_consecutive_runs():
    df = make_df(
        "key int, date date", (1, "2022-02-26"), (1, "2022-03-02"), (2, "2022-02-27")
    )
    gaps = consecutive_runs(
        forward_fill(df, ["key"]).filter("is_filled"), ["key"], F.count("*")
    )
    assert collect_rows(gaps) == [(1, date(2022, 2, 27), date(2022, 3, 1), 3)]


def test_diff_snapshots_returns_net_changes():
    ddl = "id int, note string"
    before = make_df(ddl, (1, "same"), (2, "old"), (3, "gone"), (None, "a"))
    after = make_df(ddl, (1, "same"), (2, "new"), (4, None), (4, None), (None, "b"))
    assert collect_rows(diff_snapshots(before, after, "id")) == [
        (None, "a", "DELETE", False, 1),
        (None, "b", "INSERT", False, 1),
        (2, "new", "INSERT", True, 1),
        (2, "old", "DELETE", True, 1),
        (3, "gone", "DELETE", False, 1),
        (4, None, "INSERT", False, 2),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_between_aggregations_splits_hot_key(spark, how):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    with default_settings(spark, LARGE_DATA_CONF):
        joined = skew_join(df, df.groupBy("key").count(), ["key"], how).distinct()
        assert joined.toArrow().num_rows == 60_000
        assert "skew=true" in physical_plan(joined)
