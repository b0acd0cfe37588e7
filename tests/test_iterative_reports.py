"""Check exact results that cannot be expressed in SQL against brute-force implementations."""

import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.brute_force import find_component_roots, pagerank_scores
from tests.compare import connect_duckdb, collect_rows
from tests.samples import write_data_dir, make_df, header, line, source
from tillwind.plans.impact.city_series import (
    CITY_KEYS,
    WEATHER_MEASURES,
    city_daily_series,
)
from tillwind.plans.impact.sensitivity import (
    compute_correlations,
    fit_regressions,
    weather_sales_regression,
)
from tillwind.plans.loyalty.identity import cluster_cards, member_identity_clusters
from tillwind.plans.menu.baskets import (
    frequent_item_sets,
    compute_item_pair_lift,
    find_frequent_itemsets,
)
from tillwind.plans.sales import spots
from tillwind.queries import load_reference_sql


def nearly(row: tuple) -> tuple:
    return tuple(pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in row)


def test_identity_clusters(spark, rough_data):
    query = """SELECT customer_id, e_mail, phone_number FROM customer_loyalty
               WHERE customer_id NOTNULL"""
    first_id_by_contact, edges = {}, []
    for customer_id, e_mail, phone in connect_duckdb(rough_data).sql(query).fetchall():
        contacts = [
            (e_mail or "").strip(" ").encode().lower(),
            re.sub("[^0-9]", "", phone or ""),
        ]
        edges += [
            (
                customer_id,
                first_id_by_contact.setdefault(c, customer_id) if c else customer_id,
            )
            for c in contacts
        ]
    clusters = find_component_roots(edges)
    sizes = Counter(clusters.values())
    assert max(sizes.values()) > 2
    assert collect_rows(member_identity_clusters(spark, rough_data)) == sorted(
        (customer_id, cluster, sizes[cluster])
        for customer_id, cluster in clusters.items()
    )


def test_cluster_cards_matches_on_normalized_email_or_phone():
    # Synthetic contact details.
    contacts = [
        (1, " Ann@post.example", None),
        (2, "ann@POST.example ", "+9 (99) 1"),
        (3, "", "9991"),
        (4, "É@post.example", "n/a"),
        (5, "é@post.example", "n/a"),
        (6, "9991", " "),
        (None, "é@post.example", "9991"),
    ]
    cards = make_df("customer_id bigint, e_mail string, phone_number string", *contacts)
    clusters = [row[1:] for row in collect_rows(cluster_cards(cards))]
    assert clusters == [(1, 3)] * 3 + [(4, 1), (5, 1), (6, 1)]


def test_location_flow_rank(spark, rough_data):
    sql = connect_duckdb(rough_data).sql
    location_ids = sql(
        "SELECT DISTINCT location_id FROM truck_location WHERE location_id NOTNULL"
    )
    visits = sql(
        """SELECT customer_id, location_id::BIGINT
           FROM order_header SEMI JOIN truck_location USING (location_id)
           WHERE customer_id NOTNULL AND order_ts NOTNULL ORDER BY customer_id, order_ts, 2"""
    ).fetchall()
    transitions = [
        (a, b)
        for (customer, a), (next_customer, b) in pairwise(visits)
        if customer == next_customer and a != b
    ]
    outbound_counts, inbound_counts = map(Counter, zip(*transitions))
    scores = pagerank_scores(
        [location_id for (location_id,) in location_ids.fetchall()],
        Counter(transitions),
    )
    assert collect_rows(spots.location_flow_rank(spark, rough_data)) == [
        (
            location_id,
            inbound_counts[location_id],
            outbound_counts[location_id],
            pytest.approx(score, rel=1e-9),
        )
        for location_id, score in sorted(scores.items())
    ]


def test_transitions_break_timestamp_ties_by_location_and_skip_unknown_locations():
    visits = [
        ("10:00", 2.0),
        ("10:00", 1.0),
        ("10:00", 2.0),
        ("11:00", 1.5),
        ("15:00", 1.0),
    ]
    headers = [
        header(1, f"2022-02-01 {t}:00", customer_id=7, location_id=location_id)
        for t, location_id in visits
    ]
    transitions = spots.count_location_transitions(
        source("order_header", *headers), make_df("node bigint", (1,), (2,))
    )
    assert collect_rows(transitions) == [(1, 2, 1), (2, 1, 1)]


def test_truck_location_effects(spark, rough_data):
    orders = (
        connect_duckdb(rough_data)
        .sql(
            """SELECT truck_id AS truck, location_id::BIGINT AS location, order_total::DOUBLE AS total
           FROM order_header
           WHERE truck_id NOTNULL AND order_total NOTNULL AND isfinite(location_id)
             AND location_id = floor(location_id)"""
        )
        .df()
    )
    global_mean = orders.total.mean()
    effects = {"location": 0.0}
    for _ in range(10):
        for factor, other_factor in [("truck", "location"), ("location", "truck")]:
            residuals = orders.total - global_mean - effects[other_factor]
            effects[factor] = residuals.groupby(orders[factor]).transform("mean")
    expected = [
        (
            factor,
            key,
            len(group),
            group.total.mean(),
            global_mean + effects[factor][group.index[0]],
        )
        for factor in ("location", "truck")
        for key, group in orders.groupby(factor)
    ]
    result = collect_rows(spots.truck_location_effects(spark, rough_data))
    assert result == list(map(nearly, expected))


def test_frequent_item_sets(spark, rough_data):
    baskets = (
        connect_duckdb(rough_data)
        .sql("""SELECT list_sort(list(DISTINCT menu_item_id)) FROM order_detail
           WHERE order_id NOTNULL AND menu_item_id NOTNULL GROUP BY order_id""")
        .fetchall()
    )
    counts = Counter(
        subset
        for (items,) in baskets
        for size in range(2, len(items) + 1)
        for subset in combinations(items, size)
    )
    assert collect_rows(frequent_item_sets(spark, rough_data)) == [
        (list(items), len(items), order_count, order_count / len(baskets))
        for items, order_count in sorted(counts.items())
        if order_count >= 10 and order_count * 1000 >= len(baskets)
    ]


def test_itemset_at_minimum_support_is_included():
    baskets = {1: [1, 2, 3, 3], 2: [1, 2, 3, None], 3: [1, 4], None: [1, 4]}
    lines = [
        line(order_id, menu_item_id=item)
        for order_id, items in baskets.items()
        for item in items
    ]
    result = find_frequent_itemsets(source("order_detail", *lines), min_orders=2)
    assert collect_rows(result, "item_ids") == [
        ([1, 2],),
        ([1, 2, 3],),
        ([1, 3],),
        ([2, 3],),
    ]


def test_large_basket_split_across_tasks_emits_each_pair_once():
    lines = [line(1, menu_item_id=item) for item in range(70)] + [
        line(2, menu_item_id=0)
    ]
    pairs = compute_item_pair_lift(source("order_detail", *lines))
    assert collect_rows(pairs, "item_a", "item_b", "pair_orders") == [
        (a, b, 1) for a, b in combinations(range(70), 2)
    ]


def test_regressions(spark, rough_data):
    series = (
        connect_duckdb(rough_data)
        .sql(load_reference_sql(city_daily_series))
        .df()
        .dropna(subset=WEATHER_MEASURES)
    )
    expected = []
    for city, group in series.groupby(CITY_KEYS):
        if len(group) >= 10:
            design_matrix = np.column_stack(
                [np.ones(len(group)), group[WEATHER_MEASURES]]
            )
            coefficients, (ss_residual,), *_ = np.linalg.lstsq(
                design_matrix, group.daily_sales
            )
            r_squared = 1 - ss_residual / (group.daily_sales.var(ddof=0) * len(group))
            expected.append(nearly((*city, len(group), *coefficients, r_squared)))
    assert collect_rows(weather_sales_regression(spark, rough_data)) == expected


def test_singular_fits_and_constant_sales_return_null_statistics():
    cities = {
        "collinear": [(t * 0.1, t * t, 3 * t + t * t, t % 3) for t in range(10)],
        "dry": [(t, 0.1, t * t, t % 3) for t in range(10)],
        "flat": [(t, t % 2, t * t, 5) for t in range(10)],
        "short": [(t, t % 2, t * t or None, t) for t in range(10)],
    }
    series = make_df(
        """iso_country_code string, primary_city string, temperature double, precipitation double,
        wind double, daily_sales double""",
        *[("XX", city, *row) for city, rows in cities.items() for row in rows],
    )
    assert [row[1:] for row in collect_rows(fit_regressions(series))] == [
        ("collinear", 10, None, None, None, None, None),
        ("dry", 10, None, None, None, None, None),
        ("flat", 10, 5.0, 0.0, 0.0, 0.0, None),
    ]
    null_correlations = compute_correlations(series).filter("correlation IS NULL")
    assert (
        collect_rows(null_correlations, "primary_city") == [("dry",)] + [("flat",)] * 3
    )


@pytest.mark.parametrize(
    "query",
    [
        frequent_item_sets,
        member_identity_clusters,
        spots.location_flow_rank,
        spots.truck_location_effects,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_data_dir(tmp_path)).collect() == []
