"""Test that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tests.compare import connect_duckdb, collect_rows, collect_as_strings
from tests.samples import ONE_CITY, header, source
from tillwind.plans.sales import estimates

CITY_ORDERS_SQL = """
    SELECT iso_country_code, primary_city, order_ts::DATE AS day, customer_id, order_id
    FROM order_header JOIN truck USING (truck_id)
    WHERE order_ts NOTNULL AND iso_country_code NOTNULL AND primary_city NOTNULL"""


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_monthly_customer_and_order_counts_are_within_tolerance(spark, rough_data):
    exact_counts = connect_duckdb(rough_data).sql(
        f"""SELECT iso_country_code, primary_city, strftime(day, '%Y-%m'), count(*),
                   count(DISTINCT customer_id), count(DISTINCT order_id)
            FROM ({CITY_ORDERS_SQL}) GROUP BY ALL"""
    )
    assert collect_rows(
        estimates.approx_customers_per_city_month(spark, rough_data)
    ) == [
        (*keys, about(customers), about(orders))
        for *keys, customers, orders in sorted(exact_counts.fetchall())
    ]


def test_estimates_cardinality_far_above_sketch_size(spark):
    headers_df = spark.range(300_000).selectExpr(
        "id AS order_id",
        "id div 3 AS customer_id",
        "1 AS truck_id",
        "localtimestamp() AS order_ts",
    )
    counts_df = estimates.estimate_monthly_distinct_counts(
        headers_df, source("truck", *ONE_CITY["truck"])
    )
    assert collect_rows(counts_df, "customers", "distinct_orders") == [
        (about(100_000), about(300_000))
    ]


def test_rolling_customer_counts_are_within_tolerance(spark, rough_data):
    city_visits = connect_duckdb(rough_data).sql(
        f"""SELECT iso_country_code, primary_city, min(day), max(day), list((day, customer_id))
            FROM ({CITY_ORDERS_SQL}) GROUP BY ALL ORDER BY 1, 2"""
    )
    expected = []
    for *city_key, first_day, last_day, visits in city_visits.fetchall():
        for window_end in (
            first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
        ):
            counts = (
                len(
                    {
                        customer_id
                        for day, customer_id in visits
                        if 0 <= (window_end - day).days < window_days
                    }
                    - {None}
                )
                for window_days in (7, 28)
            )
            expected.append((*city_key, window_end, *map(about, counts)))
    assert (
        collect_rows(estimates.approx_rolling_active_customers(spark, rough_data))
        == expected
    )


def test_customer_expires_from_rolling_window_after_seven_days():
    headers = [
        header(1, customer_id=5),
        header(2, "2022-02-10 09:00:00"),
        header(3, None),
    ]
    sketches_df = estimates.build_daily_customer_sketches(
        source("order_header", *headers), source("truck", *ONE_CITY["truck"] * 2)
    )
    rolling_counts = collect_rows(estimates.estimate_rolling_customers(sketches_df))
    assert [row[-2:] for row in rolling_counts] == [(1, 1)] * 7 + [(0, 1)] * 3


def test_quantiles_are_observed_values_within_rank_tolerance(spark, rough_data):
    query = """SELECT truck_id, list_sort(list(order_total)) FROM order_header
               WHERE truck_id NOTNULL AND order_total NOTNULL GROUP BY ALL"""
    totals = dict(connect_duckdb(rough_data).sql(query).fetchall())
    actual = collect_rows(estimates.approx_order_value_quantiles(spark, rough_data))
    assert [row[:2] for row in actual] == sorted(
        (truck_id, len(truck_totals)) for truck_id, truck_totals in totals.items()
    )
    for truck_id, count, *values in actual:
        tolerance = 0.002 * count + 1
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            min_rank = bisect_left(totals[truck_id], value) + 1
            max_rank = bisect_right(totals[truck_id], value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_quantiles_preserve_eighteen_digit_precision():
    totals = ["12345678901234.5678", "-12345678901234.5679", "9999999999.9999"]
    headers = [
        header(1, truck_id=n, order_total=total) for n, total in enumerate(totals)
    ]
    quantiles_df = estimates.estimate_order_value_quantiles(
        source("order_header", *headers)
    )
    assert collect_as_strings(quantiles_df) == [
        (str(n), "1", *[total] * 3) for n, total in enumerate(totals)
    ]
