"""Evaluate models on a holdout period and check that holdout data does not leak into training."""

import random
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import connect_duckdb, physical_plan, collect_rows
from tests.samples import (
    ONE_CITY,
    write_data_dir,
    make_df,
    header,
    line,
    weather_reading,
)
from tillwind.operators.frames import materialize
from tillwind.plans.impact import forecasts
from tillwind.plans.impact.city_series import CITY_KEYS, city_daily_series
from tillwind.plans.loyalty.models import (
    member_churn_model,
    member_segments,
    predict_churn,
)
from tillwind.plans.menu import recommendations
from tillwind.plans.menu.recommendations import menu_recommendations, recommend
from tillwind.queries import load_reference_sql
from tillwind.sources.datasets import read_tables

MODELS = [
    forecasts.city_sales_forecast,
    forecasts.truck_idle_day_model,
    member_segments,
    member_churn_model,
    menu_recommendations,
]
# Excludes one week of orders from the holdout period.
OUTSIDE_HOLDOUT_FILTER = "order_ts NOT BETWEEN '2022-02-08' AND '2022-02-15'"


def squared_error(predicted, actual) -> float:
    return float(((predicted - actual) ** 2).sum())


def test_sales_forecast_outperforms_city_mean_baseline(spark, rough_data):
    series = (
        connect_duckdb(rough_data)
        .sql(load_reference_sql(city_daily_series))
        .filter("has_weather")
        .df()
    )
    baselines = (
        series[series.date < "2022-02-01"]
        .groupby(CITY_KEYS)
        .daily_sales.mean()
        .rename("mean")
    )
    holdout = series[series.date >= "2022-02-01"].join(baselines, CITY_KEYS, "inner")
    holdout = holdout.sort_values([*CITY_KEYS, "date"])
    result = (
        forecasts.city_sales_forecast(spark, rough_data)
        .orderBy(*CITY_KEYS, "date")
        .toPandas()
    )
    actual = result.actual_sales.astype(float)
    assert list(actual) == pytest.approx(list(holdout.daily_sales))
    assert list(result.baseline_sales) == pytest.approx(list(holdout["mean"]))
    assert result.predicted_sales.between(0, 1e9).all()
    baseline_error = squared_error(result.baseline_sales, actual)
    assert squared_error(result.predicted_sales, actual) < baseline_error


def test_sales_forecast_ignores_holdout_sales(spark, small_data):
    series = city_daily_series(spark, small_data)
    perturbed = series.withColumn(
        "daily_sales", F.expr("IF(date < '2022-02-01', daily_sales, 0)")
    )
    original_predictions, perturbed_predictions = (
        collect_rows(forecasts.forecast_sales(df), "predicted_sales")
        for df in (series, perturbed)
    )
    np.testing.assert_allclose(original_predictions, perturbed_predictions)


def test_idle_day_model_outperforms_constant_baseline_without_leakage(
    spark, rough_data
):
    result = forecasts.truck_idle_day_model(spark, rough_data).toPandas()
    assert result.idle_probability.between(0, 1).all()
    expected_labels = connect_duckdb(rough_data).sql(
        """WITH sold AS (SELECT DISTINCT truck_id, order_ts::DATE AS date FROM order_header),
           spans AS (SELECT truck_id, min(date) AS since, max(date) AS until FROM sold GROUP BY 1)
           SELECT DISTINCT spans.truck_id, date_valid_std, sold.date IS NULL
           FROM spans JOIN truck USING (truck_id)
           JOIN history_day ON history_day.country = iso_country_code AND city_name = primary_city
           LEFT JOIN sold ON sold.truck_id = spans.truck_id AND sold.date = date_valid_std
           WHERE date_valid_std BETWEEN since AND until AND date_valid_std >= '2022-02-01'"""
    )
    assert sorted(zip(result.truck_id, result.date, result.idle)) == sorted(
        expected_labels.fetchall()
    )
    baseline_error = squared_error(result.idle.mean(), result.idle)
    assert squared_error(result.idle_probability, result.idle) < 0.95 * baseline_error

    headers, *other_tables = read_tables(
        spark, rough_data, "order_header", "truck", "history_day"
    )
    perturbed = forecasts.forecast_idle_days(
        headers.where(OUTSIDE_HOLDOUT_FILTER), *other_tables
    ).toPandas()
    joined = result.merge(perturbed, on=["truck_id", "date"])
    np.testing.assert_allclose(
        joined.idle_probability_x, joined.idle_probability_y, atol=1e-6
    )


def test_churn_model_meets_auc_threshold_without_leakage(spark, rough_data):
    expected = connect_duckdb(rough_data).sql(
        """SELECT customer_id, count(*) FILTER (order_ts < '2022-02-01') AS past,
                  count(*) FILTER (strftime(order_ts, '%Y-%m') = '2022-02') = 0
           FROM order_header SEMI JOIN customer_loyalty USING (customer_id)
           GROUP BY 1 HAVING past > 0 ORDER BY 1"""
    )
    result = collect_rows(member_churn_model(spark, rough_data))
    assert [row[:3] for row in result] == expected.fetchall()
    _, _, churned, probability = map(np.array, zip(*result))
    concordance = np.sign(
        np.subtract.outer(probability[churned], probability[~churned])
    )
    assert (concordance.mean() + 1) / 2 >= 0.75

    cards, headers = read_tables(spark, rough_data, "customer_loyalty", "order_header")
    perturbed = collect_rows(
        predict_churn(cards, headers.where(OUTSIDE_HOLDOUT_FILTER))
    )
    np.testing.assert_allclose([row[3] for row in perturbed], probability)


def test_member_segments_are_compact_and_converged(spark, rough_data):
    result = member_segments(spark, rough_data).toPandas()
    expected_rfm = connect_duckdb(rough_data).sql(
        """SELECT customer_id, count(*), coalesce(sum(order_total), 0),
                  (SELECT max(order_ts)::DATE FROM order_header) - max(order_ts)::DATE
           FROM order_header SEMI JOIN customer_loyalty USING (customer_id)
           WHERE order_ts NOTNULL GROUP BY 1"""
    )
    actual_rfm = zip(
        result.customer_id, result.orders, result.spend, result.recency_days
    )
    assert sorted(actual_rfm) == sorted(expected_rfm.fetchall())
    spend = result.spend.astype(float).clip(lower=0)
    features = np.column_stack(
        [np.log(result.orders), np.log1p(spend), result.recency_days]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert squared_error(features, centroids[result.segment]) <= 0.35 * squared_error(
        features, 0
    )


def test_recommendations_outperform_popularity_baseline(spark, rough_data):
    purchases = connect_duckdb(rough_data).sql(
        """SELECT DISTINCT customer_id, menu_item_id, order_ts < '2022-02-01' AS is_past
           FROM order_detail JOIN order_header USING (order_id)
           SEMI JOIN menu USING (menu_item_id) SEMI JOIN customer_loyalty USING (customer_id)"""
    )
    train = purchases.filter("is_past").df()
    holdout = {row[:2] for row in purchases.filter("NOT is_past").fetchall()}
    purchase_history = train.groupby("customer_id").menu_item_id.agg(set)
    best_sellers = train.menu_item_id.value_counts().index
    baseline = {
        (member, item)
        for member, purchased_items in purchase_history.items()
        for item in [item for item in best_sellers if item not in purchased_items][:5]
    }
    result = collect_rows(menu_recommendations(spark, rough_data))
    assert [row[:2] for row in result] == [
        (member, position + 1)
        for member, purchased_items in purchase_history.items()
        for position in range(min(5, len(best_sellers) - len(purchased_items)))
    ]
    assert not any(item in purchase_history[member] for member, _, item, _ in result)
    assert all(
        row[3] >= next_row[3]
        for row, next_row in pairwise(result)
        if row[0] == next_row[0]
    )
    assert len({row[::2] for row in result} & holdout) >= 1.2 * len(baseline & holdout)


def test_recommendations_fall_back_to_available_unrelated_items():
    baskets = [[1], [1, 2], [3], [3], [4]]
    purchase_history = make_df(
        "customer_id bigint, items array<bigint>", *enumerate(baskets, 1)
    )
    result = collect_rows(
        recommend(purchase_history).where("customer_id = 1"), "position", "menu_item_id"
    )
    assert result == [(1, 2), (2, 3), (3, 4)]


def test_recommend_avoids_collect_list_of_affinities_per_itemset(monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df, "simple"))
        return materialize(df)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    purchase_history = make_df(
        "customer_id bigint, items array<bigint>", (1, [1]), (2, [1, 2])
    )
    assert collect_rows(recommend(purchase_history), "customer_id", "menu_item_id") == [
        (1, 2)
    ]
    assert plans and not any(
        re.search(r"keys=\[items#.*collect_list", plan) for plan in plans
    )


def test_batched_scoring_matches_unbatched_recommendations(monkeypatch):
    rng = random.Random(1)
    baskets = [sorted(rng.sample(range(11), rng.randint(1, 11))) for _ in range(60)]
    purchase_history = make_df(
        "customer_id bigint, items array<bigint>", *enumerate(baskets)
    )
    unbatched = collect_rows(recommend(purchase_history))
    assert len(unbatched) == sum(min(5, 11 - len(basket)) for basket in baskets)
    monkeypatch.setattr(recommendations, "_AFFINITIES_AT_ONCE", 4 * 11)
    assert collect_rows(recommend(purchase_history)) == unbatched


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_insufficient_training_data(spark, tmp_path, model):
    assert model(spark, write_data_dir(tmp_path)).collect() == []
    data_dir = write_data_dir(
        tmp_path,
        **ONE_CITY,
        customer_loyalty=[{"customer_id": 1}, {}],
        order_header=[header(1, "2022-01-30 10:00:00", customer_id=1), header(2), {}],
        order_detail=[line(1), line(None)],
        history_day=[
            weather_reading(day)
            for day in ("2022-01-30", "2022-01-31", "2022-02-01", None)
        ],
    )
    predictions = [row[-1] for row in model(spark, data_dir).collect()]
    assert len(predictions) == (0 if model is menu_recommendations else 1)
    assert all(0 <= value <= 1 for value in predictions)
