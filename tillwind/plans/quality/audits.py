"""Measure how missing and duplicate keys affect the joins in the data models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.functions.dates import month_label
from tillwind.operators.frames import union_by_name
from tillwind.operators.skew import skew_join, repeated_keys
from tillwind.plans.summary.city_days import CITY_DAY_KEYS, sum_by_city_day
from tillwind.plans.weather.views import daily_weather
from tillwind.session import run_concurrently
from tillwind.sources.datasets import read_table, read_tables

# Unique keys that the joins rely on, although no table enforces them.
ASSUMED_KEYS = {
    "order_header": ["order_id"],
    "order_detail": ["order_detail_id"],
    "customer_loyalty": ["customer_id"],
    "truck": ["truck_id"],
    "franchise": ["franchise_id"],
    "truck_location": ["location_id"],
    "menu": ["menu_item_id"],
    "country": ["iso_country", "city"],
    "postal_codes": ["postal_code", "country"],
    "history_day": ["postal_code", "country", "date_valid_std"],
}

# Reasons an order line can be dropped, in evaluation order.
_DROP_REASONS = {
    "no_header": "has_truck IS NULL",
    "no_truck": "NOT has_truck",
    "no_menu_item": "NOT has_menu_item",
    "no_franchise": "NOT has_franchise",
    "no_location": "NOT has_all",
}

_ORDER_PROBLEM = """
    CASE WHEN header_rows = 0 THEN 'no_header'
         WHEN line_rows = 0 THEN 'no_lines'
         WHEN header_rows > 1 THEN 'repeated_header'
         WHEN order_amount IS NULL OR line_amount IS NULL THEN 'amount_missing'
         WHEN order_amount <> line_amount THEN 'amount_differs'
    END"""


def check_key_integrity(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row counting null keys, duplicate keys and keys with conflicting rows.

    The first shuffle carries only the key columns; full rows are shuffled only for duplicate keys.
    """
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in keys)
    duplicates = (
        skew_join(df, repeated_keys(df, keys), keys, "left_semi")
        .groupBy(df.columns)
        .count()
        .groupBy(keys)
        .agg(F.expr("sum(count) - 1 AS surplus"), F.expr("count(*) > 1 AS is_conflict"))
    )
    return union_by_name(
        [df.selectExpr(f"{not_null} AS is_whole"), duplicates.drop(*keys)]
    ).selectExpr(
        "count(is_whole) AS total_rows",
        "count_if(NOT is_whole) AS null_key_rows",
        "count_if(is_whole) - zeroifnull(sum(surplus)) AS distinct_keys",
        "count(surplus) AS repeated_keys",
        "count_if(is_conflict) AS conflicting_keys",
    )


def audit_line_joins(
    details: DataFrame,
    headers: DataFrame,
    trucks: DataFrame,
    menu: DataFrame,
    franchises: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Sum lines and sales by the first order-line model join that drops them, or as 'kept'."""

    def key_exists(key: str, lookup: DataFrame) -> Column:
        return F.col(key).isin(lookup.select(key).dropna()).eqNullSafe(True)

    flagged_trucks = trucks.withColumn(
        "is_owned", key_exists("franchise_id", franchises)
    )
    order_matches = (
        headers.withColumn("is_placed", key_exists("location_id", locations))
        .join(flagged_trucks, "truck_id", "left")
        .groupBy("order_id")
        .agg(
            F.expr("count(is_owned) > 0 AS has_truck"),
            F.expr("bool_or(is_owned) AS has_franchise"),
            F.expr("bool_or(is_owned AND is_placed) AS has_all"),
        )
    )
    lines = details.withColumn("has_menu_item", key_exists("menu_item_id", menu))
    when_clauses = " ".join(
        f"WHEN {cond} THEN '{name}'" for name, cond in _DROP_REASONS.items()
    )
    classified = skew_join(lines, order_matches, ["order_id"], "left").selectExpr(
        f"CASE {when_clauses} ELSE 'kept' END AS outcome", "1 AS lines", "price"
    )
    outcomes = details.sparkSession.tvf.explode(F.lit([*_DROP_REASONS, "kept"])).toDF(
        "outcome"
    )
    return (
        union_by_name([classified, outcomes])
        .groupBy("outcome")
        .agg(total("lines").alias("lines"), total("price").alias("sales"))
    )


def find_order_mismatches(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return orders whose header and lines do not reconcile, with the first matching `problem`."""
    sources = [
        headers.selectExpr("order_id", "true AS is_header", "order_amount"),
        details.selectExpr("order_id", "false AS is_header", "price"),
    ]
    totals = (
        union_by_name(sources)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.expr("count_if(is_header) AS header_rows"),
            F.expr("count_if(NOT is_header) AS line_rows"),
            F.max("order_amount").alias("order_amount"),
            F.sum("price").alias("line_amount"),
        )
    )
    classified = totals.selectExpr(
        "order_id", f"{_ORDER_PROBLEM} AS problem", *totals.columns[1:]
    )
    return classified.filter("problem IS NOT NULL")


def audit_weather_join(
    headers: DataFrame, trucks: DataFrame, readings: DataFrame
) -> DataFrame:
    """Measure the sales that the weather join would drop or duplicate, per city and month."""
    fan_out = (
        readings.withColumnRenamed("date_valid_std", "date")
        .groupBy(CITY_DAY_KEYS)
        .agg(F.count("*").alias("factor"))
    )
    return (
        sum_by_city_day(
            headers.filter("order_ts IS NOT NULL"), trucks, sales="order_total"
        )
        .join(fan_out, CITY_DAY_KEYS, "left")
        .fillna({"factor": 0})
        .groupBy(
            F.col("country_desc").alias("country"),
            F.col("city_name").alias("primary_city"),
            month_label("date").alias("yyyy_mm"),
        )
        .agg(
            F.expr("count(*) AS sales_days"),
            F.expr("count_if(factor = 0) AS days_without_weather"),
            F.expr("max(factor) AS max_factor"),
            F.expr("sum(sales) AS true_sales"),
            F.expr("sum(IF(factor = 0, sales, 0)) AS lost_sales"),
            F.expr("sum(sales * factor) AS joined_sales"),
        )
    )


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, duplicates and conflicts in the assumed keys of all ten source tables."""

    def check_table(name: str) -> DataFrame:
        counts = check_key_integrity(
            read_table(spark, data_dir, name), ASSUMED_KEYS[name]
        )
        return counts.selectExpr(f"'{name}' AS table_name", "*")

    return union_by_name(run_concurrently(spark, check_table, ASSUMED_KEYS))


def dropped_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and sales dropped by each join of the order-line model."""
    sources = (
        "order_detail",
        "order_header",
        "truck",
        "menu",
        "franchise",
        "truck_location",
    )
    return audit_line_joins(*read_tables(spark, data_dir, *sources))


def order_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose header and lines do not reconcile."""
    return find_order_mismatches(
        *read_tables(spark, data_dir, "order_header", "order_detail")
    )


def weather_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales dropped or duplicated by the weather join, per city and month."""
    headers, trucks = read_tables(spark, data_dir, "order_header", "truck")
    return audit_weather_join(headers, trucks, daily_weather(spark, data_dir))
