"""Queries that filter, project, sort or reshape rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.plans.parameters import FOCUS
from tillwind.sources.datasets import read_table, read_tables
from tillwind.sources.warehouse import Warehouse

MEASURE_LABELS = {
    "avg_temperature_air_2m_f": "Temperature (°F)",
    "tot_precipitation_in": "Precipitation (in)",
    "max_wind_speed_100m_mph": "Wind Speed (mph)",
}


def catalog_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines by catalog table name, as a SQL client would."""
    return (
        Warehouse.scratch(spark)
        .link(data_dir, "order_detail")
        .read("raw_pos.order_detail")
    )


def mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first name, email and language, aliased for a mailing tool."""
    return read_table(spark, data_dir, "customer_loyalty").selectExpr(
        "customer_id AS card",
        "first_name",
        "e_mail AS email",
        "preferred_language AS language",
    )


def lines_with_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `markdown` to each order line: quantity times unit price, minus the price charged."""
    lines = read_table(spark, data_dir, "order_detail")
    return lines.selectExpr("*", "quantity * unit_price - price AS markdown")


def temperature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all temperatures with a `unit` column, for consumers unaware of the vendor's units."""
    return read_table(spark, data_dir, "history_day").selectExpr(
        "country",
        "postal_code",
        "date_valid_std",
        "avg_temperature_air_2m_f",
        "'°F' AS unit",
    )


def city_history(
    spark: SparkSession, data_dir: str, country_code: str = "DE", city: str = FOCUS.city
) -> DataFrame:
    """Return one city's weather history. `country_code` disambiguates cities with the same name."""
    history = read_table(spark, data_dir, "history_day")
    return history.filter(
        (F.col("country") == country_code) & (F.col("city_name") == city)
    )


def orders_to_approve(
    spark: SparkSession, data_dir: str, min_total: int = 150
) -> DataFrame:
    """Return refunds, and orders of at least `min_total` that were not placed at the counter."""
    return read_table(spark, data_dir, "order_header").filter(
        f"order_total < 0 OR (order_total >= {min_total} AND order_channel <> 'Counter')"
    )


def orders_in_period(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 2, 1),
    end_date: date = date(2022, 2, 28),
) -> DataFrame:
    """Return the orders placed between `start_date` and `end_date`, inclusive."""
    headers = read_table(spark, data_dir, "order_header")
    return headers.filter(F.to_date("order_ts").between(start_date, end_date))


def orders_by_channels(
    spark: SparkSession, data_dir: str, channels: Sequence[str] = ("App", "Counter")
) -> DataFrame:
    """Return the orders placed through any of the given channels."""
    return read_table(spark, data_dir, "order_header").filter(
        F.col("order_channel").isin(*channels)
    )


def order_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders newest first, with null timestamps last and ties broken by order ID."""
    return (
        read_table(spark, data_dir, "order_header")
        .select("order_ts", "order_id", "order_total")
        .orderBy(F.desc_nulls_last("order_ts"), F.asc_nulls_last("order_id"))
    )


def largest_orders(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top `limit` orders by total, with ties broken by order ID."""
    return (
        read_table(spark, data_dir, "order_header")
        .select("order_id", "order_total")
        .orderBy(F.desc_nulls_last("order_total"), F.asc_nulls_last("order_id"))
        .limit(limit)
    )


def windiest_days(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top `limit` city-days by peak wind speed."""
    return spark.sql(
        """SELECT country, city_name, date_valid_std, max(max_wind_speed_100m_mph) AS peak_wind_mph
           FROM {history}
           GROUP BY ALL
           ORDER BY peak_wind_mph DESC NULLS LAST, date_valid_std NULLS LAST, country NULLS LAST,
                    city_name NULLS LAST
           LIMIT :count""",
        {"count": limit},
        history=read_table(spark, data_dir, "history_day"),
    )


def discount_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every discount applied at the order or line level."""
    headers, lines = read_tables(spark, data_dir, "order_header", "order_detail")
    order_discounts = headers.selectExpr("'order' AS scope", "order_id", "discount_id")
    line_discounts = lines.selectExpr("'line'", "order_id", "discount_id")
    return order_discounts.union(line_discounts).filter("discount_id IS NOT NULL")


def address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union member and franchisee contacts. The ID column that does not apply is null."""
    members, franchisees = read_tables(spark, data_dir, "customer_loyalty", "franchise")
    contact_cols = ["first_name", "last_name", "e_mail", "phone_number"]
    return members.select("customer_id", *contact_cols).unionByName(
        franchisees.select("franchise_id", *contact_cols), allowMissingColumns=True
    )


def long_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the weather history to one row per measure, keeping null values."""
    return read_table(spark, data_dir, "history_day").unpivot(
        ["country", "postal_code", "date_valid_std"],
        list(MEASURE_LABELS),
        "measure",
        "value",
    )


def labelled_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `long_weather` with measure names replaced by their display labels."""
    return long_weather(spark, data_dir).replace(MEASURE_LABELS, subset=["measure"])
