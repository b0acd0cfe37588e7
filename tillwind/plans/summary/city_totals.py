"""Daily sales totals for all cities: incremental merges, recent changes and drift repair."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.functions.dates import timestamp_ntz_or_now
from tillwind.operators.changes import CHANGE_SIGN_EXPR
from tillwind.operators.frames import materialize, union_by_name
from tillwind.operators.merge import additive_merge_rules, merge_into
from tillwind.operators.skew import skew_join
from tillwind.plans.parameters import BACKFILL_CLOCK, REFRESH_CLOCK
from tillwind.plans.summary.city_days import (
    CITY_DAY_KEYS,
    IS_KNOWN_CITY_DAY,
    sum_by_city_day,
    select_truck_city_country,
)
from tillwind.sources.datasets import read_tables
from tillwind.sources.paths import create_scratch_folder
from tillwind.sources.schemas import ORDER_DETAIL, ORDER_HEADER
from tillwind.sources.tables import Batch, Table, TableSpec, by_month
from tillwind.streaming.feed import IS_NEW, filter_new_headers, new_lines
from tillwind.streaming.pairing import join_headers_to_lines

CITY_TOTALS = TableSpec(
    "city_totals",
    "date date, city_name string, country_desc string, daily_sales decimal(38,4)",
    partition_by=by_month("date"),
)

# `outcome` records the most recent merge action applied to each row.
STAMPED_CITY_TOTALS = replace(
    CITY_TOTALS,
    ddl="""date date, city_name string, country_desc string, outcome string,
    daily_sales decimal(38,4), last_updated timestamp_ntz""",
    defaults={"outcome": "'unchanged'"},
)

_SOURCES = ("order_header", "order_detail", "order_changes", "truck")


def aggregate_line_sales(
    headers: DataFrame, lines: DataFrame, trucks: DataFrame
) -> DataFrame:
    """Sum order line prices per city-day. Null dates and locations form their own groups."""
    order_totals = lines.groupBy("order_id").agg(F.sum("price").alias("sales"))
    return sum_by_city_day(
        skew_join(headers, order_totals, ["order_id"]), trucks, daily_sales="sales"
    )


def merge_sales(
    table: Table, sales: DataFrame, batch: Batch, clock: datetime | None = None
) -> None:
    """Upsert a batch of sales, adding to existing city-day totals and inserting new city-days."""
    source = sales.withColumns(
        {"outcome": F.lit("inserted"), "last_updated": timestamp_ntz_or_now(clock)}
    )
    merge_into(
        table,
        source,
        CITY_DAY_KEYS,
        {"outcome": "'updated'", **additive_merge_rules("daily_sales")},
        batch,
    )


def get_recently_changed_days(
    changes: DataFrame, trucks: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the city-days most recently updated by new orders, with their total added sales."""
    city_days = (
        join_headers_to_lines(filter_new_headers(changes), new_lines(changes))
        .join(select_truck_city_country(trucks), "truck_id")
        .withColumn("date", F.to_date("order_ts"))
        .filter(IS_KNOWN_CITY_DAY)
        .groupBy(CITY_DAY_KEYS)
        .agg(
            total("price").alias("added_sales"),
            F.max("matched_at").alias("last_updated"),
        )
    )
    sort_columns = [F.desc("last_updated"), *CITY_DAY_KEYS]
    latest = city_days.orderBy(sort_columns).limit(limit)
    return latest.select(
        F.row_number().over(Window.orderBy(sort_columns)).alias("position"), "*"
    )


def compare_insert_only_and_net_sales(
    headers: DataFrame, lines: DataFrame, changes: DataFrame, trucks: DataFrame
) -> DataFrame:
    """Compute `insert_only_sales` and `true_sales` (net of updates and deletes) per city-day.

    Rows carry a weight for each measure, so both come from a single join of the order tables.
    """
    order_totals = (
        _build_weighted_rows(lines, changes, ORDER_DETAIL)
        .groupBy("order_id")
        .agg(
            F.expr("sum(IF(is_original, price, NULL)) AS as_inserted"),
            F.expr("sum(price * weight) AS as_corrected"),
        )
    )
    return sum_by_city_day(
        skew_join(
            _build_weighted_rows(headers, changes, ORDER_HEADER),
            order_totals,
            ["order_id"],
        ),
        trucks,
        insert_only_sales="IF(is_original, as_inserted, NULL)",
        true_sales="as_corrected * weight",
    ).filter(IS_KNOWN_CITY_DAY)


def _build_weighted_rows(
    snapshot: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return rows whose summed `weight` represents the table after applying its changes.

    A delete has weight -1, so an unmatched delete needs a compensating row. Only orders with a
    delete are compared on all columns to find these. `is_original` flags snapshot and new rows.
    """
    table_changes = changes.filter(F.col("source_table") == spec.name)
    weighted_rows = snapshot.selectExpr(
        *spec.columns, "1 AS weight", "true AS is_original"
    ).union(table_changes.selectExpr(*spec.columns, CHANGE_SIGN_EXPR, IS_NEW))
    orders_with_deletes = materialize(
        table_changes.filter("change_action = 'DELETE'").select("order_id")
    )
    compensating_rows = (
        skew_join(weighted_rows, orders_with_deletes, ["order_id"], "left_semi")
        .groupBy(spec.columns)
        .agg(F.expr("-sum(weight) AS weight"))
        .filter("weight > 0")
    )
    return union_by_name([weighted_rows, compensating_rows])


def find_drift(table: Table, expected_sales: DataFrame) -> DataFrame:
    """Return the city-days where stored and expected sales differ. A missing day counts as 0."""
    sales_dfs = [
        table.read().withColumnRenamed("daily_sales", "stored_sales"),
        expected_sales.select(*CITY_DAY_KEYS, "true_sales"),
    ]
    return (
        union_by_name(sales_dfs)
        .groupBy(CITY_DAY_KEYS)
        .agg(
            total("stored_sales").alias("stored_sales"),
            total("true_sales").alias("true_sales"),
        )
        .selectExpr("*", "stored_sales - true_sales AS drift")
        .filter("drift <> 0")
    )


def repair_drift(table: Table, expected_sales: DataFrame) -> DataFrame:
    """Upsert the expected sales for drifted city-days and return the discrepancies."""
    drifted = materialize(find_drift(table, expected_sales))
    merge_into(
        table, drifted.withColumnRenamed("true_sales", "daily_sales"), CITY_DAY_KEYS
    )
    return drifted


def city_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for all cities after merging in new sales from the change feed."""
    headers, lines, changes, trucks = read_tables(spark, data_dir, *_SOURCES)
    table = Table(create_scratch_folder(spark), STAMPED_CITY_TOTALS)
    stored_sales = aggregate_line_sales(headers, lines, trucks)
    table.overwrite(
        stored_sales.withColumn("last_updated", timestamp_ntz_or_now(BACKFILL_CLOCK))
    )
    new_sales = aggregate_line_sales(
        filter_new_headers(changes), new_lines(changes), trucks
    )
    merge_sales(table, new_sales, Batch("order_changes", 1), REFRESH_CLOCK)
    return table.read()


def summary_latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten city-days most recently updated by new orders."""
    return get_recently_changed_days(
        *read_tables(spark, data_dir, "order_changes", "truck")
    )


def summary_drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an insert-only summary, repair its drift and return the affected city-days."""
    sales = materialize(
        compare_insert_only_and_net_sales(*read_tables(spark, data_dir, *_SOURCES))
    )
    table = Table(create_scratch_folder(spark), CITY_TOTALS)
    table.overwrite(sales.withColumnRenamed("insert_only_sales", "daily_sales"))
    return repair_drift(table, sales)
