"""Sales by truck, shift and franchise."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.functions.dates import (
    epoch_hours,
    month_label,
    month_start,
    seconds_between,
)
from tillwind.operators.series import date_ordered_window
from tillwind.operators.skew import with_previous
from tillwind.plans.impact.city_series import aggregate_truck_daily_sales
from tillwind.sources.datasets import read_table, read_tables

_SHIFT_KEYS = ["truck_id", "shift_id"]


def compute_truck_trends(headers: DataFrame, trucks: DataFrame) -> DataFrame:
    """Compute each truck's sales and weekly trends for every day from the first to last order."""
    date_range = headers.selectExpr(
        "sequence(to_date(min(order_ts)), to_date(max(order_ts)))"
    )
    window = date_ordered_window(["truck_id"])
    sales = F.zeroifnull("daily_sales")
    return (
        trucks.select("truck_id")
        .dropna()
        .distinct()
        .withColumn("period", date_range.scalar())
        .select("truck_id", F.explode("period").alias("date"))
        .join(aggregate_truck_daily_sales(headers), ["truck_id", "date"], "left")
        .select(
            "truck_id",
            "date",
            F.zeroifnull("orders").alias("orders"),
            sales.alias("daily_sales"),
            F.sum(sales).over(window.rowsBetween(-6, 0)).alias("sales_7_days"),
            (sales - F.lag(sales, 7).over(window)).alias("change_from_last_week"),
        )
    )


def compute_franchise_growth(headers: DataFrame, trucks: DataFrame) -> DataFrame:
    """Compute monthly franchise sales, and growth over the prior calendar month if it had sales."""
    month_index = F.expr("year(month) * 12 + month(month)")
    prev_month_window = (
        Window.partitionBy("franchise_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        aggregate_truck_daily_sales(headers)
        .join(trucks, "truck_id")
        .groupBy("franchise_id", month_start("date").alias("month"))
        .agg(
            F.count_distinct("truck_id").alias("trucks"),
            F.sum("orders").alias("orders"),
            F.sum("daily_sales").alias("sales"),
        )
        .select(
            "franchise_id",
            month_label("month").alias("yyyy_mm"),
            "trucks",
            "orders",
            "sales",
            F.max("sales").over(prev_month_window).alias("previous_sales"),
        )
        .selectExpr(
            "*",
            """IF(previous_sales > 0, double(sales - previous_sales) / previous_sales, NULL)
            AS growth""",
        )
    )


def summarize_shifts(headers: DataFrame) -> DataFrame:
    """Return each shift's sales, first and last order, longest order gap and busiest location."""
    orders = headers.filter(
        "truck_id IS NOT NULL AND shift_id IS NOT NULL AND order_ts IS NOT NULL"
    )
    by_location = orders.groupBy(*_SHIFT_KEYS, "location_id").agg(
        F.count("*").alias("orders"),
        F.sum("order_total").alias("sales"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
    location_sort_key = "IF(location_id IS NULL, NULL, struct(-orders, location_id))"
    shifts = by_location.groupBy(_SHIFT_KEYS).agg(
        F.sum("orders").alias("orders"),
        total("sales").alias("sales"),
        F.min("first_order_ts").alias("first_order_ts"),
        F.max("last_order_ts").alias("last_order_ts"),
        F.expr(f"min_by(location_id, {location_sort_key}) AS main_location_id"),
    )
    return shifts.join(_compute_max_order_gaps(orders), _SHIFT_KEYS).selectExpr(
        *shifts.columns[:-1],
        "IF(orders > 1, coalesce(longest_lull, 0), NULL) AS longest_gap_seconds",
        "main_location_id",
    )


def _compute_max_order_gaps(orders: DataFrame) -> DataFrame:
    """Return each shift's longest order gap in whole seconds; null if it has only one timestamp."""
    order_times = orders.select(*_SHIFT_KEYS, "order_ts").distinct()
    gap_seconds = seconds_between(F.col("previous.order_ts"), F.col("order_ts"))
    return (
        with_previous(order_times, _SHIFT_KEYS, ["order_ts"], epoch_hours("order_ts"))
        .groupBy(_SHIFT_KEYS)
        .agg(F.max(gap_seconds).alias("longest_lull"))
    )


def truck_daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily sales series for each truck, with a rolling 7-day total."""
    return compute_truck_trends(*read_tables(spark, data_dir, "order_header", "truck"))


def franchise_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per franchise, with month-over-month growth."""
    return compute_franchise_growth(
        *read_tables(spark, data_dir, "order_header", "truck")
    )


def truck_shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales, main location and longest gap between orders for each truck shift."""
    return summarize_shifts(read_table(spark, data_dir, "order_header"))
