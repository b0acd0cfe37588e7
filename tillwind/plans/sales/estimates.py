"""Distinct counts, quantiles and heavy hitters from mergeable sketches and partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.dates import month_label, month_start
from tillwind.operators.frames import union_by_name
from tillwind.operators.series import forward_fill, date_ordered_window
from tillwind.plans.impact.city_series import CITY_KEYS, get_truck_cities
from tillwind.sources.datasets import read_table, read_tables
from tillwind.sources.paths import create_scratch_folder
from tillwind.sources.tables import Table, TableSpec, by_month

# HyperLogLog with 2^14 registers: 16 KB at most, and a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_PERCENT = 1

CUSTOMER_SKETCHES = TableSpec(
    "customer_sketches",
    "iso_country_code string, primary_city string, date date, customers binary",
    partition_by=by_month("date"),
)


def _join_orders_to_cities(headers: DataFrame, trucks: DataFrame) -> DataFrame:
    return headers.filter("order_ts IS NOT NULL").join(
        get_truck_cities(trucks), "truck_id"
    )


def _hll_sketch(id_col: str) -> Column:
    return F.hll_sketch_agg(id_col, HLL_LG_CONFIG_K)


def estimate_monthly_distinct_counts(
    headers: DataFrame, trucks: DataFrame
) -> DataFrame:
    """Count order rows and estimate distinct customers and orders per city and month."""
    return (
        _join_orders_to_cities(headers, trucks)
        .groupBy(*CITY_KEYS, month_start("order_ts").alias("yyyy_mm"))
        .agg(
            F.count("*").alias("order_rows"),
            F.hll_sketch_estimate(_hll_sketch("customer_id")).alias("customers"),
            F.hll_sketch_estimate(_hll_sketch("order_id")).alias("distinct_orders"),
        )
        .withColumn("yyyy_mm", month_label("yyyy_mm"))
    )


def build_daily_customer_sketches(headers: DataFrame, trucks: DataFrame) -> DataFrame:
    """Build one HLL sketch of customer ids per city and day."""
    return (
        _join_orders_to_cities(headers, trucks)
        .groupBy(*CITY_KEYS, F.to_date("order_ts").alias("date"))
        .agg(_hll_sketch("customer_id").alias("customers"))
    )


def estimate_rolling_customers(
    sketches: DataFrame, windows: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct customers over trailing `windows` (in days) from daily sketches alone."""
    daily_sketch = F.expr("IF(is_filled, NULL, customers)")

    def estimate(days: int) -> Column:
        merged = F.hll_union_agg(daily_sketch).over(
            date_ordered_window(CITY_KEYS).rowsBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(merged).alias(f"customers_{days}_days")

    return forward_fill(sketches, CITY_KEYS).select(
        *CITY_KEYS, "date", *map(estimate, windows)
    )


def estimate_order_value_quantiles(headers: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of each truck's order totals.

    Each estimate is an actual order total. The sketch stores doubles with 15 significant digits, so
    longer estimates are looked up among the few large totals to recover the exact decimal value.
    """
    orders = headers.filter("truck_id IS NOT NULL AND order_total IS NOT NULL")
    value = F.col("order_total").cast("double")
    approx_quantiles = orders.groupBy("truck_id").agg(
        F.count("*").alias("orders"),
        F.percentile_approx(value, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )

    def to_decimal(estimate: Column) -> Column:
        exact_total = F.min(F.when(value == estimate, F.col("order_total")))
        return F.coalesce(exact_total, F.first(estimate).cast("decimal(38,4)"))

    large_orders = orders.filter(~F.col("order_total").between(-(10**10), 10**10))
    return (
        approx_quantiles.join(large_orders, "truck_id", "left")
        .groupBy("truck_id", "orders")
        .agg(
            *(
                to_decimal(F.col("estimates")[i]).alias(name)
                for i, name in enumerate(QUANTILES)
            )
        )
    )


def find_heavy_hitters(
    df: DataFrame, key: str, percent: int = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return the values of `key` that account for at least `percent` of its non-null rows.

    The counts are exact. Each task's partial aggregate is already no larger than its input, and
    unlike frequency sketches, the partial counts are merged in parallel instead of in one task.
    """
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(F.lit(key).alias("key_name"), F.col(key).alias("key_value"))
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", df.agg(F.count(key)).scalar())
        .filter(f"estimated_rows * 100 >= total_rows * {percent}")
    )


def approx_customers_per_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per city and month."""
    return estimate_monthly_distinct_counts(
        *read_tables(spark, data_dir, "order_header", "truck")
    )


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day and 28-day distinct customers per city from stored sketches."""
    table = Table(create_scratch_folder(spark), CUSTOMER_SKETCHES)
    table.overwrite(
        build_daily_customer_sketches(
            *read_tables(spark, data_dir, "order_header", "truck")
        )
    )
    return estimate_rolling_customers(table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each truck's order values."""
    return estimate_order_value_quantiles(read_table(spark, data_dir, "order_header"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among menu item, truck and customer ids in the order tables."""
    lines, headers = read_tables(spark, data_dir, "order_detail", "order_header")
    tables_by_key = {"menu_item_id": lines, "truck_id": headers, "customer_id": headers}
    return union_by_name(
        find_heavy_hitters(df, key) for key, df in tables_by_key.items()
    )
