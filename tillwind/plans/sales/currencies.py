"""Convert sales to a single currency. Other reports sum amounts without conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.operators.frames import union_by_name
from tillwind.operators.skew import skew_join
from tillwind.plans.summary.city_days import (
    CITY_DAY_KEYS,
    IS_KNOWN_CITY_DAY,
    select_truck_city_country,
)
from tillwind.sources.datasets import read_tables


def with_usd_rate(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the USD `rate` for each row's `currency` as of its `date`, or null if none exists yet.

    Uses the latest valid rate, however old; same-day ties go to the last published. The as-of join
    sorts rows and rates by date in one partition per currency, so pass aggregates, not raw orders.
    """
    valid_rates = rates.filter(
        "currency IS NOT NULL AND rate_date IS NOT NULL AND usd_per_unit > 0"
    )
    window = Window.partitionBy("currency").orderBy("date", F.asc_nulls_last("rate_id"))
    as_of_rate = F.last("usd_per_unit", ignorenulls=True).over(window)
    return (
        union_by_name([amounts, valid_rates.withColumnRenamed("rate_date", "date")])
        .withColumn(
            "rate",
            F.when(F.col("currency") == "USD", F.expr("1BD")).otherwise(as_of_rate),
        )
        .filter("rate_id IS NULL")
        .select(*amounts.columns, "rate")
    )


def city_sales_in_usd(
    headers: DataFrame, lines: DataFrame, trucks: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return `lines`, `unconverted_lines` (no rate) and `daily_sales_usd` per city and day.

    All orders on a day share the same rate, so only per-currency totals are converted. They are
    multiplied at full precision and rounded once. Unconverted lines are excluded from USD sales.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("lines", "sales")]
    line_sales = lines.selectExpr("order_id", "1 AS lines", "price AS sales")
    order_totals = line_sales.groupBy("order_id").agg(*sum_exprs)
    currency_totals = (
        skew_join(headers, order_totals, ["order_id"])
        .groupBy("truck_id", F.to_date("order_ts").alias("date"), "order_currency")
        .agg(*sum_exprs)
        .join(select_truck_city_country(trucks), "truck_id")
        .filter(IS_KNOWN_CITY_DAY)
        .groupBy(*CITY_DAY_KEYS, F.col("order_currency").alias("currency"))
        .agg(*sum_exprs)
    )
    # With a higher precision, Spark would reduce the product's scale below ten decimal places.
    sales_usd = total(F.col("sales").cast("decimal(25,4)") * F.col("rate"))
    return (
        with_usd_rate(currency_totals, rates)
        .groupBy(CITY_DAY_KEYS)
        .agg(
            F.sum("lines").alias("lines"),
            F.expr("sum(IF(rate IS NULL, lines, 0))").alias("unconverted_lines"),
            sales_usd.cast("decimal(38,4)").alias("daily_sales_usd"),
        )
    )


def sales_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per city in US dollars, at the exchange rates in effect on each day."""
    sources = ("order_header", "order_detail", "truck", "exchange_rates")
    return city_sales_in_usd(*read_tables(spark, data_dir, *sources))
