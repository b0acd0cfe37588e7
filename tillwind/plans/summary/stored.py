"""The weather and sales view, materialized as a table that supports incremental refresh."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.dates import timestamp_ntz_or_now
from tillwind.operators.merge import merge_into
from tillwind.plans.parameters import BACKFILL_CLOCK, FOCUS, Focus
from tillwind.plans.summary.city_days import CITY_DAY_KEYS
from tillwind.plans.summary.weather_sales import (
    MEANS_DDL,
    create_weather_sales_warehouse,
    publish_weather_sales,
)
from tillwind.sources.tables import Batch, TableSpec, by_month
from tillwind.sources.warehouse import NotSetUpError, Warehouse

log = logging.getLogger(__name__)

# `sales_remainder` holds the rounding remainder of `daily_sales`. Carrying it across merges makes
# the total independent of batch boundaries.
SUMMARY = TableSpec(
    "weather_sales_summary",
    f"""date date, city_name string, country_desc string, daily_sales decimal(38,2), {MEANS_DDL},
    max_wind_speed_100m_mph decimal(38,2), last_updated timestamp_ntz,
    sales_remainder decimal(4,4)""",
    zone="harmonized",
    partition_by=by_month("date"),
    defaults={"last_updated": "localtimestamp()", "sales_remainder": "0"},
    hidden=["sales_remainder"],
)


def _rounded_sales_exprs(exact_sales: str) -> dict[str, str]:
    return {
        "daily_sales": f"round({exact_sales}, 2)",
        "sales_remainder": f"{exact_sales} - round({exact_sales}, 2)",
    }


def _with_last_updated(df: DataFrame, clock: datetime | None) -> DataFrame:
    """Set `last_updated` to `clock` if given. Otherwise the table defaults it to the current time."""
    return (
        df
        if clock is None
        else df.withColumn("last_updated", timestamp_ntz_or_now(clock))
    )


def backfill(
    warehouse: Warehouse, focus: Focus = FOCUS, clock: datetime | None = None
) -> None:
    """Recreate the summary table and load one month of data for one city.

    Orders still pending on the streams are included, so recreate the streams when backfilling to
    avoid double counting.
    """
    city_days = warehouse.read(publish_weather_sales(warehouse, focus))
    table = warehouse.table(SUMMARY)
    table.create()
    table.insert(_with_last_updated(city_days, clock))


def upsert_sales(
    warehouse: Warehouse,
    updates: DataFrame,
    clock: datetime | None = None,
    batch: Batch | None = None,
) -> None:
    """Upsert city-days, adding to existing sales and overwriting weather and `last_updated`."""
    table = warehouse.table(SUMMARY)
    if not table.exists():
        raise NotSetUpError(
            f"{table.catalog_name} has been dropped or was never backfilled"
        )
    source = updates.withColumns(
        {name: F.expr(sql) for name, sql in _rounded_sales_exprs("daily_sales").items()}
    )
    exact_total = """(target.daily_sales + ifnull(target.sales_remainder, 0.0)
        + source.daily_sales + source.sales_remainder)"""
    merge_into(
        table,
        _with_last_updated(source, clock),
        CITY_DAY_KEYS,
        _rounded_sales_exprs(exact_total),
        batch,
    )


def read_summary(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(SUMMARY).read().drop("sales_remainder")


def get_earliest_days(summary: DataFrame, limit: int = 5) -> DataFrame:
    """Return the earliest city-days, for spot-checking a backfill."""
    return summary.orderBy(CITY_DAY_KEYS).limit(limit)


def get_latest_updates(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the last updated city-days, for spot-checking a refresh. Ties are broken by key."""
    return summary.orderBy(F.desc("last_updated"), *CITY_DAY_KEYS).limit(limit)


def weather_sales_backfill(
    spark: SparkSession,
    data_dir: str,
    focus: Focus = FOCUS,
    clock: datetime | None = BACKFILL_CLOCK,
) -> DataFrame:
    """Create the summary table, backfill it for one city and month, and return its contents."""
    warehouse = create_weather_sales_warehouse(spark, data_dir)
    backfill(warehouse, focus, clock)
    summary = read_summary(warehouse)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Earliest days of the backfill: %s", get_earliest_days(summary).collect()
        )
    return summary
