"""Load newly staged order files into the raw tables and merge them into the summary table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwind.plans.ingest.raw_zone import load_new_files
from tillwind.plans.parameters import (
    BACKFILL_CLOCK,
    FOCUS,
    LOADER_STOPPED_AT,
    REFRESH_CLOCK,
    Focus,
)
from tillwind.plans.summary import stored
from tillwind.plans.summary.weather_sales import create_weather_sales_warehouse
from tillwind.sources.datasets import read_table
from tillwind.sources.deliveries import StageDelivery
from tillwind.sources.schemas import ORDER_DETAIL, ORDER_HEADER
from tillwind.sources.stage import Stage
from tillwind.sources.warehouse import Warehouse
from tillwind.streaming.feed import OrderStreams
from tillwind.streaming.weather_sales import SummaryRefresh

_ORDER_TABLES = (ORDER_HEADER, ORDER_DETAIL)


def refresh_from_stage(
    stage: Stage,
    warehouse: Warehouse,
    focus: Focus = FOCUS,
    clock: datetime | None = None,
    run_no: int = 1,
) -> None:
    """Load new order files and merge sales from newly matched headers and lines into the summary.

    A header and its lines may arrive in different runs, with no time limit. Rows stored before the
    streams were opened are never matched. Safe to retry after a failure.
    """
    refresh = SummaryRefresh(warehouse, focus, clock, within_a_day=False)
    load_new_files(stage, warehouse, _ORDER_TABLES, run_no)
    refresh.refresh_now()


def load_staged_orders_to_summary(
    spark: SparkSession,
    data_dir: str,
    focus: Focus = FOCUS,
    cutoff_ts: datetime = LOADER_STOPPED_AT,
) -> DataFrame:
    """Load the staged order files in two runs, split at `cutoff_ts`, and return the summary."""
    warehouse = create_weather_sales_warehouse(spark, data_dir)
    stored.backfill(warehouse, focus, BACKFILL_CLOCK)
    OrderStreams(warehouse.copy_in(data_dir, "order_header", "order_detail")).open()
    delivery = StageDelivery(
        read_table(spark, data_dir, "stage_records"), _ORDER_TABLES
    )
    refresh_from_stage(
        delivery.land(cutoff_ts), warehouse, focus, cutoff_ts.replace(tzinfo=None)
    )
    refresh_from_stage(delivery.land(), warehouse, focus, REFRESH_CLOCK, run_no=2)
    return stored.read_summary(warehouse)
