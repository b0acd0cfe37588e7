"""Long-format chart series for the dashboard, and the batch pipeline that produces them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.units import register_conversions
from tillwind.plans.ingest.raw_zone import load_raw_zone, unpack_stage
from tillwind.plans.orders import views as order_views
from tillwind.plans.parameters import BACKFILL_CLOCK, FOCUS, Focus
from tillwind.plans.summary import stored
from tillwind.plans.summary.weather_sales import weather_sales_daily
from tillwind.plans.weather import views as weather_views
from tillwind.sources.schemas import RAW_TABLES
from tillwind.sources.stage import Stage
from tillwind.sources.warehouse import Warehouse

# Maps each legend label to the SQL expression for its series.
CHART_LINES = {
    "Daily Sales ($ millions)": "double(daily_sales) / 1000000",
    "Avg Temperature (°F)": "double(avg_temperature_fahrenheit)",
    "Avg Precipitation (in)": "double(avg_precipitation_inches)",
    "Max Wind Speed (mph)": "double(max_wind_speed_100m_mph)",
}


def unpivot_chart_series(daily_summary: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the daily view or summary into one (`measure`, `value`) row per day and series.

    Rows with null values are kept so that the chart shows a gap.
    """
    series_columns = [F.expr(sql).alias(label) for label, sql in CHART_LINES.items()]
    return daily_summary.unpivot(list(keys), series_columns, "measure", "value")


def publish_models(warehouse: Warehouse) -> None:
    """Register the unit conversions and publish the order, loyalty and weather views."""
    register_conversions(warehouse)
    order_views.publish_order_lines(warehouse)
    order_views.publish_order_sales(warehouse)
    order_views.publish_dated_order_lines(warehouse)
    order_views.publish_loyalty_metrics(warehouse)
    weather_views.publish_daily_weather(warehouse)


def run_batch_flow(
    stage: Stage,
    warehouse: Warehouse,
    focus: Focus = FOCUS,
    clock: datetime | None = None,
) -> DataFrame:
    """Build the raw tables, views and summary table from staged files and return the chart series.

    The vendor's weather tables must already be linked to the warehouse. Each step overwrites its
    previous output, so the pipeline is safe to rerun after a failure.
    """
    load_raw_zone(stage, warehouse)
    publish_models(warehouse)
    weather_views.publish_city_wind(warehouse, [focus.country], focus.city)
    stored.backfill(warehouse, focus, clock)
    return unpivot_chart_series(stored.read_summary(warehouse), "date", "city_name")


def dashboard_series(
    spark: SparkSession, data_dir: str, focus: Focus = FOCUS
) -> DataFrame:
    """Return a city's daily sales and weather from the published view as labelled series."""
    return unpivot_chart_series(weather_sales_daily(spark, data_dir, focus), "date")


def stage_to_dashboard(
    spark: SparkSession, data_dir: str, focus: Focus = FOCUS
) -> DataFrame:
    """Build the chart series end to end from staged CSV files and the vendor's weather data."""
    warehouse = Warehouse.scratch(spark).link(data_dir, *weather_views.VENDOR_SOURCES)
    stage = unpack_stage(spark, data_dir, *RAW_TABLES)
    return run_batch_flow(stage, warehouse, focus, BACKFILL_CLOCK)
