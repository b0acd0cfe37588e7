"""Incrementally refresh the weather and sales summary table by merging in newly inserted orders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.operators.frames import cached
from tillwind.plans.parameters import (
    BACKFILL_CLOCK,
    FOCUS,
    REFRESH_CLOCK,
    REFRESHED_AT,
    Focus,
)
from tillwind.plans.summary import stored
from tillwind.plans.summary.city_days import CITY_DAY_KEYS, sum_by_city_day
from tillwind.plans.summary.weather_sales import (
    get_focus_weather,
    create_weather_sales_warehouse,
)
from tillwind.plans.weather.views import refresh_lookups
from tillwind.sources.datasets import read_table
from tillwind.sources.tables import Batch
from tillwind.sources.warehouse import Warehouse
from tillwind.streaming.feed import OrderStreams
from tillwind.streaming.refresh import SalesRefresh


class SummaryRefresh(SalesRefresh):
    """Upserts sales from a warehouse's open streams into its summary table.

    This intentionally differs from the backfill: a new order line only needs a known truck to be
    counted, there is no month filter, and days without new sales are unchanged. Lines for dates
    with no weather data yet are permanently skipped and counted in the run log.
    `LateWeatherRefresh` waits for the weather data instead.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        focus: Focus = FOCUS,
        clock: datetime | None = None,
        within_a_day: bool = True,
    ):
        super().__init__(
            OrderStreams(warehouse).required(), "summary_refresh", within_a_day
        )
        self._warehouse = warehouse
        self._focus = focus
        self._clock = clock

    def consume(self, sales: DataFrame, batch: Batch) -> int:
        warehouse, focus = self._warehouse, self._focus
        refresh_lookups(warehouse)
        trucks = warehouse.read("raw_pos.truck").filter(
            F.col("country") == focus.country
        )
        # Spark pushes this semi join below the header-line join, so orders from other countries
        # are filtered out first.
        sales = sales.join(trucks, "truck_id", "left_semi")
        with cached(
            sum_by_city_day(sales, trucks, lines="1", sales="price")
        ) as new_sales:
            start_date, end_date = new_sales.selectExpr(
                "min(date)", "max(date) + 1"
            ).first()
            weather = get_focus_weather(warehouse, focus, start_date, end_date)
            with cached(new_sales.join(weather, CITY_DAY_KEYS, "left")) as city_days:
                updates = city_days.selectExpr("*", "sales * readings AS daily_sales")
                stored.upsert_sales(
                    warehouse, updates.filter("readings > 0"), self._clock, batch
                )
                skipped = city_days.filter(
                    F.isnull("readings") & (F.col("city_name") == focus.city)
                )
                return skipped.agg(total("lines")).first()[0]


def weather_sales_incremental(
    spark: SparkSession,
    data_dir: str,
    focus: Focus = FOCUS,
    restart_times: Sequence[datetime] = (REFRESHED_AT,),
) -> DataFrame:
    """Backfill the summary table, merge in all new orders and return the result.

    The refresh stops and resumes from its checkpoint at each feed timestamp in `restart_times`.
    """
    warehouse = create_weather_sales_warehouse(spark, data_dir)
    stored.backfill(warehouse, focus, BACKFILL_CLOCK)
    feed = OrderStreams(warehouse).open()
    for _ in feed.publish_in_steps(
        read_table(spark, data_dir, "order_changes"), *restart_times
    ):
        refresh = SummaryRefresh(warehouse, focus, REFRESH_CLOCK)
        refresh.refresh_now()
    if refresh.has_pending():
        raise RuntimeError("the refresh ended without draining both streams")
    return stored.read_summary(warehouse)
