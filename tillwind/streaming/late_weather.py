"""Incrementally update the stored summary with late-arriving or partial weather data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.operators.frames import cached, union_by_name
from tillwind.plans.parameters import (
    BACKFILL_CLOCK,
    FOCUS,
    LATE_WEATHER_CLOCK,
    REFRESHED_AT,
    Focus,
)
from tillwind.plans.summary import stored
from tillwind.plans.summary.city_days import (
    CITY_DAY_KEYS,
    IS_KNOWN_CITY_DAY,
    select_truck_city_country,
)
from tillwind.plans.summary.weather_sales import (
    WEATHER_MEASURES,
    create_weather_sales_warehouse,
)
from tillwind.sources.datasets import read_tables
from tillwind.sources.schemas import COUNTRY, POSTAL_CODES, TRUCK, WEATHER_ARRIVALS
from tillwind.sources.tables import Batch, Table, TableSpec, by_month, list_partitions
from tillwind.sources.warehouse import Warehouse
from tillwind.streaming.consumers import MicroBatchJob
from tillwind.streaming.feed import IS_NEW, Feed, OrderStreams
from tillwind.streaming.pairing import PAIRING_COLUMNS, ChangeBuffer

DAY_SALES = TableSpec(
    "day_sales",
    """date date, city_name string, country_desc string, matched_at timestamp, lines bigint,
    sales decimal(38,4), batch_no bigint""",
    partition_by=by_month("date"),
)

DAY_READINGS = TableSpec(
    "day_readings",
    """date date, city_name string, country_desc string, arrived_at timestamp,
    avg_temperature_air_2m_f decimal(5,1), tot_precipitation_in decimal(5,2),
    max_wind_speed_100m_mph decimal(5,1), batch_no bigint""",
    partition_by=by_month("date"),
)


class LateWeatherRefresh(MicroBatchJob):
    """Alternative to `SummaryRefresh` that takes vendor data as a `weather_arrivals` stream.

    Each sale counts once per weather reading for its day. The job persists sales and readings, and
    each batch adds the change in `sales * readings` to the daily total. Weather can therefore be
    arbitrarily late, and the result is independent of arrival order.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        weather: DataFrame,
        focus: Focus = FOCUS,
        clock: datetime | None = None,
    ):
        feed = OrderStreams(warehouse).required()
        folder = feed.folder / "late_weather_refresh"
        changes = feed.stream().select(PAIRING_COLUMNS)
        super().__init__(
            union_by_name([changes, weather.select(WEATHER_ARRIVALS.columns)]), folder
        )
        self._warehouse = warehouse
        self._focus = focus
        self._clock = clock
        self._arrivals = ChangeBuffer(changes, folder)
        self._sales = Table(folder, DAY_SALES)
        self._readings = Table(folder, DAY_READINGS)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self._warehouse.refresh(TRUCK, COUNTRY, POSTAL_CODES)
        with cached(rows), self._arrivals.admitting(
            rows.filter(IS_NEW), batch
        ) as window:
            months = _append_batch(self._sales, self._placed(window.sales()), batch)
            months |= _append_batch(self._readings, self._in_focus(rows), batch)
        stored.upsert_sales(
            self._warehouse, self._gains(months, batch.number), self._clock, batch
        )

    def result(self) -> DataFrame:
        """Return the summary, plus each day's lines and sales matched before its first reading."""
        first_readings = (
            self._readings.read()
            .groupBy(CITY_DAY_KEYS)
            .agg(F.min("arrived_at").alias("known_at"))
        )
        late_totals = (
            self._sales.read()
            .join(first_readings, CITY_DAY_KEYS)
            .filter("matched_at < known_at")
            .groupBy(CITY_DAY_KEYS)
            .agg(F.sum("lines").alias("late_lines"), F.sum("sales").alias("late_sales"))
        )
        summary = stored.read_summary(self._warehouse).join(
            late_totals, CITY_DAY_KEYS, "left"
        )
        return summary.withColumns(
            {c: F.zeroifnull(c) for c in ("late_lines", "late_sales")}
        )

    def _placed(self, sales: DataFrame) -> DataFrame:
        truck_locations = select_truck_city_country(
            self._warehouse.read("raw_pos.truck")
        )
        return (
            sales.join(
                truck_locations.filter(F.col("country_desc") == self._focus.country),
                "truck_id",
            )
            .withColumn("date", F.to_date("order_ts"))
            .filter(IS_KNOWN_CITY_DAY)
            .groupBy(*CITY_DAY_KEYS, "matched_at")
            .agg(F.count("*").alias("lines"), total("price").alias("sales"))
        )

    def _in_focus(self, weather: DataFrame) -> DataFrame:
        """Filter readings to the focus city and country, mirroring the daily weather view's joins."""
        country, city, _ = self._focus
        cities = self._warehouse.read("raw_pos.country").filter(
            F.col("country") == country
        )
        select_exprs = [
            "iso_country AS country",
            "city AS city_name",
            "country AS country_desc",
        ]
        postal_codes = self._warehouse.read("weather.postal_codes").filter(
            F.col("city_name") == city
        )
        return (
            weather.join(cities.selectExpr(*select_exprs), ["country", "city_name"])
            .join(postal_codes.drop("city_name"), ["country", "postal_code"])
            .withColumnRenamed("date_valid_std", "date")
        )

    def _gains(self, months: set[str], batch_no: int) -> DataFrame:
        """Compute a batch's sales delta for each affected day that has both sales and readings."""
        is_prior_batch = F.col("batch_no") < batch_no
        grouped_sales = self._sales.read(months).groupBy(CITY_DAY_KEYS)
        sales = grouped_sales.agg(
            F.sum("sales").alias("sales"),
            total(F.when(is_prior_batch, F.col("sales"))).alias("old_sales"),
            F.bool_or(~is_prior_batch).alias("has_new_sales"),
        )
        measures = [
            F.expr(self._warehouse.qualify(measure)) for measure in WEATHER_MEASURES
        ]
        grouped_readings = self._readings.read(months).groupBy(CITY_DAY_KEYS)
        return (
            sales.join(
                grouped_readings.agg(
                    *measures, F.count_if(is_prior_batch).alias("old_readings")
                ),
                CITY_DAY_KEYS,
            )
            .filter("has_new_sales OR readings > old_readings")
            .withColumn(
                "daily_sales", F.expr("sales * readings - old_sales * old_readings")
            )
        )


def _append_batch(table: Table, df: DataFrame, batch: Batch) -> set[str]:
    """Append a batch's rows and return the affected partitions."""
    draft = table.draft(df.withColumn("batch_no", F.lit(batch.number)))
    partitions = list_partitions(draft)
    table.commit(draft, batch=batch)
    return partitions


def weather_late_backfill(
    spark: SparkSession,
    data_dir: str,
    focus: Focus = FOCUS,
    stopped_at: datetime = REFRESHED_AT,
) -> DataFrame:
    """Process all new sales and weather, and return the summary with late-arrival metrics.

    The job processes data that arrived before `stopped_at`, then restarts to process the rest.
    """
    warehouse = create_weather_sales_warehouse(spark, data_dir)
    stored.backfill(warehouse, focus, BACKFILL_CLOCK)
    order_feed = OrderStreams(warehouse).open()
    weather_feed = Feed(warehouse.root / "weather_feed", WEATHER_ARRIVALS, "arrived_at")
    changes, arrivals = read_tables(
        spark, data_dir, "order_changes", "weather_arrivals"
    )
    order_steps = order_feed.publish_in_steps(changes, stopped_at)
    for _ in zip(order_steps, weather_feed.publish_in_steps(arrivals, stopped_at)):
        job = LateWeatherRefresh(
            warehouse, weather_feed.stream(), focus, LATE_WEATHER_CLOCK
        )
        job.refresh_now()
    return job.result()
