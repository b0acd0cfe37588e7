"""Streaming jobs that generate storm alerts and enrich new orders with daily weather."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import mean
from tillwind.operators.frames import cached, materialize
from tillwind.operators.merge import merge_into
from tillwind.plans.parameters import STORM_WIND_MPH
from tillwind.plans.summary.city_days import CITY_DAY_KEYS, select_truck_city_country
from tillwind.plans.weather.views import (
    DAILY_WEATHER,
    refresh_lookups,
    create_weather_warehouse,
)
from tillwind.sources.datasets import read_table, stream_table
from tillwind.sources.paths import SharedPath, create_scratch_folder
from tillwind.sources.tables import Batch, Table, TableSpec, by_month
from tillwind.sources.warehouse import Warehouse
from tillwind.streaming.consumers import MicroBatchJob
from tillwind.streaming.feed import filter_new_headers

_ALERT_KEY = ["country", "city_name", "date_valid_std"]

STORM_HITS = TableSpec(
    "storm_hits",
    """country string, city_name string, date_valid_std date, postal_code string,
    peak_wind_mph decimal(5,1)""",
    partition_by=by_month("date_valid_std"),
)

WIND_ALERTS = TableSpec(
    "wind_alerts",
    """country string, city_name string, date_valid_std date, peak_wind_mph decimal(5,1),
    postal_codes_hit bigint""",
    partition_by=by_month("date_valid_std"),
)

ENRICHED_ORDERS = TableSpec(
    "enriched_orders",
    """change_id bigint, order_id bigint, truck_id bigint, order_total decimal(38,4), date date,
    city_name string, country_desc string, readings bigint, avg_temperature_fahrenheit double,
    max_wind_speed_100m_mph decimal(5,1)""",
)


class WindAlerts(MicroBatchJob):
    """Maintains one alert per served city and storm day. `read_cities` reads the country table.

    Affected postal codes are also stored so that duplicate readings are not counted twice.
    """

    def __init__(
        self,
        history: DataFrame,
        read_cities: Callable[[], DataFrame],
        folder: SharedPath,
    ):
        storm_readings = history.filter(
            f"date_valid_std IS NOT NULL AND max_wind_speed_100m_mph >= {STORM_WIND_MPH}"
        ).select(*_ALERT_KEY, "postal_code", "max_wind_speed_100m_mph")
        super().__init__(storm_readings, folder)
        self._cities = read_cities
        self._hits = Table(folder, STORM_HITS)
        self.table = Table(folder, WIND_ALERTS)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        served_cities = self._cities().selectExpr(
            "iso_country AS country", "city AS city_name"
        )
        storm_hits = (
            batch_df.join(served_cities, ["country", "city_name"], "left_semi")
            .groupBy(*_ALERT_KEY, "postal_code")
            .agg(F.max("max_wind_speed_100m_mph").alias("peak_wind_mph"))
        )
        merge_rules = {
            "peak_wind_mph": "greatest(target.peak_wind_mph, source.peak_wind_mph)"
        }
        with cached(storm_hits):
            affected_partitions = self._hits.partitions_of(storm_hits)
            merge_into(
                self._hits, storm_hits, [*_ALERT_KEY, "postal_code"], merge_rules, batch
            )
        alerts = (
            self._hits.read(affected_partitions)
            .groupBy(_ALERT_KEY)
            .agg(
                F.max("peak_wind_mph").alias("peak_wind_mph"),
                F.count("postal_code").alias("postal_codes_hit"),
            )
        )
        self.table.overwrite_partitions(alerts, affected_partitions, batch)

    def result(self) -> DataFrame:
        return self.table.read()


class EnrichedOrders(MicroBatchJob):
    """Appends new orders enriched with the truck's city and daily weather, dropping unmatched ones.

    The warehouse must contain the truck table and the daily weather view.
    """

    def __init__(self, changes: DataFrame, warehouse: Warehouse, folder: SharedPath):
        orders = filter_new_headers(changes).selectExpr(
            "change_id",
            "order_id",
            "truck_id",
            "order_total",
            "to_date(order_ts) AS date",
        )
        super().__init__(orders, folder)
        self._warehouse = warehouse
        self.table = Table(folder, ENRICHED_ORDERS)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        refresh_lookups(self._warehouse)
        min_date, max_date = batch_df.agg(F.min("date"), F.max("date")).first()
        weather = (
            self._warehouse.read(DAILY_WEATHER)
            .withColumnRenamed("date_valid_std", "date")
            .filter(F.col("date").between(min_date, max_date))
            .groupBy(CITY_DAY_KEYS)
            .agg(
                F.count("*").alias("readings"),
                mean("avg_temperature_air_2m_f").alias("avg_temperature_fahrenheit"),
                F.max("max_wind_speed_100m_mph").alias("max_wind_speed_100m_mph"),
            )
        )
        orders_with_city = batch_df.join(
            select_truck_city_country(self._warehouse.read("raw_pos.truck")), "truck_id"
        )
        self.table.append(
            orders_with_city.join(materialize(weather), CITY_DAY_KEYS), batch
        )

    def result(self) -> DataFrame:
        return self.table.read()


def stream_wind_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the weather stream and return one alert per served city and storm day."""
    read_cities = partial(read_table, spark, data_dir, "country")
    job = WindAlerts(
        stream_table(spark, data_dir, "history_day"),
        read_cities,
        create_scratch_folder(spark),
    )
    job.refresh_now()
    return job.result()


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new orders enriched with the truck's city and the weather on the order date."""
    warehouse = create_weather_warehouse(spark, data_dir).link(data_dir, "truck")
    changes = stream_table(spark, data_dir, "order_changes")
    job = EnrichedOrders(changes, warehouse, create_scratch_folder(spark))
    job.refresh_now()
    return job.result()
