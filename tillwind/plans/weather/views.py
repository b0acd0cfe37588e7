"""Weather views for served cities, plus per-city temperature and wind queries.

Each reading has two city columns, which can differ: `city_name` from the history table and `city`
from the postal code table. `country` is the country code and `country_desc` is the country name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import mean
from tillwind.functions.units import register_conversions
from tillwind.plans.parameters import FOCUS, Focus
from tillwind.sources.schemas import COUNTRY, HISTORY_DAY, POSTAL_CODES, TRUCK
from tillwind.sources.warehouse import Warehouse, to_identifier

DAILY_WEATHER = "harmonized.daily_weather_v"
VENDOR_SOURCES = ("history_day", "postal_codes")

_DAILY_WEATHER_QUERY = """
    WITH served AS (
        SELECT iso_country, city AS served_city, country AS country_desc FROM {raw_pos}.country
    ),
    codes AS (
        SELECT country AS code_country, postal_code AS code, city_name AS city
        FROM {weather}.postal_codes
    )
    SELECT history_day.*, date_format(date_valid_std, 'yyyy-MM') AS yyyy_mm, city, country_desc
    FROM {weather}.history_day
    JOIN served ON country = iso_country AND city_name = served_city
    JOIN codes ON country = code_country AND postal_code = code"""


def publish_daily_weather(warehouse: Warehouse) -> None:
    """Publish a view of unaggregated readings by postal code and day, for served cities only."""
    comment = "The vendor's daily weather by postal code, in the cities that are served"
    warehouse.publish_view(DAILY_WEATHER, comment, _DAILY_WEATHER_QUERY)


def publish_city_wind(warehouse: Warehouse, countries: Sequence[str], city: str) -> str:
    """Publish a city's daily peak wind speed as a view over the readings, and return its name."""
    view_name = f"harmonized.{to_identifier(city)}_wind_v"
    query = f"""
        SELECT country_desc, city_name, date_valid_std,
               max(max_wind_speed_100m_mph) AS max_wind_speed_100m_mph
        FROM {warehouse.name(DAILY_WEATHER)}
        WHERE city_name = :city AND array_contains(:countries, country_desc)
        GROUP BY ALL"""
    comment = f"Daily peak wind in {city}"
    warehouse.publish_view(
        view_name, comment, query, city=city, countries=list(countries)
    )
    return view_name


def refresh_lookups(warehouse: Warehouse) -> None:
    """Refresh the truck, city and weather lookups so that long-running jobs see current data."""
    warehouse.refresh(TRUCK, COUNTRY, HISTORY_DAY, POSTAL_CODES)


def compute_mean_temperatures(readings: DataFrame, focus: Focus) -> DataFrame:
    """Return unrounded daily mean Fahrenheit temperatures for a city and month, latest first."""
    return (
        readings.filter(focus.month.holds("date_valid_std"))
        .filter(
            (F.col("country_desc") == focus.country)
            & (F.col("city_name") == focus.city)
        )
        .groupBy("country_desc", "city_name", "date_valid_std")
        .agg(mean("avg_temperature_air_2m_f").alias("avg_temperature_air_2m_f"))
        .orderBy(F.desc("date_valid_std"))
    )


def create_weather_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse over `data_dir` and publish the daily weather view."""
    warehouse = Warehouse.scratch(spark).link(data_dir, "country", *VENDOR_SOURCES)
    publish_daily_weather(warehouse)
    return warehouse


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather history for served cities, enriched with month, city and country name."""
    return create_weather_warehouse(spark, data_dir).read(DAILY_WEATHER)


def daily_temperature(
    spark: SparkSession, data_dir: str, focus: Focus = FOCUS
) -> DataFrame:
    """Return the daily mean temperature for one city and month."""
    return compute_mean_temperatures(daily_weather(spark, data_dir), focus)


def city_wind_history(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = (FOCUS.country,),
    city: str = FOCUS.city,
) -> DataFrame:
    """Return one city's daily peak wind speed over the full history, latest first."""
    warehouse = create_weather_warehouse(spark, data_dir)
    view_name = publish_city_wind(warehouse, countries, city)
    return warehouse.read(view_name).orderBy(F.desc_nulls_last("date_valid_std"))


def daily_wind_month(
    spark: SparkSession, data_dir: str, focus: Focus = FOCUS
) -> DataFrame:
    """Return the daily peak wind speed for one city and month, latest first."""
    history = city_wind_history(spark, data_dir, [focus.country], focus.city)
    return history.filter(focus.month.holds("date_valid_std"))


def weather_metric_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full weather history in imperial and metric units, using the SQL functions."""
    warehouse = Warehouse.scratch(spark).link(data_dir, "history_day")
    register_conversions(warehouse)
    return warehouse.sql("""SELECT postal_code, country, date_valid_std,
                  avg_temperature_air_2m_f, tot_precipitation_in,
                  {analytics}.fahrenheit_to_celsius(avg_temperature_air_2m_f)
                      AS temperature_celsius,
                  {analytics}.inch_to_millimeter(tot_precipitation_in) AS precipitation_millimeters
           FROM {weather}.history_day""")
