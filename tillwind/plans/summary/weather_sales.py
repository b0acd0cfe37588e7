"""Daily city sales joined with weather, in imperial and metric units.

Readings and order lines are each aggregated by city-day before the join. A row-level join would
fan out each order line across every postal code in its city.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.dates import Month
from tillwind.functions.units import register_conversions
from tillwind.plans.orders.views import (
    LINE_SALES,
    ORDER_SALES,
    ORDER_SOURCES,
    order_period_predicate,
    publish_order_sales,
)
from tillwind.plans.parameters import FOCUS, Focus
from tillwind.plans.summary.city_days import CITY_DAY_KEYS
from tillwind.plans.weather.views import create_weather_warehouse
from tillwind.sources.tables import Table, TableSpec, by_month
from tillwind.sources.warehouse import Warehouse, to_identifier

# Units are converted per reading, before averaging.
_MEANS = {
    "avg_temperature_fahrenheit": "avg_temperature_air_2m_f",
    "avg_temperature_celsius": "{analytics}.fahrenheit_to_celsius(avg_temperature_air_2m_f)",
    "avg_precipitation_inches": "tot_precipitation_in",
    "avg_precipitation_millimeters": "{analytics}.inch_to_millimeter(tot_precipitation_in)",
}
MEANS_DDL = ", ".join(f"{name} decimal(38,2)" for name in _MEANS)

# Readings are filtered on the postal code's `city`, but output rows use the history's `city_name`.
_FOCUS_PREDICATE = """country_desc = :country AND city = :city
    AND date_valid_std >= :start AND date_valid_std < :end"""

ALL_CITIES = TableSpec(
    "weather_sales_all_cities",
    f"""date date, city_name string, country_desc string, readings bigint,
    daily_sales decimal(38,4), {MEANS_DDL}, max_wind_speed_100m_mph decimal(5,1)""",
    zone="harmonized",
    partition_by=by_month("date"),
)

# Weather aggregates per city-day, as templates for `Warehouse.qualify`. Means use sum / count,
# which keeps 20 decimal places until the final cast; `avg` would add an intermediate rounding.
WEATHER_MEASURES = [
    "count(*) AS readings",
    *(
        f"CAST(try_divide(CAST(sum({sql}) AS decimal(22,4)), count({sql})) AS decimal(38,2)) AS {name}"
        for name, sql in _MEANS.items()
    ),
    "max(max_wind_speed_100m_mph) AS max_wind_speed_100m_mph",
]


def _weather_by_city_day_sql(predicate: str) -> str:
    return f"""
        SELECT date_valid_std AS date, city_name, country_desc, {", ".join(WEATHER_MEASURES)}
        FROM {{harmonized}}.daily_weather_v
        WHERE {predicate}
        GROUP BY date_valid_std, city_name, country_desc"""


def _sales_by_city_day_sql(source: str, amount_column: str, predicate: str) -> str:
    return f"""
        SELECT to_date(order_ts) AS date, primary_city AS city_name, country AS country_desc,
               sum({amount_column}) AS sales
        FROM {source}
        WHERE {predicate}
        GROUP BY ALL"""


def get_focus_weather(
    warehouse: Warehouse, focus: Focus, start: date, end: date
) -> DataFrame:
    """Return the focus city's daily `readings` count and weather measures. `end` is exclusive."""
    query = _weather_by_city_day_sql(_FOCUS_PREDICATE)
    return warehouse.sql(
        query, country=focus.country, city=focus.city, start=start, end=end
    )


def publish_weather_sales(
    warehouse: Warehouse, focus: Focus = FOCUS, count_sales_once: bool = False
) -> str:
    """Publish a view of each day in the focus month that has weather data, and return its name.

    By default `daily_sales` counts each sale once per reading on that day. This matches a row-level
    join of lines to readings, which existing reports expect. Set `count_sales_once` to get actual
    sales.
    """
    # The weather rows both filter orders by city and drive the final join. Collecting them in a
    # scalar subquery lets Spark compute them once. It holds at most a month of rows per served city.
    weather_subquery = f"(SELECT collect_list(struct(*)) FROM ({_weather_by_city_day_sql(_FOCUS_PREDICATE)}))"
    sales_predicate = f"""country = :country AND {order_period_predicate(focus.month.start, focus.month.end)}
        AND array_contains({weather_subquery}.city_name, primary_city)"""
    query = f"""
        WITH weather AS (SELECT inline(days) FROM (SELECT {weather_subquery} AS days)),
             sales AS ({_sales_by_city_day_sql(LINE_SALES, "price", sales_predicate)})
        SELECT date, city_name, country_desc,
               zeroifnull(sales) * {1 if count_sales_once else "readings"} AS daily_sales,
               {", ".join(_MEANS)}, max_wind_speed_100m_mph
        FROM weather LEFT JOIN sales USING (date, city_name, country_desc)"""
    view_name = f"harmonized.weather_{to_identifier(focus.city)}"
    warehouse.publish_view(
        view_name,
        f"Daily sales and weather in {focus.city}, {focus.country}",
        query,
        country=focus.country,
        city=focus.city,
        start=focus.month.start,
        end=focus.month.end,
    )
    return view_name


def build_all_cities(warehouse: Warehouse, month: Month | None = None) -> Table:
    """Rebuild the all-cities table, or only the `month` partition, counting each sale once."""
    publish_order_sales(warehouse)
    table = warehouse.table(ALL_CITIES)
    weather_predicate = (
        month.holds("date_valid_std") if month else "date_valid_std IS NOT NULL"
    )
    sales_predicate = (
        order_period_predicate(month.start, month.end)
        if month
        else "order_ts IS NOT NULL"
    )
    weather = warehouse.sql(_weather_by_city_day_sql(weather_predicate))
    sales = warehouse.sql(
        _sales_by_city_day_sql(warehouse.name(ORDER_SALES), "sales", sales_predicate)
    )
    city_days = weather.join(sales, CITY_DAY_KEYS, "left").withColumn(
        "daily_sales", F.zeroifnull("sales")
    )
    if month:
        table.overwrite_partitions(city_days, [str(month.start)])
    else:
        table.overwrite(city_days)
    return table


def create_weather_sales_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse over `data_dir` with orders, weather and unit conversions."""
    warehouse = create_weather_warehouse(spark, data_dir).link(data_dir, *ORDER_SOURCES)
    register_conversions(warehouse)
    return warehouse


def weather_sales_daily(
    spark: SparkSession,
    data_dir: str,
    focus: Focus = FOCUS,
    count_sales_once: bool = False,
) -> DataFrame:
    """Return daily sales and weather for one city and month, to investigate a drop in sales."""
    warehouse = create_weather_sales_warehouse(spark, data_dir)
    view_name = publish_weather_sales(warehouse, focus, count_sales_once)
    return warehouse.read(view_name).orderBy(CITY_DAY_KEYS)


def weather_sales_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather and sales for every served city, counting each sale once."""
    return build_all_cities(create_weather_sales_warehouse(spark, data_dir)).read()
