"""The city-day grain shared by all summaries. An order's city and country come from its truck."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total

CITY_DAY_KEYS = ["date", "city_name", "country_desc"]
IS_KNOWN_CITY_DAY = " AND ".join(f"{key} IS NOT NULL" for key in CITY_DAY_KEYS)


def select_truck_city_country(trucks: DataFrame) -> DataFrame:
    return trucks.selectExpr(
        "truck_id", "primary_city AS city_name", "country AS country_desc"
    )


def sum_by_city_day(rows: DataFrame, trucks: DataFrame, **measures: str) -> DataFrame:
    """Sum SQL expressions per city and day, returning 0 where all values are null.

    `rows` needs `truck_id` and `order_ts`, and is pre-aggregated by truck and day before the join.
    """
    return (
        rows.groupBy("truck_id", F.to_date("order_ts").alias("date"))
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()))
        .join(select_truck_city_country(trucks), "truck_id")
        .groupBy(CITY_DAY_KEYS)
        .agg(*(total(name).alias(name) for name in measures))
    )
