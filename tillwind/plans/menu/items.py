"""Menu item analytics: best sellers, margins, ingredient usage and sales mix by temperature."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwind.functions.aggregates import total
from tillwind.functions.dates import month_label, month_start
from tillwind.functions.variants import get_array, get_integer, get_string
from tillwind.operators.ranks import top_n_per_group
from tillwind.plans.impact.city_series import (
    CITY_KEYS,
    aggregate_city_weather,
    get_truck_cities,
)
from tillwind.plans.orders.views import harmonized_orders
from tillwind.sources.datasets import read_tables
from tillwind.sources.schemas import MENU_JSON

TEMPERATURE_BAND_F = 10


def find_best_sellers(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` items by sales per city and month from the order-line model."""
    group_cols = ["country", "primary_city", "yyyy_mm"]
    item_sales = (
        lines.filter(
            "order_ts IS NOT NULL AND country IS NOT NULL AND primary_city IS NOT NULL"
        )
        .groupBy(
            "country",
            "primary_city",
            month_start("order_ts").alias("month"),
            "menu_item_id",
        )
        .agg(total("price").alias("sales"), total("quantity").alias("quantity"))
        .withColumn("yyyy_mm", month_label("month"))
    )
    top_items = top_n_per_group(
        item_sales, group_cols, top_n, F.desc("sales"), F.asc("menu_item_id")
    )
    return top_items.select(
        *group_cols, "position", "menu_item_id", "sales", "quantity"
    )


def compute_item_margins(menu: DataFrame, details: DataFrame) -> DataFrame:
    """Compute sales and margin per item, including unsold ones. Duplicates use the highest cost."""
    costs = (
        menu.filter("menu_item_id IS NOT NULL")
        .groupBy("menu_item_id")
        .agg(F.max("cost_of_goods_usd").alias("unit_cost"))
    )
    item_sales = (
        details.filter("quantity IS NOT NULL AND price IS NOT NULL")
        .groupBy("menu_item_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("quantity"),
            F.sum("price").alias("sales"),
        )
    )
    return (
        costs.join(item_sales, "menu_item_id", "left")
        .fillna(0, ["orders", "quantity", "sales"])
        .selectExpr("*", "sales - quantity * unit_cost AS margin")
        .selectExpr("*", "try_divide(double(margin), double(sales)) AS margin_rate")
    )


def parse_recipes(menu: DataFrame) -> DataFrame:
    """Return one row per valid recipe entry. The menu's JSON column may be a string or variant."""
    is_string = isinstance(menu.schema[MENU_JSON].dataType, StringType)
    entries = get_array(
        F.try_parse_json(MENU_JSON) if is_string else MENU_JSON, "$.recipe"
    )
    return (
        menu.select("menu_item_id", F.explode(entries).alias("entry"))
        .select(
            "menu_item_id",
            get_string("entry", "$.ingredient").alias("ingredient"),
            get_integer("entry", "$.grams").alias("grams"),
        )
        .dropna()
    )


def compute_weekly_ingredient_usage(
    details: DataFrame, headers: DataFrame, menu: DataFrame
) -> DataFrame:
    """Compute ingredient usage in grams per truck and week, with weeks starting on Monday.

    Quantities are aggregated per item before joining recipes to avoid fanning out every order line.
    """
    orders = headers.filter("truck_id IS NOT NULL AND order_ts IS NOT NULL").selectExpr(
        "order_id", "truck_id", "trunc(to_date(order_ts), 'week') AS week_start"
    )
    return (
        details.filter("quantity IS NOT NULL")
        .join(orders, "order_id")
        .groupBy("truck_id", "week_start", "menu_item_id")
        .agg(F.sum("quantity").alias("portions"))
        .join(parse_recipes(menu), "menu_item_id")
        .groupBy("truck_id", "week_start", "ingredient")
        .agg(F.expr("sum(portions * grams) AS grams"))
    )


def compute_mix_by_temperature(
    details: DataFrame,
    headers: DataFrame,
    trucks: DataFrame,
    menu: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Aggregate lines, quantity and sales of hot, warm and cold items by daily temperature band."""
    band_expr = f"int(floor(temperature / {TEMPERATURE_BAND_F})) * {TEMPERATURE_BAND_F} AS band_f"
    bands = (
        aggregate_city_weather(weather)
        .filter("temperature IS NOT NULL")
        .selectExpr(*CITY_KEYS, "date", band_expr)
    )
    sum_exprs = [total(name).alias(name) for name in ("lines", "quantity", "sales")]
    lines_per_band = F.sum("lines").over(Window.partitionBy("band_f"))
    return (
        details.selectExpr(
            "order_id", "menu_item_id", "1 AS lines", "quantity", "price AS sales"
        )
        .join(
            headers.selectExpr("order_id", "truck_id", "to_date(order_ts) AS date"),
            "order_id",
        )
        .join(menu, "menu_item_id")
        .groupBy("truck_id", "date", "item_subcategory")
        .agg(*sum_exprs)
        .join(get_truck_cities(trucks), "truck_id")
        .join(bands, [*CITY_KEYS, "date"])
        .groupBy("band_f", "item_subcategory")
        .agg(*sum_exprs)
        .withColumn("line_share", F.col("lines") / lines_per_band)
    )


def top_items_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling menu items per city and month."""
    return find_best_sellers(harmonized_orders(spark, data_dir))


def menu_item_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, cost of goods and margin per menu item across all order lines."""
    return compute_item_margins(*read_tables(spark, data_dir, "menu", "order_detail"))


def ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly ingredient usage per truck, based on order lines and menu recipes."""
    return compute_weekly_ingredient_usage(
        *read_tables(spark, data_dir, "order_detail", "order_header", "menu")
    )


def menu_mix_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales mix of hot, warm and cold items by daily temperature band."""
    sources = ("order_detail", "order_header", "truck", "menu", "history_day")
    return compute_mix_by_temperature(*read_tables(spark, data_dir, *sources))
