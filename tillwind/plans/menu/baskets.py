"""Market basket analysis of menu items.

A basket is a set of distinct items, so its size is bounded by the menu size regardless of the
number of order lines.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.frames import cached, materialize, spread
from tillwind.sources.datasets import read_table

MIN_SUPPORT_PER_MILLE = 1
MIN_SUPPORT_ORDERS = 10

_ITEM_CHUNK_SIZE = 32


def build_baskets(df: DataFrame, group_col: str) -> DataFrame:
    """Collect the sorted, distinct `items` per `group_col`, such as an order or member id."""
    return (
        df.filter(f"{group_col} IS NOT NULL AND menu_item_id IS NOT NULL")
        .groupBy(group_col)
        .agg(F.sort_array(F.collect_set("menu_item_id")).alias("items"))
    )


def count_co_occurrences(basket_counts: DataFrame) -> DataFrame:
    """Count the baskets containing each pair `item_a <= item_b`, as `together`.

    `basket_counts` has one row per distinct basket with its `count`, so pairs are generated per
    distinct basket rather than per order, and partially aggregated before they are shuffled. Large
    baskets are split across tasks: each pairs one chunk of items with the items that follow.
    """
    chunks = basket_counts.selectExpr(
        "*", f"explode(sequence(1, size(items), {_ITEM_CHUNK_SIZE})) AS start"
    ).selectExpr("count", "slice(items, start, size(items)) AS items")
    return (
        spread(chunks, "items")
        .selectExpr(
            "*",
            f"posexplode(slice(items, 1, {_ITEM_CHUNK_SIZE})) AS (position, item_a)",
        )
        .selectExpr(
            "item_a",
            "count",
            "explode(slice(items, position + 1, size(items))) AS item_b",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("together"))
    )


def compute_item_pair_lift(details: DataFrame) -> DataFrame:
    """Compute order counts and lift for each pair of items ordered together."""
    basket_counts = materialize(
        build_baskets(details, "order_id").groupBy("items").count()
    )
    item_counts = (
        basket_counts.select(F.explode("items").alias("item"), "count")
        .groupBy("item")
        .agg(F.sum("count"))
    )
    return (
        count_co_occurrences(basket_counts)
        .filter("item_a < item_b")
        .join(item_counts.toDF("item_a", "orders_a"), "item_a")
        .join(item_counts.toDF("item_b", "orders_b"), "item_b")
        .withColumn("all_orders", basket_counts.agg(F.sum("count")).scalar())
        .selectExpr(
            "item_a",
            "item_b",
            "together AS pair_orders",
            "orders_a",
            "orders_b",
            "(together / orders_a) * (all_orders / orders_b) AS lift",
        )
    )


def find_frequent_itemsets(
    details: DataFrame,
    min_support_per_mille: int = MIN_SUPPORT_PER_MILLE,
    min_orders: int = MIN_SUPPORT_ORDERS,
) -> DataFrame:
    """Find sets of two or more items that meet both support thresholds with parallel FP-growth."""
    baskets = materialize(build_baskets(details, "order_id").select("items"))
    total_orders = baskets.count()
    min_count = max(math.ceil(total_orders * min_support_per_mille / 1000), min_orders)
    # FP-growth rounds its count threshold up, so subtract 0.5 to get exactly `min_count`.
    min_support = min((min_count - 0.5) / max(total_orders, 1), 1.0)
    with cached(baskets):
        itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.filter(f"size(items) > 1 AND freq >= {min_count}").selectExpr(
        "sort_array(items) AS item_ids",
        "size(items) AS item_count",
        "freq AS orders",
        f"try_divide(freq, {total_orders}) AS support",
    )


def basket_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for pairs of menu items."""
    return compute_item_pair_lift(read_table(spark, data_dir, "order_detail"))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets as candidates for set meals."""
    return find_frequent_itemsets(read_table(spark, data_dir, "order_detail"))
