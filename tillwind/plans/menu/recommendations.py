"""Recommend menu items using item-based collaborative filtering."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.frames import materialize, spread, union_by_name
from tillwind.operators.skew import skew_join
from tillwind.plans.menu.baskets import build_baskets, count_co_occurrences
from tillwind.plans.parameters import TRAINING_END
from tillwind.sources.datasets import read_tables

# Small enough that popularity only breaks ties among items with no affinity to past purchases.
_POPULARITY_WEIGHT = 1e-6
# 8 MB per chunk, enough to hold the full model for a 1,000-item menu.
_AFFINITIES_AT_ONCE = 1_000_000


def get_purchased_items(
    cards: DataFrame,
    headers: DataFrame,
    details: DataFrame,
    menu: DataFrame,
    before: date,
) -> DataFrame:
    """Return the distinct menu `items` each member purchased before the given date."""
    orders = headers.filter(F.col("order_ts") < before).filter(
        "customer_id IS NOT NULL"
    )
    purchases = details.join(menu, "menu_item_id", "left_semi").join(orders, "order_id")
    return build_baskets(purchases, "customer_id").join(
        cards, "customer_id", "left_semi"
    )


def affinities(basket_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the item affinity model from each distinct set of `items` and its `count`.

    Returns two DataFrames, both bounded by the menu size. The first is a single row with the sorted
    `catalog` of purchased items and their `popularity`. The second has one row per `item`, whose
    `affinities` are the fraction of its buyers who also purchased each catalog item.
    """
    pairs = materialize(count_co_occurrences(basket_counts))
    catalog = (
        pairs.filter("item_a = item_b")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_a", "together"))).alias("bought")
        )
        .selectExpr(
            "bought.item_a AS catalog",
            f"transform(bought.together, n -> log1p(n) * {_POPULARITY_WEIGHT}) AS popularity",
        )
    )
    buyer_counts = (
        union_by_name(
            [
                pairs,
                pairs.filter("item_a < item_b").toDF("item_b", "item_a", "together"),
            ]
        )
        .groupBy(F.col("item_a").alias("item"))
        .agg(
            F.expr("map_from_entries(collect_list(struct(item_b, together))) AS buyers")
        )
        .withColumn("catalog", catalog.select("catalog").scalar())
    )
    affinity_expr = "transform(catalog, other -> ifnull(try_element_at(buyers, other), 0) / buyers[item])"
    return catalog, materialize(
        buyer_counts.selectExpr("item", f"{affinity_expr} AS affinities")
    )


def recommend(member_baskets: DataFrame, count: int = 5) -> DataFrame:
    """Return each member's top unpurchased items, scored by summed affinity to their purchases.

    Each distinct basket is scored once, within its row, by summing one affinity array per item.
    Only its top `count` items are joined back to the members with that basket and exploded. The
    model is sent to tasks as scalar subqueries, so affinities are not shuffled or sorted with the
    baskets. Large menus are scored in multiple passes, one per catalog chunk.
    """
    member_baskets = materialize(member_baskets)
    basket_counts = materialize(member_baskets.groupBy("items").count())
    catalog, model = affinities(basket_counts)
    add_affinities = "(sums, item) -> zip_with(sums, affinities[item], (a, b) -> a + b)"
    scores = f"aggregate(items, popularity, {add_affinities})"
    candidates = (
        f"zip_with({scores}, catalog, (score, id) -> struct(-score AS loss, id))"
    )
    unpurchased = (
        f"filter({candidates}, option -> NOT array_contains(items, option.id))"
    )
    top_items = basket_counts.selectExpr("items", "array() AS best")
    for chunk in _iter_model_chunks(catalog, model):
        top_items = materialize(
            spread(top_items, "items")
            .withColumns(chunk)
            .selectExpr(
                "items",
                f"slice(sort_array(concat(best, {unpurchased})), 1, {count}) AS best",
            )
        )
    return (
        skew_join(member_baskets, top_items, ["items"])
        .selectExpr("customer_id", "posexplode(best)")
        .selectExpr("customer_id", "pos + 1", "col.id", "-col.loss")
        .toDF("customer_id", "position", "menu_item_id", "score")
    )


def _iter_model_chunks(
    catalog: DataFrame, model: DataFrame
) -> Iterator[dict[str, Column]]:
    """Yield the model in chunks of bounded size, as scalar subquery columns.

    Each chunk has a slice of the `catalog`, its `popularity`, and every item's `affinities` to it.
    """
    num_items = max(model.count(), 1)
    chunk_size = max(_AFFINITIES_AT_ONCE // num_items, 1)
    for start in range(1, num_items + 1, chunk_size):
        entry = F.struct("item", F.slice("affinities", start, chunk_size))
        yield {
            **{
                c: catalog.select(F.slice(c, start, chunk_size)).scalar()
                for c in catalog.columns
            },
            "affinities": model.agg(F.map_from_entries(F.collect_list(entry))).scalar(),
        }


def menu_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items each member had not purchased by the end of the training period."""
    sources = ("customer_loyalty", "order_header", "order_detail", "menu")
    return recommend(
        get_purchased_items(
            *read_tables(spark, data_dir, *sources), before=TRAINING_END
        )
    )
