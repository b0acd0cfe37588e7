"""Identity resolution: find loyalty cards that belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.components import connected_components
from tillwind.operators.skew import skew_join
from tillwind.plans.loyalty.activity import get_member_ids
from tillwind.sources.datasets import read_table


def normalize_contacts(cards: DataFrame) -> DataFrame:
    """Unpivot each card's contacts into trimmed, ASCII-lowercased emails and digit-only phones."""
    return (
        cards.filter("customer_id IS NOT NULL")
        .unpivot(
            "customer_id",
            [
                F.translate(F.trim("e_mail"), ascii_uppercase, ascii_lowercase).alias(
                    "e_mail"
                ),
                F.regexp_replace("phone_number", "[^0-9]+", "").alias("phone"),
            ],
            "kind",
            "contact",
        )
        .filter("contact <> ''")
    )


def cluster_cards(cards: DataFrame) -> DataFrame:
    """Cluster cards transitively by shared contacts, using the minimum id as the cluster id.

    Each card is linked only to the minimum id with the same contact. This gives the same connected
    components without an all-pairs join, even if millions of cards share a placeholder number.
    """
    contacts = normalize_contacts(cards).withColumnRenamed("customer_id", "a")
    id_bounds = contacts.groupBy("kind", "contact").agg(
        F.min("a").alias("b"), F.max("a").alias("top")
    )
    edges = skew_join(contacts, id_bounds.filter("b < top"), ["kind", "contact"])
    components = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = (
        get_member_ids(cards)
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    )
    return skew_join(clustered, cluster_sizes, ["cluster_id"], "left").selectExpr(
        "customer_id", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )


def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster loyalty cards transitively by shared email addresses or phone numbers."""
    return cluster_cards(read_table(spark, data_dir, "customer_loyalty"))
