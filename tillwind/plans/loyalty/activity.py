"""Member order activity: RFM scores, cohort retention and lapsed members.

A member is a distinct `customer_id` in the loyalty table. Orders are always aggregated per card
before joining that table, to avoid skew from the counter card's large share of all orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.functions.dates import month_label, month_start
from tillwind.operators.frames import materialize
from tillwind.operators.ranks import with_quantile_scores
from tillwind.sources.datasets import read_tables

SCORE_LEVELS = 5
LAPSE_DAYS = 60

MEMBER_SOURCES = ("customer_loyalty", "order_header")


def get_member_ids(cards: DataFrame) -> DataFrame:
    return cards.select("customer_id").filter("customer_id IS NOT NULL").distinct()


def aggregate_customer_orders(headers: DataFrame) -> DataFrame:
    """Return `last_order_date`, `orders` and `spend` per customer, excluding null `order_ts`."""
    return (
        headers.filter("order_ts IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.to_date(F.max("order_ts")).alias("last_order_date"),
            F.count("*").alias("orders"),
            total("order_total").alias("spend"),
        )
    )


def days_since_last_order(headers: DataFrame) -> Column:
    """Return the days from `last_order_date` to the latest order overall, including guests'."""
    return F.datediff(
        headers.agg(F.to_date(F.max("order_ts"))).scalar(), "last_order_date"
    )


def compute_rfm_scores(cards: DataFrame, headers: DataFrame) -> DataFrame:
    """Score members with orders by recency, frequency and spend quintile. Ties share a score."""
    members = materialize(
        aggregate_customer_orders(headers).join(get_member_ids(cards), "customer_id")
    )
    measures = {
        "recency_score": "unix_date(last_order_date)",
        "frequency_score": "orders",
        "spend_score": "spend",
    }
    return with_quantile_scores(members, measures, SCORE_LEVELS)


def compute_cohort_retention(cards: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute monthly retention and sales per cohort, starting from its month of first sign-up."""
    cohorts = (
        cards.filter("customer_id IS NOT NULL AND sign_up_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(month_start(F.min("sign_up_date")).alias("cohort"))
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_members"))
    return (
        headers.groupBy("customer_id", month_start("order_ts").alias("month"))
        .agg(F.sum("order_total").alias("sales"))
        .join(cohorts, "customer_id")
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_members"), total("sales").alias("sales"))
        .join(cohort_sizes, "cohort")
        .select(
            month_label("cohort").alias("cohort"),
            F.months_between("month", "cohort").cast("int").alias("months_since"),
            "cohort_members",
            "active_members",
            F.expr("active_members / cohort_members AS retention"),
            "sales",
        )
    )


def find_inactive_members(
    cards: DataFrame, headers: DataFrame, days: int = LAPSE_DAYS
) -> DataFrame:
    """Return members who never ordered or have no order within `days` of the latest order."""
    return (
        get_member_ids(cards)
        .join(aggregate_customer_orders(headers), "customer_id", "left")
        .select(
            "customer_id",
            F.expr("IF(last_order_date IS NULL, 'never_ordered', 'lapsed') AS status"),
            "last_order_date",
            days_since_last_order(headers).alias("days_since"),
        )
        .filter(f"last_order_date IS NULL OR days_since > {days}")
    )


def loyalty_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each member with orders from 1 to 5 on recency, frequency and spend."""
    return compute_rfm_scores(*read_tables(spark, data_dir, *MEMBER_SOURCES))


def loyalty_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly retention rate of each sign-up cohort."""
    return compute_cohort_retention(*read_tables(spark, data_dir, *MEMBER_SOURCES))


def lapsed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members who never ordered or have stopped ordering."""
    return find_inactive_members(*read_tables(spark, data_dir, *MEMBER_SOURCES))
