"""Member segmentation and churn prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.frames import materialize
from tillwind.operators.learning import glm_predictions, standardized_clusters
from tillwind.plans.loyalty.activity import (
    MEMBER_SOURCES,
    aggregate_customer_orders,
    days_since_last_order,
    get_member_ids,
)
from tillwind.plans.parameters import TRAINING_END
from tillwind.sources.datasets import read_tables

SEGMENTS = 5
CHURN_HORIZON = timedelta(days=28)

_SEGMENT_FEATURES = ["ln(orders)", "log1p(greatest(spend, 0))", "recency_days"]
_CHURN_FEATURES = [
    "ln(past_orders)",
    "log1p(recent_orders)",
    "sqrt(days_idle)",
    "sqrt(days_known)",
]


def segment_members(
    cards: DataFrame, headers: DataFrame, num_segments: int = SEGMENTS
) -> DataFrame:
    """Cluster members with orders by frequency, spend and recency."""
    members = materialize(
        aggregate_customer_orders(headers)
        .join(get_member_ids(cards), "customer_id")
        .withColumn("recency_days", days_since_last_order(headers))
        .drop("last_order_date")
    )
    clustered = standardized_clusters(members, _SEGMENT_FEATURES, num_segments)
    return clustered.withColumnRenamed("cluster", "segment")


def predict_churn(
    cards: DataFrame,
    headers: DataFrame,
    as_of_date: date = TRAINING_END,
    horizon: timedelta = CHURN_HORIZON,
) -> DataFrame:
    """Predict each member's probability of placing no orders within `horizon` of `as_of_date`.

    Only members with an order before `as_of_date` are scored. The model is trained on a snapshot
    from one horizon earlier, whose labels are known by `as_of_date`. `churned` is the observed
    outcome, included for evaluation.
    """
    members = materialize(
        headers.selectExpr("customer_id", "to_date(order_ts) AS day")
        .groupBy("customer_id")
        .agg(
            F.expr(_churn_aggs_sql(as_of_date - horizon, horizon)).alias("earlier"),
            F.expr(_churn_aggs_sql(as_of_date, horizon)).alias("present"),
        )
        .join(get_member_ids(cards), "customer_id")
    )
    training = members.selectExpr("earlier.*", "int(earlier.churned) AS label")
    scoring = members.select("customer_id", "present.*")
    has_ordered = "past_orders > 0"
    predictions = glm_predictions(
        training.filter(has_ordered),
        scoring.filter(has_ordered),
        _CHURN_FEATURES,
        family="binomial",
    )
    return predictions.selectExpr(
        "customer_id", "past_orders", "churned", "prediction AS churn_probability"
    )


def _churn_aggs_sql(as_of_date: date, horizon: timedelta) -> str:
    """Build the SQL struct of a customer's order features and churn label for `as_of_date`."""
    start, cutoff, end = (
        f"DATE '{d}'" for d in (as_of_date - horizon, as_of_date, as_of_date + horizon)
    )
    return f"""struct(
        count_if(day < {cutoff}) AS past_orders,
        count_if(day >= {start} AND day < {cutoff}) AS recent_orders,
        datediff({cutoff}, max(IF(day < {cutoff}, day, NULL))) AS days_idle,
        datediff({cutoff}, min(day)) AS days_known,
        count_if(day >= {cutoff} AND day < {end}) = 0 AS churned)"""


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign members with orders to five segments by frequency, spend and recency."""
    return segment_members(*read_tables(spark, data_dir, *MEMBER_SOURCES))


def member_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each member's probability of not ordering in the month after the training period."""
    return predict_churn(*read_tables(spark, data_dir, *MEMBER_SOURCES))
