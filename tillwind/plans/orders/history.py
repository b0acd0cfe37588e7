"""Order change feed analysis: net changes, version history and arrival lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.functions.dates import utc_date, to_utc_timestamp_ntz
from tillwind.operators.changes import net_changes
from tillwind.operators.frames import union_by_name
from tillwind.operators.skew import skew_join, with_previous
from tillwind.sources.datasets import read_table, read_tables
from tillwind.sources.schemas import ORDER_HEADER
from tillwind.streaming.feed import IS_HEADER, filter_new_headers

_VERSION_COLUMNS = ["truck_id", "customer_id", "order_ts", "order_total"]
# Change ids are unique, so each task sorts at most about this many changes per order.
_CHANGES_PER_CHUNK = 2**18

_LAG_BAND = """
    CASE WHEN lag IS NULL THEN 'unknown'
         WHEN lag < INTERVAL 0 SECONDS THEN 'ahead'
         WHEN lag < INTERVAL 5 MINUTES THEN 'under_5_minutes'
         WHEN lag < INTERVAL 1 HOUR THEN 'under_1_hour'
         WHEN lag < INTERVAL 1 DAY THEN 'under_1_day'
         WHEN lag < INTERVAL 7 DAYS THEN 'under_7_days'
         ELSE 'later'
    END"""


def build_header_history(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of stored and inserted headers, valid until their next change."""
    header_changes = changes.filter(f"{IS_HEADER} AND order_id IS NOT NULL")
    first_changes = header_changes.groupBy("order_id").agg(
        F.min_by("ingested_at", "change_id").alias("valid_to")
    )
    headers_with_id = headers.filter("order_id IS NOT NULL")
    initial_versions = skew_join(headers_with_id, first_changes, ["order_id"], "left")

    # Reverse the sort order so that the previous row is the next change.
    reversed_changes = header_changes.selectExpr("*", "~change_id AS countdown")
    chunk = F.expr(f"countdown div {_CHANGES_PER_CHUNK}")
    inserted_versions = (
        with_previous(
            reversed_changes, ["order_id"], ["countdown", "ingested_at"], chunk
        )
        .filter("change_action = 'INSERT'")
        .selectExpr(
            "*", "ingested_at AS valid_from", "previous.ingested_at AS valid_to"
        )
    )
    return union_by_name([initial_versions, inserted_versions]).selectExpr(
        "order_id",
        "change_id",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *_VERSION_COLUMNS,
    )


def count_by_arrival_lag(changes: DataFrame) -> DataFrame:
    """Aggregate new orders by ingestion date and by the lag from order time to ingestion."""
    return (
        filter_new_headers(changes)
        .withColumn("lag", to_utc_timestamp_ntz("ingested_at") - F.col("order_ts"))
        .groupBy(
            utc_date("ingested_at").alias("ingest_date"),
            F.expr(_LAG_BAND).alias("lag_band"),
        )
        .agg(
            F.count("*").alias("orders"),
            total("order_total").alias("sales"),
            F.count_distinct(F.to_date("order_ts")).alias("order_days"),
        )
    )


def net_header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net effect of all pending changes on the order header table."""
    changes = read_table(spark, data_dir, "order_changes").filter(IS_HEADER)
    return net_changes(changes, ORDER_HEADER.columns, "order_id")


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each order header, with validity periods."""
    return build_header_history(
        *read_tables(spark, data_dir, "order_header", "order_changes")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival lag of new orders and the number of order dates they affect."""
    return count_by_arrival_lag(read_table(spark, data_dir, "order_changes"))
