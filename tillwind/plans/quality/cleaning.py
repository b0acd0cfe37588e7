"""Deduplicate order lines and parse the string fields of order headers into typed columns."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.dates import seconds_between, truncate_to_second
from tillwind.operators.frames import union_by_name
from tillwind.operators.skew import skew_join, repeated_keys
from tillwind.sources.datasets import read_table
from tillwind.sources.paths import create_scratch_folder
from tillwind.sources.schemas import DAY_PATTERN, ORDER_DETAIL, SECOND_PATTERN
from tillwind.sources.tables import Table

DISTINCT_LINES = replace(
    ORDER_DETAIL,
    name="distinct_order_lines",
    ddl=f"{ORDER_DETAIL.ddl}, copies bigint, id_conflict boolean",
    partition_by="'all'",
)

_AMOUNT_PATTERN = "-?[0-9]{1,34}(?:[.][0-9]{1,4})?"

# Maps each output column to its source string column, required format (regex) and data type.
_TEXT_FIELDS = {
    "served_at": ("served_ts", f"{DAY_PATTERN} {SECOND_PATTERN}", "timestamp_ntz"),
    "tax_amount": ("order_tax_amount", _AMOUNT_PATTERN, "decimal(38,4)"),
    "discount_amount": ("order_discount_amount", _AMOUNT_PATTERN, "decimal(38,4)"),
}


def deduplicate_lines(details: DataFrame) -> DataFrame:
    """Return distinct lines with a `copies` count; `id_conflict` flags ids with differing rows.

    Nearly all lines have a unique id and bypass the full-row comparison.
    """
    keys = ["order_detail_id"]
    duplicate_ids = repeated_keys(details, keys)
    unique_lines = details.dropna(subset=keys).join(duplicate_ids, keys, "left_anti")
    null_id_lines = details.filter("order_detail_id IS NULL")
    candidates = skew_join(details, duplicate_ids, keys, "left_semi").unionByName(
        null_id_lines
    )
    deduplicated = candidates.groupBy(details.columns).agg(F.count("*").alias("copies"))
    conflict_flags = deduplicated.groupBy(keys).agg(
        F.expr("count(*) > 1 AS id_conflict")
    )
    flagged = skew_join(deduplicated, conflict_flags, keys, "left")
    return union_by_name([flagged, unique_lines]).fillna(
        {"copies": 1, "id_conflict": False}
    )


def parse_text_fields(headers: DataFrame) -> DataFrame:
    """Return typed serving time, wait, tax and discount. Invalid values are nulled and counted."""
    cast_exprs = [
        rf"IF(trim({source}) RLIKE r'\A{pattern}\z', try_cast({source} AS {dtype}), NULL) AS {name}"
        for name, (source, pattern, dtype) in _TEXT_FIELDS.items()
    ]
    invalid_count_expr = " + ".join(
        f"IF(trim({source}) <> '' AND {name} IS NULL, 1, 0)"
        for name, (source, _, _) in _TEXT_FIELDS.items()
    )
    return headers.selectExpr("*", *cast_exprs).select(
        "order_id",
        "order_ts",
        "served_at",
        seconds_between(truncate_to_second("order_ts"), F.col("served_at")).alias(
            "wait_seconds"
        ),
        "tax_amount",
        "discount_amount",
        F.expr(invalid_count_expr).alias("unreadable_fields"),
    )


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of deduplicated order lines, with conflicting ids flagged."""
    table = Table(create_scratch_folder(spark), DISTINCT_LINES)
    table.overwrite(deduplicate_lines(read_table(spark, data_dir, "order_detail")))
    return table.read()


def order_text_fields_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp and amount strings in order headers without failing on invalid values."""
    return parse_text_fields(read_table(spark, data_dir, "order_header"))
