"""Upsert staged loyalty records into the member table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.operators.changes import diff_snapshots
from tillwind.operators.frames import materialize
from tillwind.operators.merge import id_ranges, upsert_into
from tillwind.operators.skew import last_per_key
from tillwind.plans.ingest.loader import Loader
from tillwind.plans.ingest.raw_zone import unpack_stage
from tillwind.sources.csv_records import CsvFormat, parse_records
from tillwind.sources.datasets import read_table
from tillwind.sources.schemas import CUSTOMER_LOYALTY
from tillwind.sources.stage import FILE_PART_KEYS, is_dataset_file
from tillwind.sources.warehouse import Warehouse


def upsert_members(
    warehouse: Warehouse, records: DataFrame, file_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Upsert the latest valid record for each member and quarantine invalid records.

    The record replaces all of the member's existing rows. `records` must match the output of
    `Stage.ordered_records`. Returns the `outcome` ('updated' or 'inserted') per `customer_id`.
    """
    loader = Loader(warehouse, CUSTOMER_LOYALTY)
    loader.quarantine.recover()
    loader.table.recover()
    parsed = materialize(parse_records(records, CUSTOMER_LOYALTY, file_format))
    rejects = parsed.filter("reason IS NOT NULL")
    loader.quarantine.append(
        rejects.join(loader.quarantine.read(), FILE_PART_KEYS, "left_anti")
    )

    valid_records = parsed.filter("reason IS NULL AND customer_id IS NOT NULL").drop(
        "record_text"
    )
    blocks, in_range = id_ranges(valid_records, "customer_id")
    existing_ids = (
        loader.table.read(blocks).filter(in_range).select("customer_id").distinct()
    )
    latest = materialize(
        last_per_key(
            valid_records, "customer_id", ["staged_at", "file_path", "record_no"]
        )
        .join(
            existing_ids.withColumn("outcome", F.lit("updated")), "customer_id", "left"
        )
        .fillna({"outcome": "inserted"})
    )
    upsert_into(loader.table, latest, "customer_id")
    return latest.select("customer_id", "outcome")


def member_upsert_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records and return the full member table with each row's outcome."""
    warehouse = Warehouse.scratch(spark).copy_in(data_dir, "customer_loyalty")
    records = unpack_stage(spark, data_dir, CUSTOMER_LOYALTY).records(CUSTOMER_LOYALTY)
    # Files have one timestamp, so restore the per-record ones. Duplicate records use the latest.
    arrivals = (
        read_table(spark, data_dir, "stage_records")
        .filter(is_dataset_file(CUSTOMER_LOYALTY))
        .groupBy("file_path", "record_text")
        .agg(F.max(F.struct("staged_at", "record_no")).alias("turn"))
    )
    timestamped = records.join(
        arrivals, ["file_path", "record_text"], "left"
    ).withColumns(
        {
            "staged_at": F.coalesce("turn.staged_at", "staged_at"),
            "record_no": arrivals.turn.record_no,
        }
    )
    outcomes = upsert_members(warehouse, timestamped)
    members = warehouse.read("raw_customer.customer_loyalty")
    return members.join(outcomes, "customer_id", "left").fillna(
        {"outcome": "unchanged"}
    )


def member_changes_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes from upserting the staged members, as row inserts and deletes."""
    before = read_table(spark, data_dir, "customer_loyalty")
    return diff_snapshots(
        before, member_upsert_from_stage(spark, data_dir), "customer_id"
    )
