"""Load staged files into the raw zones with full, strict daily or incremental loads."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.aggregates import total
from tillwind.functions.dates import utc_date
from tillwind.operators.frames import union_by_name
from tillwind.plans.ingest.loader import (
    LOAD_HISTORY,
    BadRecordsError,
    Loader,
    IncrementalFileLoader,
    reload,
)
from tillwind.plans.parameters import LOADER_STOPPED_AT
from tillwind.session import run_concurrently
from tillwind.sources.csv_records import find_bad_records
from tillwind.sources.datasets import read_table
from tillwind.sources.deliveries import StageDelivery
from tillwind.sources.schemas import ORDER_DETAIL, ORDER_HEADER, RAW_TABLES
from tillwind.sources.stage import FILE_PART_KEYS, Stage, is_dataset_file
from tillwind.sources.tables import TableSpec, by_utc_day
from tillwind.sources.warehouse import Warehouse
from tillwind.streaming.feed import OrderStreams

log = logging.getLogger(__name__)


def unpack_stage(spark: SparkSession, data_dir: str, *specs: TableSpec) -> Stage:
    """Create a stage with the given datasets' files from `stage_records` in `data_dir`."""
    return StageDelivery(read_table(spark, data_dir, "stage_records"), specs).land()


def load_raw_zone(
    stage: Stage, warehouse: Warehouse, specs: Sequence[TableSpec] = RAW_TABLES
) -> DataFrame:
    """Overwrite the raw tables with valid staged records and return load counts per table."""
    spark = warehouse.spark
    loaders = run_concurrently(
        spark, lambda spec: reload(stage, warehouse, spec), specs
    )
    names = spark.range(1).select(
        F.explode(F.lit([s.name for s in specs])).alias("table_name")
    )
    history = LOAD_HISTORY.scan(spark, [loader.history.location for loader in loaders])
    return (
        union_by_name([names, history])
        .groupBy("table_name")
        .agg(F.count_distinct("file_path").alias("files"), *_row_count_aggs())
    )


def _row_count_aggs() -> list[Column]:
    return [total(name).alias(name) for name in ("rows_loaded", "rows_rejected")]


def load_days_strictly(
    stage: Stage, warehouse: Warehouse, specs: Sequence[TableSpec] = RAW_TABLES
) -> DataFrame:
    """Append pending files in one all-or-nothing load per dataset and arrival date.

    A load with an invalid record writes no rows, does not block the other loads and is retried on
    the next call. Returns one row per load attempted by this call.
    """

    def load_daily_batches(spec: TableSpec) -> DataFrame:
        loader = Loader(warehouse, spec, stage.file_format)
        if not loader.table.exists():
            loader.reset()
        loader.table.recover()
        loader.history.recover()
        previous_history = loader.history.read()
        # After a crash, the table may contain a load that is missing from the load history.
        loaded = (
            loader.loaded_files()
            .union(loader.table.read().select(FILE_PART_KEYS))
            .distinct()
        )
        records = stage.records(spec).join(loaded, FILE_PART_KEYS, "left_anti")
        try:
            loader.load_strictly(records, load_key=by_utc_day("staged_at"))
        except BadRecordsError as error:
            log.info("%s: %s", spec.name, error)
        return loader.history.read().exceptAll(previous_history)

    return (
        union_by_name(run_concurrently(warehouse.spark, load_daily_batches, specs))
        .groupBy("table_name", utc_date("staged_at").alias("staged_date"))
        .agg(
            F.count_distinct("file_path").alias("files"),
            F.sum("records").alias("records"),
            F.min("status").alias("status"),
            F.sum("rows_loaded").alias("rows_loaded"),
        )
    )


def load_new_files(
    stage: Stage,
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = RAW_TABLES,
    run_no: int = 1,
) -> DataFrame:
    """Load new files incrementally and return row counts for every file loaded so far.

    New orders and lines are also published to the warehouse's order streams, if they are open.
    """

    def load_incrementally(spec: TableSpec) -> DataFrame:
        job = IncrementalFileLoader(stage, warehouse, spec, run_no)
        job.refresh_now()
        return job.loader.history.read()

    if OrderStreams(warehouse).current():
        # Load sequentially because both order tables write to the same change feed.
        history = union_by_name(map(load_incrementally, specs))
    else:
        history = union_by_name(
            run_concurrently(warehouse.spark, load_incrementally, specs)
        )
    return history.groupBy("file_path", "table_name", "run_no").agg(*_row_count_aggs())


def find_rejects(records: DataFrame) -> DataFrame:
    """Return the invalid records in a `stage_records` table with their rejection reasons."""
    rejects = union_by_name(
        find_bad_records(records.filter(is_dataset_file(spec)), spec)
        for spec in RAW_TABLES
    )
    table_name = F.expr("split_part(file_path, '/', 2) AS table_name")
    return rejects.select(
        "file_path", "record_no", table_name, "reason", "column_name", "record_text"
    )


def ingest_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight staged datasets into new tables and return load counts per table."""
    return load_raw_zone(
        unpack_stage(spark, data_dir, *RAW_TABLES), Warehouse.scratch(spark)
    )


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each dataset in daily batches, rejecting any batch with an invalid record."""
    return load_days_strictly(
        unpack_stage(spark, data_dir, *RAW_TABLES), Warehouse.scratch(spark)
    )


def ingest_new_files_once(
    spark: SparkSession, data_dir: str, stopped_at: datetime = LOADER_STOPPED_AT
) -> DataFrame:
    """Load the order files in three runs: before `stopped_at`, the remainder, and a no-op rerun."""
    specs = (ORDER_HEADER, ORDER_DETAIL)
    delivery = StageDelivery(read_table(spark, data_dir, "stage_records"), specs)
    warehouse = Warehouse.scratch(spark)
    load_new_files(delivery.land(before=stopped_at), warehouse, specs, run_no=1)
    load_new_files(delivery.land(), warehouse, specs, run_no=2)
    return load_new_files(delivery.stage, warehouse, specs, run_no=3)


def stage_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stage without loading it."""
    return find_rejects(read_table(spark, data_dir, "stage_records"))
