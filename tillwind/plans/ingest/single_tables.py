"""Load individual staged datasets and inspect the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.functions.variants import get_array, get_boolean, get_integer
from tillwind.plans.ingest.loader import Loader, reload
from tillwind.plans.ingest.raw_zone import load_raw_zone, unpack_stage
from tillwind.sources.csv_records import parse_records
from tillwind.sources.schemas import (
    CUSTOMER_LOYALTY,
    MENU,
    MENU_JSON,
    ORDER_DETAIL,
    ORDER_HEADER,
)
from tillwind.sources.tables import TableSpec
from tillwind.sources.warehouse import Warehouse


def load_dataset(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Load a dataset's valid records into a new table and return its rows with `file_path`."""
    loader = reload(unpack_stage(spark, data_dir, spec), Warehouse.scratch(spark), spec)
    return loader.table.read().drop("part_no")


def load_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged order headers into typed columns."""
    return load_dataset(spark, data_dir, ORDER_HEADER)


def load_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged order lines into typed columns."""
    return load_dataset(spark, data_dir, ORDER_DETAIL)


def load_loyalty_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged loyalty members into typed columns, preserving strings verbatim."""
    return load_dataset(spark, data_dir, CUSTOMER_LOYALTY)


def load_menu_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged menu and extract three fields from its variant column."""
    fields = {
        "kcal": get_integer(MENU_JSON, "$.kcal"),
        "vegan": get_boolean(MENU_JSON, "$.flags.vegan"),
        "recipe_entries": F.array_size(get_array(MENU_JSON, "$.recipe")),
    }
    return (
        load_dataset(spark, data_dir, MENU)
        .withColumns(fields)
        .drop(MENU_JSON, "file_path")
    )


def preview_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the valid and invalid records in each staged order-line file without loading it."""
    records = unpack_stage(spark, data_dir, ORDER_DETAIL).records(ORDER_DETAIL)
    return (
        parse_records(records, ORDER_DETAIL)
        .groupBy("file_path", F.col("reason").isNull().alias("is_good"))
        .agg(
            F.count("*").alias("records"),
            F.expr("sum(IF(reason IS NULL, price, NULL)) AS sales"),
        )
    )


def order_line_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged order lines and return total, loaded and rejected counts per file."""
    loader = Loader(Warehouse.scratch(spark), ORDER_DETAIL)
    loader.load(unpack_stage(spark, data_dir, ORDER_DETAIL).records(ORDER_DETAIL))
    return loader.history.read().select(
        "file_path", "records", "rows_loaded", "rows_rejected"
    )


def append_staged_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged order lines to a copy of the existing table and return all rows."""
    loader = Loader(
        Warehouse.scratch(spark).copy_in(data_dir, "order_detail"), ORDER_DETAIL
    )
    loader.load(unpack_stage(spark, data_dir, ORDER_DETAIL).records(ORDER_DETAIL))
    return loader.table.read().drop("part_no")


def replace_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the member table from the stage and return it as exposed to SQL."""
    warehouse = Warehouse.scratch(spark).copy_in(data_dir, "customer_loyalty")
    reload(unpack_stage(spark, data_dir, CUSTOMER_LOYALTY), warehouse, CUSTOMER_LOYALTY)
    return warehouse.read("raw_customer.customer_loyalty")


def staged_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total kilocalories sold per item, from the staged order lines and menu."""
    warehouse = Warehouse.scratch(spark)
    specs = (MENU, ORDER_DETAIL)
    load_raw_zone(unpack_stage(spark, data_dir, *specs), warehouse, specs)
    menu_kcal = warehouse.read("raw_pos.menu").withColumn(
        "kcal", get_integer(MENU_JSON, "$.kcal")
    )
    return (
        warehouse.read("raw_pos.order_detail")
        .join(menu_kcal, "menu_item_id")
        .groupBy("menu_item_id")
        .agg(F.expr("sum(quantity * kcal) AS kcal"))
    )
