"""Read source tables from a data folder with one `<table>.parquet` file or folder per table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwind.sources import schemas

# Maximum input bytes per trigger. A larger backlog is split across several micro-batches.
BATCH_BYTES_SETTING = "spark.tillwind.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 << 30

SOURCE_TABLES = {
    "order_header": schemas.ORDER_HEADER,
    "order_detail": schemas.ORDER_DETAIL,
    "customer_loyalty": schemas.CUSTOMER_LOYALTY,
    "truck": schemas.TRUCK,
    "franchise": schemas.FRANCHISE,
    "truck_location": schemas.LOCATION,
    # Data folders store the menu's JSON as a string.
    "menu": replace(schemas.MENU, ddl=schemas.MENU.ddl.replace(" variant", " string")),
    "country": schemas.COUNTRY,
    "history_day": schemas.HISTORY_DAY,
    "postal_codes": schemas.POSTAL_CODES,
    "order_changes": schemas.ORDER_CHANGES,
    "stage_records": schemas.STAGE_RECORDS,
    "weather_arrivals": schemas.WEATHER_ARRIVALS,
    "exchange_rates": schemas.EXCHANGE_RATES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SOURCE_TABLES[name].ddl).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes files of any age in size-limited micro-batches."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    # By default Spark ignores files more than a week older than the newest one.
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a stream of its existing files and any added later."""
    # Spark can stream from a single file only if its path is a glob pattern.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return file_stream_reader(spark).schema(SOURCE_TABLES[name].ddl).parquet(path_glob)
