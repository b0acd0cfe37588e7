"""Command-line interface. See `python -m tillwind COMMAND --help`."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwind.functions.dates import Month
from tillwind.plans.ingest import raw_zone
from tillwind.plans.ingest.members import upsert_members
from tillwind.plans.orders.upkeep import copy_orders, purge_from
from tillwind.plans.parameters import FOCUS, Focus
from tillwind.plans.summary import dashboard, stored
from tillwind.plans.summary.weather_sales import build_all_cities
from tillwind.plans.weather.views import VENDOR_SOURCES
from tillwind.queries import all_queries
from tillwind.session import build_session
from tillwind.sources.csv_records import CsvFormat
from tillwind.sources.datasets import stream_table
from tillwind.sources.paths import SharedPath
from tillwind.sources.schemas import CUSTOMER_LOYALTY, RAW_TABLES
from tillwind.sources.stage import Stage
from tillwind.sources.warehouse import NotSetUpError, Warehouse
from tillwind.streaming.consumers import REFRESH_INTERVAL
from tillwind.streaming.feed import OrderStreams
from tillwind.streaming.late_weather import LateWeatherRefresh
from tillwind.streaming.staged_orders import refresh_from_stage
from tillwind.streaming.weather_sales import SummaryRefresh

Args = argparse.Namespace

_LOADERS = {
    "replace": raw_zone.load_raw_zone,
    "strict": raw_zone.load_days_strictly,
    "new": raw_zone.load_new_files,
}

_LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}

_OPTIONS = {
    "name": {"help": "a query, as shown by `list`"},
    "--data": {"required": True, "help": "folder of <table>.parquet source tables"},
    "--stage": {"required": True, "help": "folder of staged CSV files"},
    "--header-lines": {"type": int, "default": CsvFormat.header_lines},
    "--delimiter": {"default": CsvFormat.delimiter},
    "--null-marker": {"default": CsvFormat.null_marker},
    "--line-end": {"choices": list(_LINE_ENDINGS), "default": "lf"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--weather": {"required": True, "help": "folder of the weather vendor's tables"},
    "--changes": {"required": True, "help": "Parquet files shaped like order_changes"},
    "--prefix": {"default": "", "help": "put before the zones' names in the catalog"},
    "--mode": {
        "choices": list(_LOADERS),
        "default": "replace",
        "help": "reload everything, add only days without a bad record, or add all new files",
    },
    "--country": {"default": FOCUS.country},
    "--city": {"default": FOCUS.city},
    "--month": {"type": Month.parse, "default": FOCUS.month, "help": "as in 2022-02"},
    "--only-month": {"type": Month.parse, "help": "leave the other months as they are"},
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "time to stamp rows with, instead of now",
    },
    "--every": {"default": REFRESH_INTERVAL},
    "--count": {"type": int, "required": True},
    "--offset": {"type": int, "required": True, "help": "must lie above all real ids"},
    "--threshold": {
        "type": int,
        "required": True,
        "help": "must lie above all real ids",
    },
    "--master": {"help": "Spark master, if not started through spark-submit"},
    "--spark-log-level": {"default": "ERROR"},
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
    "--rows": {"type": int, "default": 40, "help": "how many rows to show"},
}


def _get_session(args: Args) -> SparkSession:
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.spark_log_level)
    return spark


def _path(args: Args, path: str) -> SharedPath:
    return SharedPath.of(_get_session(args), path)


def _stage(args: Args) -> Stage:
    csv_options = (
        args.header_lines,
        args.delimiter,
        args.null_marker,
        _LINE_ENDINGS[args.line_end],
    )
    return Stage(_path(args, args.stage), CsvFormat(*csv_options))


def _focus(args: Args) -> Focus:
    return Focus(args.country, args.city, args.month)


def _warehouse(args: Args) -> Warehouse:
    """Open the warehouse and register its stored tables in the session catalog."""
    warehouse = Warehouse(_path(args, args.warehouse), args.prefix)
    for table in (
        *map(warehouse.raw_table, RAW_TABLES),
        warehouse.table(stored.SUMMARY),
    ):
        table.register()
    return warehouse


def _prepare_warehouse(args: Args) -> Warehouse:
    warehouse = _warehouse(args).link(args.weather, *VENDOR_SOURCES)
    dashboard.publish_models(warehouse)
    return warehouse


def _list_queries(args: Args) -> None:
    """List the queries available to `run`."""
    for name, query in all_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: Args) -> DataFrame:
    """Run one query over a data folder."""
    query = all_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"no query is named {args.name}; see `python -m tillwind list`"
        )
    return query(_get_session(args), args.data)


def _ingest(args: Args) -> DataFrame:
    """Load staged files into the raw zones."""
    return _LOADERS[args.mode](_stage(args), _warehouse(args))


def _upsert_members(args: Args) -> DataFrame:
    """Upsert staged loyalty records into the member table."""
    stage = _stage(args)
    records = stage.ordered_records(CUSTOMER_LOYALTY)
    return (
        upsert_members(_warehouse(args), records, stage.file_format)
        .groupBy("outcome")
        .count()
    )


def _run_pipeline(args: Args) -> DataFrame:
    """Run the batch pipeline from staged files to raw tables, views, summary and chart series."""
    warehouse = _warehouse(args).link(args.weather, *VENDOR_SOURCES)
    stage = _stage(args)
    OrderStreams(warehouse).open()
    return dashboard.run_batch_flow(stage, warehouse, _focus(args), args.clock)


def _backfill(args: Args) -> DataFrame:
    """Rebuild the summary for one city and month, and recreate the order streams."""
    warehouse = _prepare_warehouse(args)
    OrderStreams(warehouse).open()
    stored.backfill(warehouse, _focus(args), args.clock)
    return stored.get_earliest_days(stored.read_summary(warehouse))


def _rebuild_all_cities(args: Args) -> DataFrame:
    """Rebuild the weather-and-sales table for all cities."""
    return build_all_cities(_prepare_warehouse(args), args.only_month).read()


def _publish_changes(args: Args) -> DataFrame:
    """Publish external CDC records to the streams without modifying the raw tables."""
    job = SummaryRefresh(_warehouse(args))
    job.feed.publish(job.feed.spark.read.parquet(args.changes))
    return job.backlog()


def _copy_orders(args: Args) -> None:
    """Append copies of existing orders with an offset added to their keys."""
    print(copy_orders(_warehouse(args), args.count, args.offset, args.clock).status)


def _count_pending_changes(args: Args) -> DataFrame:
    """Count the pending changes in both streams."""
    return SummaryRefresh(_warehouse(args)).backlog()


def _refresh(args: Args) -> DataFrame:
    """Merge the pending orders into the summary now."""
    warehouse = _prepare_warehouse(args)
    SummaryRefresh(warehouse, _focus(args), args.clock).refresh_now()
    return stored.get_latest_updates(stored.read_summary(warehouse))


def _refresh_from_stage(args: Args) -> DataFrame:
    """Load newly staged order files and merge their sales into the summary."""
    warehouse = _prepare_warehouse(args)
    refresh_from_stage(_stage(args), warehouse, _focus(args), args.clock)
    return stored.get_latest_updates(stored.read_summary(warehouse))


def _refresh_with_arrivals(args: Args) -> DataFrame:
    """Use instead of `refresh` to buffer sales until `weather_arrivals` has rows for their date."""
    warehouse = _prepare_warehouse(args)
    arrivals = stream_table(warehouse.spark, args.weather, "weather_arrivals")
    job = LateWeatherRefresh(warehouse, arrivals, _focus(args), args.clock)
    job.refresh_now()
    return stored.get_latest_updates(job.result())


def _schedule(args: Args) -> None:
    """Refresh the summary on a schedule. Press Ctrl-C to stop; rerun the command to resume."""
    with SummaryRefresh(_prepare_warehouse(args), _focus(args)).scheduled(
        args.every
    ) as query:
        with suppress(KeyboardInterrupt):
            # Poll from Python: blocking in the JVM would prevent a graceful shutdown on Ctrl-C.
            while query.isActive:
                time.sleep(1)
            query.awaitTermination()


def _list_refresh_history(args: Args) -> DataFrame:
    """List the five latest refresh runs of the past hour."""
    return SummaryRefresh(_warehouse(args)).history()


def _get_chart_series(args: Args) -> DataFrame:
    """Unpivot the stored summary into chart series."""
    return dashboard.unpivot_chart_series(
        stored.read_summary(_warehouse(args)), "date", "city_name"
    )


def _purge(args: Args) -> DataFrame:
    """Drop the streams and the summary, and delete orders with IDs at or above the threshold."""
    return purge_from(_warehouse(args), args.threshold)


_WAREHOUSE_OPTIONS = ("--warehouse", "--prefix")
_STAGE_OPTIONS = (
    "--stage",
    "--header-lines",
    "--delimiter",
    "--null-marker",
    "--line-end",
)
_MODEL_OPTIONS = (*_WAREHOUSE_OPTIONS, "--weather", "--country", "--city", "--month")

_COMMANDS: dict[str, tuple[Callable[[Args], DataFrame | None], Sequence[str]]] = {
    "list": (_list_queries, ()),
    "run": (_run_query, ("name", "--data")),
    "ingest": (_ingest, (*_WAREHOUSE_OPTIONS, *_STAGE_OPTIONS, "--mode")),
    "upsert-members": (_upsert_members, (*_WAREHOUSE_OPTIONS, *_STAGE_OPTIONS)),
    "flow": (_run_pipeline, (*_MODEL_OPTIONS, *_STAGE_OPTIONS, "--clock")),
    "backfill": (_backfill, (*_MODEL_OPTIONS, "--clock")),
    "all-cities": (
        _rebuild_all_cities,
        (*_WAREHOUSE_OPTIONS, "--weather", "--only-month"),
    ),
    "publish-changes": (_publish_changes, (*_WAREHOUSE_OPTIONS, "--changes")),
    "copy-orders": (
        _copy_orders,
        (*_WAREHOUSE_OPTIONS, "--count", "--offset", "--clock"),
    ),
    "backlog": (_count_pending_changes, _WAREHOUSE_OPTIONS),
    "refresh": (_refresh, (*_MODEL_OPTIONS, "--clock")),
    "refresh-from-stage": (
        _refresh_from_stage,
        (*_MODEL_OPTIONS, *_STAGE_OPTIONS, "--clock"),
    ),
    "refresh-with-arrivals": (_refresh_with_arrivals, (*_MODEL_OPTIONS, "--clock")),
    "schedule": (_schedule, (*_MODEL_OPTIONS, "--every")),
    "history": (_list_refresh_history, _WAREHOUSE_OPTIONS),
    "series": (_get_chart_series, _WAREHOUSE_OPTIONS),
    "purge": (_purge, (*_WAREHOUSE_OPTIONS, "--threshold")),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillwind")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in (*options, "--master", "--spark-log-level", "--output", "--rows"):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillwind").setLevel(logging.INFO)
    try:
        result = args.handler(args)
    except NotSetUpError as error:
        raise SystemExit(f"{error}; run `flow` or `backfill` first") from error
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
