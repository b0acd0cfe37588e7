"""Test the summary table lifecycle: backfill, new orders, incremental refresh and purge."""

import time
from datetime import datetime, timedelta
from functools import partial

import pytest

from tests.compare import connect_duckdb, collect_rows, collect_as_strings
from tests.samples import (
    FEED_START,
    ONE_CITY,
    OUT_OF_ORDER_BATCHES,
    change_record,
    write_data_dir,
    header,
    line,
    weather_reading,
    source,
    write_stage,
)
from tillwind.plans.orders.upkeep import copy_orders, purge_from
from tillwind.plans.orders.writer import OrderWriter
from tillwind.plans.parameters import BACKFILL_CLOCK, REFRESH_CLOCK
from tillwind.plans.summary import stored
from tillwind.plans.summary.dashboard import publish_models
from tillwind.session import default_settings
from tillwind.sources.datasets import BATCH_BYTES_SETTING
from tillwind.sources.schemas import WEATHER_ARRIVALS
from tillwind.sources.stage import Stage
from tillwind.streaming.feed import Feed, OrderStreams
from tillwind.streaming.late_weather import LateWeatherRefresh
from tillwind.streaming.refresh import has_data, get_stream_run_history
from tillwind.streaming.staged_orders import refresh_from_stage
from tillwind.streaming.weather_sales import SummaryRefresh

OLD, NEW = str(BACKFILL_CLOCK), str(REFRESH_CLOCK)


@pytest.fixture
def shop(warehouse, tmp_path):
    """Return a warehouse with three orders worth 10 each on 2022-02-01 and three days of weather."""
    data_dir = write_data_dir(
        tmp_path,
        **ONE_CITY,
        order_header=[header(order_id) for order_id in (1, 2, 3)],
        order_detail=[
            line(order_id, "10", order_detail_id=order_id) for order_id in (1, 2, 3)
        ],
        history_day=[
            weather_reading(day, "40")
            for day in ("2022-02-01", "2022-02-02", "2022-03-08")
        ],
    )
    warehouse.link(data_dir, *ONE_CITY, "history_day", "customer_loyalty")
    warehouse.copy_in(data_dir, "order_header", "order_detail")
    OrderStreams(warehouse).open()
    return warehouse


@pytest.fixture
def refresh(shop):
    publish_models(shop)
    stored.backfill(shop, clock=BACKFILL_CLOCK)
    job = SummaryRefresh(shop, clock=REFRESH_CLOCK)
    yield job
    job.suspend()


def collect_summary(warehouse) -> list[tuple]:
    return collect_as_strings(
        stored.read_summary(warehouse), "date", "daily_sales", "last_updated"
    )


def backlog(refresh) -> list[int]:
    """Return the pending record counts as [order lines, order headers]."""
    return [record_count for _, record_count in collect_rows(refresh.backlog())]


def publish_changes(refresh, *changes) -> None:
    refresh.feed.publish(source("order_changes", *changes))


def test_copied_orders_update_summary_and_can_be_purged(spark, shop, refresh):
    original = collect_rows(shop.read("raw_pos.order_detail"))
    assert backlog(refresh) == [0, 0]
    assert copy_orders(shop, 2, 1000, datetime(2022, 3, 8)).status.startswith(
        "Copied 2 orders"
    )
    assert backlog(refresh) == backlog(refresh) == [2, 2]
    assert copy_orders(shop, 2, 1000, datetime(2022, 2, 1)).status.startswith(
        "Copied 1 orders"
    )
    assert refresh.feed.read().select("change_id").distinct().count() == 6

    refresh.refresh_now()
    assert not refresh.has_pending()
    assert collect_summary(shop) == [
        ("2022-02-01", "40.00", NEW),
        ("2022-02-02", "0.00", OLD),
        ("2022-03-08", "20.00", NEW),
    ]
    latest = stored.get_latest_updates(stored.read_summary(shop), 2)
    assert [str(row.date) for row in latest.collect()] == ["2022-02-01", "2022-03-08"]

    refresh.resume()
    assert collect_rows(purge_from(shop, 1000)) == [
        ("order_detail", 0, 3, 3),
        ("order_header", 0, 3, 3),
    ]
    assert not refresh.is_active and OrderStreams(shop).current() is None
    assert not spark.catalog.tableExists(shop.table(stored.SUMMARY).catalog_name)
    assert collect_rows(shop.read("raw_pos.order_detail")) == original
    assert collect_rows(purge_from(shop, 1000), "rows_deleted") == [(0,), (0,)]


def test_refresh_applies_only_inserts_and_rounds_total_once(shop, refresh):
    publish_changes(
        refresh,
        change_record(1, header(7)),
        change_record(2, line(7, "0.004", menu_item_id=404)),
    )
    refresh.refresh_now()
    assert collect_summary(shop)[0] == ("2022-02-01", "30.00", NEW)
    publish_changes(
        refresh,
        change_record(3, line(7, "0.004")),
        change_record(4, line(7, "50"), action="DELETE"),
        change_record(5, line(7, "50"), is_update=True),
        change_record(6, header(8, "2022-03-09 12:00:00")),
        change_record(7, line(8, "50")),
    )
    refresh.refresh_now()
    assert collect_summary(shop) == [
        ("2022-02-01", "30.01", NEW),
        ("2022-02-02", "0.00", OLD),
    ]
    assert collect_rows(refresh.history(), "run_no", "lines_skipped") == [
        (1, 0),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "failing_write, states", [(1, ["succeeded", "failed"]), (2, ["succeeded"])]
)
def test_crash_before_or_after_merge_does_not_double_count(
    shop, refresh, crash, failing_write, states
):
    publish_changes(
        refresh, change_record(1, header(7)), change_record(2, line(7, "5"))
    )
    with crash(failing_write):
        refresh.refresh_now()
    assert backlog(refresh) == [1, 1]
    SummaryRefresh(shop, clock=REFRESH_CLOCK).refresh_now()
    assert collect_summary(shop)[0] == ("2022-02-01", "35.00", NEW)
    assert [run.state for run in refresh.history().collect()] == states
    assert refresh.history(within=timedelta(0)).isEmpty()


def test_late_arriving_order_line_updates_summary(shop, refresh):
    for changes in OUT_OF_ORDER_BATCHES:
        publish_changes(refresh, *changes)
        refresh.refresh_now()
    assert collect_summary(shop)[0] == ("2022-02-01", "47.00", NEW)


def test_scheduled_refresh_skips_empty_triggers_and_can_be_suspended(shop, refresh):
    files = stored.read_summary(shop).inputFiles()
    query = refresh.resume("100 milliseconds")
    query.processAllAvailable()
    assert (
        stored.read_summary(shop).inputFiles() == files and refresh.history().isEmpty()
    )

    publish_changes(
        refresh, change_record(1, header(7)), change_record(2, line(7, "5"))
    )
    refresh.refresh_now()
    assert refresh.is_active and collect_summary(shop)[0] == (
        "2022-02-01",
        "35.00",
        NEW,
    )

    refresh.suspend()
    publish_changes(refresh, change_record(3, line(7, "5")))
    time.sleep(0.5)
    assert backlog(refresh) == [1, 0]
    refresh.resume("100 milliseconds").processAllAvailable()
    assert collect_summary(shop)[0] == ("2022-02-01", "40.00", NEW)


def test_log_compaction_preserves_run_history_and_offset(refresh, monkeypatch):
    monkeypatch.setattr("tillwind.streaming.refresh._RUNS_PER_COMPACTION", 2)
    for change_id in (1, 2):
        publish_changes(refresh, change_record(change_id, header(7), action="DELETE"))
        refresh.refresh_now()
    assert collect_rows(refresh.history(), "run_no") == [(1,), (2,)]
    assert not refresh.has_pending()


def test_run_history_returns_five_latest_runs(spark, small_data):
    runs = get_stream_run_history(spark, small_data).collect()
    daily_counts = connect_duckdb(small_data).sql(
        """SELECT count(*), epoch_us(ingested_at) // 86400000000 AS day FROM order_changes
           GROUP BY day ORDER BY day DESC LIMIT 5"""
    )
    assert [run.run_no for run in runs] == [6, 5, 4, 3, 2]
    assert [r.header_changes + r.detail_changes for r in runs] == [
        n for n, _ in daily_counts.fetchall()
    ]
    assert {(run.state, run.is_active) for run in runs} == {("succeeded", False)}


def test_last_updated_defaults_to_current_time(shop):
    publish_models(shop)
    stored.backfill(shop)
    is_recent = (
        "last_updated BETWEEN localtimestamp() - INTERVAL 1 HOUR AND localtimestamp()"
    )
    assert stored.read_summary(shop).filter(is_recent).count() == 2


@pytest.mark.parametrize("failing_write", [1, 2])
def test_recovery_completes_interrupted_copy_exactly_once(shop, crash, failing_write):
    with crash(failing_write):
        copy_orders(shop, 1, 1000)
    OrderWriter(shop).recover()
    for table in ("raw_pos.order_header", "raw_pos.order_detail"):
        assert collect_rows(shop.read(table), "order_id") == [(1,), (2,), (3,), (1001,)]
    assert collect_rows(OrderStreams(shop).current().read(), "order_id") == [
        (1001,),
        (1001,),
    ]


def test_interrupted_purge_causes_no_data_loss(shop, crash):
    with crash(1):
        purge_from(shop, 3)
    assert collect_rows(purge_from(shop, 3), "rows_kept") == [(2,), (2,)]


@pytest.mark.parametrize("failing_write", [2, 4])
def test_staged_orders_are_applied_exactly_once(
    shop, refresh, folder, tmp_path, crash, failing_write
):
    # Both files contain synthetic test data.
    headers = {
        "raw_pos/order_header/a.csv": "7,1,1,,,,,,,2022-02-01 12:00:00,,,,,,\nbad\n"
    }
    lines = {"raw_pos/order_detail/a.csv": "70,7,1,,1,1,5,5,\n71,1,1,,1,1,99,99,\n"}
    write_stage(tmp_path / "stage", headers)
    run_refresh = partial(
        refresh_from_stage, Stage(folder / "stage"), shop, clock=REFRESH_CLOCK
    )
    run_refresh()
    assert collect_summary(shop)[0] == ("2022-02-01", "30.00", OLD)

    write_stage(tmp_path / "stage", lines)
    backdated_change = change_record(10**12, line(7, "2"))
    publish_changes(refresh, backdated_change)
    with crash(failing_write):
        run_refresh()
    for _ in range(2):
        run_refresh()
    assert collect_summary(shop)[0] == ("2022-02-01", "37.00", NEW)
    assert shop.read("raw_pos.order_detail").count() == 5
    assert shop.read("raw_pos.order_header_rejects").count() == 1


def test_sales_are_buffered_until_weather_arrives_and_count_once_per_reading(
    shop, refresh, folder, crash
):
    weather_feed = Feed(folder / "vendor", WEATHER_ARRIVALS, "arrived_at")
    make_job = partial(
        LateWeatherRefresh, shop, weather_feed.stream(), clock=REFRESH_CLOCK
    )

    def publish_weather(day: str, fahrenheit: str, hours: int) -> None:
        row = weather_reading(
            day, fahrenheit, arrived_at=FEED_START + timedelta(hours=hours)
        )
        weather_feed.publish(source("weather_arrivals", row))

    initial_summary = collect_summary(shop)
    publish_changes(
        refresh,
        change_record(1, header(7, "2022-03-09 12:00:00")),
        change_record(2, line(7, "5.002")),
    )
    publish_weather("2022-02-02", "99", 0)
    make_job().refresh_now()
    assert collect_summary(shop) == initial_summary

    publish_weather("2022-03-09", "40", 20)
    with crash(4):
        make_job().refresh_now()
    publish_changes(refresh, change_record(3, line(7, "1.001"), hours=20))
    publish_weather("2022-03-09", "50", 900)
    make_job().refresh_now()
    assert collect_summary(shop) == [*initial_summary, ("2022-03-09", "12.01", NEW)]
    late_rows = make_job().result().filter("late_lines > 0")
    assert collect_as_strings(
        late_rows, "avg_temperature_fahrenheit", "late_sales"
    ) == [("45.00", "5.0020")]


def test_backlog_is_accurate_when_delivery_spans_micro_batches(
    spark, shop, refresh, crash
):
    changes = source(
        "order_changes", change_record(1, header(7)), change_record(2, line(7, "5"))
    )
    refresh.feed.publish(changes.repartitionByRange(2, "change_id"))
    with default_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        file_per_batch_job = SummaryRefresh(shop, clock=REFRESH_CLOCK)
    with crash(2, SummaryRefresh, "consume"):
        file_per_batch_job.refresh_now()
    assert sum(backlog(refresh)) == 1
    assert collect_rows(has_data(refresh.pending()), "has_data") == [(False,), (True,)]
    file_per_batch_job.refresh_now()
    assert not refresh.has_pending() and collect_summary(shop)[0] == (
        "2022-02-01",
        "35.00",
        NEW,
    )
