"""Batch boundaries, replays and restarts must not change a streaming job's output."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_rows, collect_as_strings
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
)
from tillwind.plans.weather.views import create_weather_warehouse
from tillwind.session import default_settings
from tillwind.sources.datasets import BATCH_BYTES_SETTING, read_table
from tillwind.sources.schemas import HISTORY_DAY
from tillwind.streaming import (
    city_sales,
    members,
    monitoring,
    orders,
    pairing,
    trucks,
    weather,
)
from tillwind.streaming.consumers import MicroBatchJob
from tillwind.streaming.feed import ChangeFeed

# Maps each query to its (job class, lookup table, backfill table).
JOBS = {
    orders.stream_new_orders: (orders.NewOrders, None, None),
    orders.stream_dedupe_orders: (orders.FirstArrivals, None, None),
    orders.stream_upsert_order_lines: (orders.LineReplica, None, "order_detail"),
    pairing.stream_order_line_join: (pairing.OrderLinePairs, None, None),
    pairing.stream_unmatched_changes: (pairing.UnmatchedChanges, None, None),
    monitoring.stream_change_actions: (monitoring.ChangeActions, None, None),
    monitoring.stream_refresh_schedule: (monitoring.ScheduledRuns, None, None),
    trucks.stream_truck_sliding_sales: (trucks.SlidingSales, None, None),
    trucks.stream_truck_sessions: (trucks.SellingSessions, None, None),
    city_sales.stream_city_sales: (city_sales.CitySales, "truck", None),
    city_sales.stream_net_city_sales: (
        city_sales.NetCitySales,
        "truck",
        "order_header",
    ),
    members.stream_loyalty_metrics: (
        members.MemberMetrics,
        "customer_loyalty",
        "order_header",
    ),
}


def one_truck():
    return source("truck", *ONE_CITY["truck"])


def refresh_and_crash(job: MicroBatchJob) -> None:
    """Apply the job's next batch, then fail before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch):
        original_apply(batch_df, batch)
        raise OSError("made-up crash")

    job.apply = apply_and_crash
    with pytest.raises(Exception, match="made-up crash"):
        job.refresh_now()


@pytest.fixture
def feed(folder) -> ChangeFeed:
    return ChangeFeed(folder / "feed")


@pytest.fixture
def deliver(feed):
    """Publish changes, refresh a new instance of the given job class, and return its result."""

    def run(job_class, *changes):
        feed.publish(source("order_changes", *changes))
        job = job_class(feed.stream(), folder=feed.folder / "job")
        job.refresh_now()
        return job.result()

    return run


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_out_of_order_and_replayed_batches_match_single_run(
    spark, rough_data, feed, query
):
    job_class, lookup_table, backfill_table = JOBS[query]
    read = partial(read_table, spark, rough_data)
    lookups = [partial(read, lookup_table)] if lookup_table else []
    with default_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        make_job = partial(job_class, feed.stream(), *lookups, feed.folder / "job")
    if backfill_table:
        make_job().backfill(read(backfill_table))
    early, late = (
        F.col("ingested_at") < FEED_START + timedelta(hours=h) for h in (61.54, 138.2)
    )
    feed.publish(read("order_changes").filter(~early & late).coalesce(1))
    if issubclass(job_class, MicroBatchJob):
        refresh_and_crash(make_job())
    else:
        make_job().refresh_now()
    for batch_filter in (~late, early):
        feed.publish(read("order_changes").filter(batch_filter).coalesce(1))
    make_job().refresh_now()
    assert (feed.folder / "job/checkpoint/commits").children() == ["0", "1", "2"]
    assert_matches_sql(make_job().result(), query, rough_data)


@pytest.mark.parametrize(
    "job_class, expected",
    [(pairing.OrderLinePairs, [1, 2]), (pairing.UnmatchedChanges, [None, None, 3, 3])],
)
def test_changes_24_hours_apart_join_across_dst_transition(
    deliver, job_class, expected
):
    saturday = 5 * 24 + 12
    first_batch = [header(1), line(2), header(3), header(None)]
    deliver(
        job_class,
        *(change_record(i, row, saturday) for i, row in enumerate(first_batch)),
    )
    result = deliver(
        job_class,
        change_record(10, line(None), saturday + 1),
        change_record(11, line(1), saturday + 24),
        change_record(12, header(2), saturday + 24),
        change_record(13, line(3), saturday + 24.001),
    )
    assert collect_rows(result, "order_id") == list(zip(expected))


@pytest.mark.parametrize(
    "job_class, column, expected",
    [
        (pairing.OrderLinePairs, "price", [4, 6, 7]),
        (pairing.UnmatchedChanges, "amount", []),
        (partial(city_sales.CitySales, trucks=one_truck), "daily_sales", [17]),
    ],
)
def test_line_arriving_days_late_still_joins(
    deliver, monkeypatch, job_class, column, expected
):
    monkeypatch.setattr(pairing, "BATCHES_PER_COMPACTION", 1)
    for changes in OUT_OF_ORDER_BATCHES:
        result = deliver(job_class, *changes)
    assert collect_rows(result, column) == list(zip(expected))


def test_late_order_merges_two_sessions(deliver):
    def order_at(change_id: int, time: str) -> dict:
        return change_record(
            change_id, header(change_id, f"2022-01-01 {time}"), hours=change_id * 24
        )

    first_batch = [
        order_at(1, "10:00:00"),
        order_at(2, "11:00:00"),
        order_at(3, "11:30:00.000001"),
    ]
    assert deliver(trucks.SellingSessions, *first_batch).count() == 3
    sessions = deliver(trucks.SellingSessions, order_at(4, "10:30:00"))
    assert collect_as_strings(sessions, "first_order_ts", "orders") == [
        ("2022-01-01 10:00:00", "3"),
        ("2022-01-01 11:30:00.000001", "1"),
    ]


def test_lines_wait_for_trigger_interval_with_header_across_batches(deliver):
    def at_minute(minute: int, row: dict) -> dict:
        return change_record(minute, row, hours=minute / 60)

    assert deliver(monitoring.ScheduledRuns, at_minute(1, line(1))).isEmpty()
    deliver(monitoring.ScheduledRuns, at_minute(15, header(1)), at_minute(16, line(2)))
    runs = deliver(
        monitoring.ScheduledRuns, at_minute(19, line(1)), at_minute(20, line(1))
    )
    ((run_at, *counts),) = collect_rows(runs)
    assert (run_at.timestamp() - FEED_START.timestamp(), counts) == (
        20 * 60,
        [1, 3, 2, 1],
    )


def test_each_refresh_reads_latest_weather_data(spark, tmp_path, deliver):
    data_dir = write_data_dir(tmp_path, **ONE_CITY)
    warehouse = create_weather_warehouse(spark, data_dir).link(data_dir, "truck")
    make_job = partial(weather.EnrichedOrders, warehouse=warehouse)
    assert deliver(make_job, change_record(1, header(1))).isEmpty()
    write_data_dir(
        tmp_path, **ONE_CITY, history_day=[weather_reading("2022-02-01", "40")]
    )
    assert collect_rows(
        deliver(make_job, change_record(2, header(2))), "order_id", "readings"
    ) == [(2, 1)]


def test_late_and_duplicate_readings_update_existing_alert(spark, folder):
    input_dir = str(folder / "arriving")
    batches = [
        [
            weather_reading("2022-02-01", wind="50"),
            weather_reading("2022-02-02", wind="49.9"),
        ],
        [
            weather_reading("2022-02-01", wind="61", postal_code=code)
            for code in ("1", "2", None)
        ],
    ]
    for readings in batches:
        source("history_day", *readings).write.mode("append").parquet(input_dir)
        history = spark.readStream.schema(HISTORY_DAY.ddl).parquet(input_dir)
        load_cities = partial(source, "country", *ONE_CITY["country"])
        make_job = partial(weather.WindAlerts, history, load_cities, folder / "job")
        refresh_and_crash(make_job())
        make_job().refresh_now()
    assert collect_as_strings(make_job().result()) == [
        ("DE", "Hamburg", "2022-02-01", "61.0", "2")
    ]
