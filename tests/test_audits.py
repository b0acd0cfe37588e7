"""Test audits and repairs against hand-computed results. The invalid values are synthetic."""

from tests.compare import collect_rows, collect_as_strings
from tests.samples import ONE_CITY, change_record, header, line, weather_reading, source
from tillwind.plans.orders.history import build_header_history
from tillwind.plans.parameters import REFRESH_CLOCK
from tillwind.plans.quality.audits import check_key_integrity, audit_line_joins
from tillwind.plans.quality.cleaning import parse_text_fields
from tillwind.plans.sales.fleet import summarize_shifts
from tillwind.plans.summary import city_totals
from tillwind.plans.weather.postal_series import find_monthly_outliers
from tillwind.sources.tables import Batch, Table


def test_repairs_drift_and_ignores_unmatched_deletes(folder):
    headers_df = source("order_header", header(1), header(2, "2022-01-01 12:00:00"))
    lines_df = source("order_detail", line(1, "10"), line(1, "5"), line(2, "7"))
    deletes = [line(1, "10"), line(1, "10"), line(1, "5", quantity=9)]
    changes_df = source(
        "order_changes",
        *(change_record(i, row, 0, "DELETE") for i, row in enumerate(deletes)),
    )
    trucks_df = source("truck", *ONE_CITY["truck"])
    table = Table(folder, city_totals.CITY_TOTALS)
    table.overwrite(city_totals.aggregate_line_sales(headers_df, lines_df, trucks_df))
    january_files = table.read(["2022-01-01"]).inputFiles()

    true_sales_df = city_totals.compare_insert_only_and_net_sales(
        headers_df, lines_df, changes_df, trucks_df
    )
    drift_df = city_totals.repair_drift(table, true_sales_df)
    assert collect_rows(drift_df, "stored_sales", "true_sales", "drift") == [
        (15, 5, 10)
    ]
    assert city_totals.find_drift(table, true_sales_df).isEmpty()
    assert table.read(["2022-01-01"]).inputFiles() == january_files


def test_merge_sales_is_idempotent_per_batch(folder):
    order_dfs = source("order_header", header(1), header(1, None)), source(
        "order_detail", line(1)
    )
    sales_df = city_totals.aggregate_line_sales(
        *order_dfs, source("truck", *ONE_CITY["truck"])
    )
    table = Table(folder, city_totals.STAMPED_CITY_TOTALS)
    for batch_id in (1, 2, 2):
        city_totals.merge_sales(table, sales_df, Batch("till", batch_id), REFRESH_CLOCK)
    merged_rows = collect_rows(table.read(), "outcome", "daily_sales")
    assert merged_rows == [("inserted", 1), ("inserted", 1), ("updated", 2)]


def test_join_audit_classifies_line_by_best_matching_header():
    headers = [
        header(1, location_id=1.5),
        header(1, truck_id=2),
        header(2, truck_id=404),
    ]
    outcomes_df = audit_line_joins(
        source("order_detail", line(1), line(2, menu_item_id=404), line(None)),
        source("order_header", *headers, header(None)),
        source("truck", *ONE_CITY["truck"], {"truck_id": 2}),
        *(
            source(name, *ONE_CITY[name], {})
            for name in ("menu", "franchise", "truck_location")
        ),
    )
    outcome_counts = collect_rows(outcomes_df.filter("lines > 0"), "outcome", "lines")
    assert outcome_counts == [("no_header", 1), ("no_location", 1), ("no_truck", 1)]


def test_duplicate_keys_with_nulls_in_different_columns_conflict():
    rows = [
        (1, "a", None),
        (1, None, "a"),
        (2, None),
        (2, None),
        (3,),
        (None, "a"),
        (None, "b"),
    ]
    assert collect_rows(
        check_key_integrity(source("franchise", *rows), ["franchise_id"])
    ) == [(7, 2, 3, 2, 1)]


def test_unparseable_text_fields_become_null_and_are_counted():
    raw_values = [
        (" 2022-03-13 03:00:00 ", " -1.5 ", ""),
        ("2022-02-30 10:00:00", "1,20", "0.12345"),
        ("2022-03-13 01:59:58", "\t1", "  "),
    ]
    fields = ("served_ts", "order_tax_amount", "order_discount_amount")
    headers = [
        header(1, "2022-03-13 01:59:59.9", **dict(zip(fields, row)))
        for row in raw_values
    ]
    parsed_df = parse_text_fields(source("order_header", *headers))
    assert collect_as_strings(
        parsed_df, "unreadable_fields", "wait_seconds", "tax_amount"
    ) == [
        ("0", "3601", "-1.5000"),
        ("1", "-1", None),
        ("3", None, None),
    ]


def test_shift_summary_reports_longest_gap_and_main_location():
    order_times_by_shift = {
        1: ["10:00:00"],
        2: ["10:00:00"] * 2,
        3: ["10:59:59.5", "13:00:00", "13:00:05"],
    }
    headers = [
        header(
            1,
            f"2022-02-01 {time}",
            shift_id=shift_id,
            location_id=[None, 9.0, 2.0][position],
        )
        for shift_id, times in order_times_by_shift.items()
        for position, time in enumerate(times)
    ]
    summaries_df = summarize_shifts(source("order_header", *headers))
    actual = collect_rows(
        summaries_df, "shift_id", "longest_gap_seconds", "main_location_id"
    )
    assert actual == [(1, None, None), (2, 0, 9.0), (3, 7200, 2.0)]


def test_version_ends_at_next_change_despite_change_id_gaps():
    changes = [
        change_record(1, header(1), 0),
        change_record(2**40, header(1), 1, "DELETE"),
    ]
    changes.append(change_record(2**62, header(1), 2))
    history_df = build_header_history(
        source("order_header", header(1)), source("order_changes", *changes)
    )
    duration_expr = "unix_seconds(valid_to) - unix_seconds(valid_from)"
    assert collect_rows(
        history_df.selectExpr("change_id", "is_current", duration_expr)
    ) == [
        (None, False, None),
        (1, False, 3600),
        (2**62, True, None),
    ]


def test_value_at_threshold_is_not_an_outlier():
    def count_outliers(high_wind_days: int) -> int:
        wind_speeds = ["0.3"] * high_wind_days + ["0.1"] * 25
        readings = (
            weather_reading("2022-01-01", "33.3", wind=speed) for speed in wind_speeds
        )
        return find_monthly_outliers(source("history_day", *readings)).count()

    assert (count_outliers(4), count_outliers(3)) == (0, 3)
