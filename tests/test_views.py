"""Tests of the published models against hand-computed results."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    LARGE_DATA_CONF,
    final_plan,
    physical_plan,
    collect_rows,
    collect_as_strings,
)
from tests.samples import (
    ONE_CITY,
    arrow_table,
    write_data_dir,
    make_df,
    header,
    line,
    weather_reading,
    source,
)
from tillwind.functions.dates import Month
from tillwind.functions.units import (
    fahrenheit_to_celsius,
    inch_to_millimeter,
    register_conversions,
)
from tillwind.plans.explore.listings import order_journal, windiest_days
from tillwind.plans.orders import views as order_views
from tillwind.plans.parameters import Focus
from tillwind.plans.sales.currencies import sales_in_usd
from tillwind.plans.sales.places import daily_sales_gap_filled
from tillwind.plans.summary.dashboard import dashboard_series
from tillwind.plans.summary.weather_sales import (
    build_all_cities,
    create_weather_sales_warehouse,
    weather_sales_daily,
)
from tillwind.plans.weather.views import (
    city_wind_history,
    daily_temperature,
    daily_wind_month,
)
from tillwind.session import default_settings
from tillwind.sources.schemas import ORDER_DETAIL


@pytest.fixture
def city(tmp_path):
    return lambda **tables: write_data_dir(tmp_path, **{**ONE_CITY, **tables})


@pytest.mark.parametrize(
    "convert, expected",
    [
        (fahrenheit_to_celsius, {"32": "0.0000", "212": "100.0000", "-40": "-40.0000"}),
        (fahrenheit_to_celsius, {"0": "-17.7778", None: None}),
        (inch_to_millimeter, {"1": "25.4000", "0.01": "0.2540", None: None}),
    ],
)
def test_conversions_as_columns_and_in_sql(warehouse, convert, expected):
    register_conversions(warehouse)
    sql_expr = F.expr(
        warehouse.name(f"analytics.{convert.__name__}(CAST(x AS decimal(5,2)))")
    )
    for converted in (convert("x"), sql_expr):
        df = make_df("x string", *zip(expected)).select("x", converted.alias("y"))
        assert dict(collect_as_strings(df)) == expected


def test_sales_fan_out_per_reading_unless_count_sales_once(spark, city):
    data_dir = city(
        order_header=[header(1), header(2, "2022-02-03 12:00:00")],
        order_detail=[
            line(1, "10"),
            line(1, "5"),
            line(1, "99", menu_item_id=404),
            line(2, "7"),
        ],
        history_day=[
            weather_reading("2022-02-01", "32", "0.57", "10"),
            weather_reading("2022-02-01", "50", "0.58", "20", postal_code="2"),
            weather_reading("2022-02-02"),
        ],
    )
    assert collect_as_strings(
        weather_sales_daily(spark, data_dir).drop("city_name", "country_desc")
    ) == [
        ("2022-02-01", "30.0000", "41.00", "5.00", "0.58", "14.61", "20.0"),
        ("2022-02-02", "0.0000", None, None, None, None, None),
    ]
    true_sales = weather_sales_daily(spark, data_dir, count_sales_once=True)
    assert [row.daily_sales for row in true_sales.collect()] == [15, 0]


def test_mean_just_below_midpoint_is_not_double_rounded(spark, city):
    temperatures = ["10.0"] + ["0.0"] * 2000
    data_dir = city(
        history_day=[weather_reading("2022-02-01", value) for value in temperatures]
    )
    assert collect_as_strings(
        weather_sales_daily(spark, data_dir), "avg_temperature_fahrenheit"
    ) == [("0.00",)]


def test_reports_filter_on_different_city_name_columns(spark, city):
    city_name = "St. O'Rin's {Bay} \\ 霧"
    data_dir = city(
        postal_codes=[{"postal_code": "1", "country": "DE", "city_name": city_name}],
        history_day=[weather_reading("2021-12-31", "40")],
    )
    focus = Focus("Germany", city_name, Month(2021, 12))
    assert collect_rows(weather_sales_daily(spark, data_dir, focus), "city_name") == [
        ("Hamburg",)
    ]
    assert daily_temperature(spark, data_dir, focus).isEmpty()


def test_days_end_at_midnight_and_fractional_location_id_is_unmatched(spark, city):
    data_dir = city(
        order_header=[
            header(1, "2022-02-01 23:59:59.999999"),
            header(2, "2022-02-02 00:00:00"),
            header(3, "2022-02-03 12:00:00", location_id=1.5),
        ],
        order_detail=[line(1, "1"), line(2, "2"), line(3, "4")],
    )
    sales = [
        row.daily_sales for row in daily_sales_gap_filled(spark, data_dir).collect()
    ]
    assert sales == [1, 2] + [0] * 26


def test_loyalty_metrics(spark, city):
    visits = [("10", 2.0), ("20", 1.0), ("5", 2.0), ("1", None)] + [
        (None, float("nan"))
    ] * 2
    data_dir = city(
        customer_loyalty=[{"customer_id": 1}, {"customer_id": 1}, {"customer_id": 2}],
        order_header=[
            header(1, customer_id=1, order_total=total, location_id=loc)
            for total, loc in visits
        ],
    )
    metrics = order_views.loyalty_metrics(spark, data_dir)
    assert collect_as_strings(
        metrics, "customer_id", "total_sales", "visited_location_ids_array"
    ) == [("1", "72.0000", "[1.0, 2.0, NaN]")]


def test_dashboard_series_keeps_row_for_null_measure(spark, city):
    data_dir = city(
        order_header=[header(1)],
        order_detail=[line(1, "2500000")],
        history_day=[weather_reading("2022-02-01", "40", None, "12.5")],
    )
    assert dict(
        collect_rows(dashboard_series(spark, data_dir), "measure", "value")
    ) == {
        "Daily Sales ($ millions)": 2.5,
        "Avg Temperature (°F)": 40.0,
        "Avg Precipitation (in)": None,
        "Max Wind Speed (mph)": 12.5,
    }


def test_weather_reports_sort_by_date_descending(spark, city):
    days = [date(2022, 2, 9), date(2022, 2, 1), date(2022, 1, 5), None]
    data_dir = city(history_day=[weather_reading(days[i]) for i in (1, 3, 0, 2)])
    for query, count in [
        (city_wind_history, 4),
        (daily_wind_month, 2),
        (daily_temperature, 2),
    ]:
        assert [row.date_valid_std for row in query(spark, data_dir).collect()] == days[
            :count
        ]


def test_order_journal_sorts_newest_first_then_by_id_with_nulls_last(spark, city):
    late = "2022-02-02 00:00:00"
    early = "2022-02-01 00:00:00"
    unsorted_orders = [(1, early), (None, late), (0, None), (6, late), (5, late)]
    data_dir = city(order_header=[header(*order) for order in unsorted_orders])
    assert [row.order_id for row in order_journal(spark, data_dir).collect()] == [
        5,
        6,
        None,
        1,
        0,
    ]


def test_windiest_days_ranks_null_date_last_on_tie(spark, city):
    data_dir = city(
        history_day=[weather_reading(day, wind="70") for day in (None, "2022-02-01")]
    )
    assert collect_rows(windiest_days(spark, data_dir, 1), "date_valid_std") == [
        (date(2022, 2, 1),)
    ]


def test_views_are_commented_replaceable_and_reflect_later_loads(
    spark, city, warehouse
):
    other_sources = [
        name for name in order_views.ORDER_SOURCES if name != "order_detail"
    ]
    warehouse.link(city(order_header=[header(1, customer_id=404)]), *other_sources)
    lines = warehouse.raw_table(ORDER_DETAIL)
    lines.create()
    for _ in range(2):
        order_views.publish_order_lines(warehouse)
        order_views.publish_dated_order_lines(warehouse)
    assert warehouse.read("analytics.orders_v").isEmpty()
    lines.append(source("order_detail", line(1)))
    orders_view = warehouse.read("analytics.orders_v")
    assert collect_rows(orders_view, "date", "customer_id") == [
        (date(2022, 2, 1), None)
    ]
    assert spark.catalog.getTable(warehouse.name("analytics.orders_v")).description


def test_build_all_cities_rewrites_only_requested_month_partition(spark, small_data):
    warehouse = create_weather_sales_warehouse(spark, small_data)
    before = build_all_cities(warehouse).read()
    rows_before = collect_rows(before)
    after = build_all_cities(warehouse, Month(2022, 2)).read()
    assert collect_rows(after) == rows_before
    changed_files = set(before.inputFiles()) ^ set(after.inputFiles())
    assert changed_files and all("2022-02-01" in path for path in changed_files)


def test_city_report_pushes_down_filters_and_prunes_columns(spark, small_data):
    plan = physical_plan(weather_sales_daily(spark, small_data))
    pushed_filters = " ".join(
        text for text in plan.splitlines() if text.startswith("PushedFilters")
    )
    read_schemas = " ".join(
        text for text in plan.splitlines() if text.startswith("ReadSchema")
    )
    assert "GreaterThanOrEqual(order_ts,2022-02-01" in pushed_filters
    assert "LessThan(date_valid_std,2022-03-01)" in pushed_filters
    assert "EqualTo(country,Germany)" in pushed_filters
    assert (
        "struct<order_id:bigint,menu_item_id:bigint,price:decimal(38,4)>"
        in read_schemas
    )
    assert "e_mail" not in read_schemas
    assert re.search(r"Condition(?=.*menu_item_id).*order_id#\w+ >= .*Subquery", plan)


def test_city_report_shuffles_lines_once_scans_weather_once_and_handles_skew(
    spark, city
):
    data_dir = city(
        order_header=[header(n, customer_id=n % 2 or None) for n in range(50)],
        customer_loyalty=[{"customer_id": 1}],
        history_day=[weather_reading("2022-02-01", "40")],
    )
    lines = [line(n % 50 if n % 9 == 0 else 1, str(n)) for n in range(20_000)]
    pq.write_table(
        arrow_table(ORDER_DETAIL.ddl, lines), f"{data_dir}/order_detail.parquet", 2000
    )
    with default_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.files.maxPartitionBytes": "20k"}
    ):
        report = weather_sales_daily(spark, data_dir)
        assert report.collect()[0].daily_sales == sum(range(20_000))
    nodes = final_plan(report)
    assert sum("FileScan" in node and ".history_day[" in node for node in nodes) == 1
    (scan_index,) = (
        n
        for n, node in enumerate(nodes)
        if "FileScan" in node and ".order_detail[" in node
    )
    downstream_shuffles = [
        node
        for node in reversed(nodes[:scan_index])
        if re.search("Exchange|ShuffleRead", node)
    ]
    assert (
        "hashpartitioning(order_id" in downstream_shuffles[0]
        and "skewed" in downstream_shuffles[1]
    )
    assert sum("Exchange hashpartitioning(order_id" in node for node in nodes) == 2
    assert sum("Join [card_key" in node for node in nodes) == 1
    card_key_shuffles = [
        node for node in nodes if "Exchange hashpartitioning(card_key" in node
    ]
    assert card_key_shuffles and all("lane" in node for node in card_key_shuffles)
    assert sum(".order_header[" in node and "truck_id" in node for node in nodes) == 1


def test_sales_are_converted_at_latest_valid_rate_and_rounded_once(spark, city):
    rates = [(1, "EUR", "2021-01-01", "9"), (2, "EUR", "2021-01-01", "0.500001")]
    rates += [(3, "EUR", "2022-02-01", "0"), (4, "EUR", "2022-02-02", "2")]
    currencies = ["EUR", "EUR", "USD", "eur", None]
    data_dir = city(
        exchange_rates=[*rates, (5, "USD", "2020-01-01", "3")],
        order_header=[
            header(n, order_currency=code) for n, code in enumerate(currencies)
        ]
        + [header(5, "2022-02-02 00:00:00", order_currency="EUR")],
        order_detail=[line(n, "1.0001") for n in range(6)],
    )
    assert collect_as_strings(
        sales_in_usd(spark, data_dir).drop("city_name", "country_desc")
    ) == [
        ("2022-02-01", "5", "2", "2.0002"),
        ("2022-02-02", "1", "0", "2.0002"),
    ]
