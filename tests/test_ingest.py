"""All staged files in these tests, including the invalid records, are synthetic."""

import os
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.compare import physical_plan, collect_rows, collect_as_strings
from tests.samples import FEED_START, write_data_dir, source, write_stage
from tillwind.plans.ingest.loader import BadRecordsError, Loader
from tillwind.plans.ingest.members import upsert_members
from tillwind.plans.ingest.raw_zone import (
    find_rejects,
    ingest_strict,
    load_days_strictly,
    load_new_files,
    load_raw_zone,
)
from tillwind.session import default_settings
from tillwind.sources.csv_records import CsvFormat
from tillwind.sources.deliveries import StageDelivery
from tillwind.sources.paths import SharedPath
from tillwind.sources.schemas import CUSTOMER_LOYALTY, MENU, MENU_JSON, ORDER_DETAIL
from tillwind.sources.stage import Stage

ORDER_DETAIL_DIR = "raw_pos/order_detail/"
SINGLE_PARTITION_CONF = {"spark.sql.files.minPartitionNum": "1"}


def make_order_lines_csv(*ids: object) -> str:
    return "".join(f"{line_id},1,1,,1,1,2.5,2.5,\n" for line_id in ids)


@pytest.fixture
def stage_dir(tmp_path) -> Path:
    (tmp_path / "the stage").mkdir()
    return tmp_path / "the stage"


@pytest.fixture
def stage(folder, stage_dir) -> Stage:
    return Stage(folder / stage_dir.name)


def test_stage_raises_on_missing_directory(folder):
    with pytest.raises(FileNotFoundError):
        Stage(folder / "mistyped")


def test_reload_overwrites_table_and_loads_or_rejects_every_record(
    stage, stage_dir, warehouse
):
    write_stage(
        stage_dir,
        {
            ORDER_DETAIL_DIR
            + "day=1/50% a+b é.csv": make_order_lines_csv(1, 1, "x")
            + "\n",
            ORDER_DETAIL_DIR + "big.csv": make_order_lines_csv(2),
            ORDER_DETAIL_DIR + "big.csv.part-00001": make_order_lines_csv(3).rstrip(),
            "raw_pos/order_detail_old/a.csv": make_order_lines_csv(9),
        },
    )
    for _ in range(2):
        report = load_raw_zone(stage, warehouse, [ORDER_DETAIL, MENU])
        assert collect_rows(report) == [("menu", 0, 0, 0), ("order_detail", 2, 4, 2)]
    special_char_path = ORDER_DETAIL_DIR + "day=1/50% a+b é.csv"
    assert collect_rows(
        warehouse.raw_table(ORDER_DETAIL).read(), "order_detail_id", "file_path"
    ) == [
        (1, special_char_path),
        (1, special_char_path),
        (2, ORDER_DETAIL_DIR + "big.csv"),
        (3, ORDER_DETAIL_DIR + "big.csv"),
    ]
    rejects = warehouse.read("raw_pos.order_detail_rejects")
    assert collect_rows(rejects, "file_path", "reason", "record_text") == [
        (special_char_path, "bad_value", make_order_lines_csv("x").rstrip()),
        (special_char_path, "malformed", ""),
    ]


def test_strict_load_with_bad_record_leaves_table_unchanged(
    stage, stage_dir, warehouse
):
    loader = Loader(warehouse, ORDER_DETAIL)
    write_stage(stage_dir, {ORDER_DETAIL_DIR + "a.csv": make_order_lines_csv(1)})
    loader.load_strictly(stage.records(ORDER_DETAIL))
    write_stage(stage_dir, {ORDER_DETAIL_DIR + "b.csv": make_order_lines_csv(2, "x")})
    with pytest.raises(BadRecordsError):
        loader.load_strictly(stage.records(ORDER_DETAIL))
    assert collect_rows(loader.table.read(), "order_detail_id") == [(1,)]


def test_failed_day_loads_after_file_is_fixed(stage, stage_dir, warehouse):
    write_stage(
        stage_dir,
        {
            ORDER_DETAIL_DIR + "good.csv": make_order_lines_csv(1),
            ORDER_DETAIL_DIR + "bad.csv": make_order_lines_csv("x"),
        },
    )
    os.utime(stage_dir / ORDER_DETAIL_DIR / "good.csv", (86400, 86400))
    loads = load_days_strictly(stage, warehouse, [ORDER_DETAIL])
    assert collect_rows(loads, "status", "rows_loaded") == [
        ("failed", 0),
        ("loaded", 1),
    ]
    write_stage(stage_dir, {ORDER_DETAIL_DIR + "bad.csv": make_order_lines_csv(2, 3)})
    loads = load_days_strictly(stage, warehouse, [ORDER_DETAIL])
    assert collect_rows(loads, "status", "rows_loaded") == [("loaded", 2)]
    assert collect_rows(warehouse.read("raw_pos.order_detail"), "order_detail_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("failing_rename", [None, 5, 11, 12])
def test_days_in_same_input_partition_load_exactly_once(
    spark, stage, stage_dir, warehouse, crash, failing_rename
):
    loader = Loader(warehouse, ORDER_DETAIL)
    loader.reset()
    for day, line_id in enumerate([1, "x", 2, "y", 3], 1):
        write_stage(
            stage_dir, {f"{ORDER_DETAIL_DIR}{day}.csv": make_order_lines_csv(line_id)}
        )
        os.utime(
            stage_dir / ORDER_DETAIL_DIR / f"{day}.csv", (day * 86400, day * 86400)
        )
    with default_settings(spark, SINGLE_PARTITION_CONF):
        if failing_rename:
            with crash(failing_rename, SharedPath, "move_to"):
                load_days_strictly(stage, warehouse, [ORDER_DETAIL])
        load_days_strictly(stage, warehouse, [ORDER_DETAIL])
    assert collect_rows(warehouse.read("raw_pos.order_detail"), "order_detail_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert {
        text[0] for (text,) in collect_rows(loader.quarantine.read(), "record_text")
    } == {"x", "y"}


def test_strict_ingest_reports_one_load_per_delivery_day(spark, tmp_path):
    records = [
        (
            f"{ORDER_DETAIL_DIR}{day}.csv",
            record_no,
            FEED_START + timedelta(days=day),
            text,
        )
        for day, ids in enumerate([(1, 1), (2, "x"), (3,), ("y",)])
        for record_no, text in enumerate(make_order_lines_csv(*ids).split(), 1)
    ]
    with default_settings(spark, SINGLE_PARTITION_CONF):
        loads = ingest_strict(spark, write_data_dir(tmp_path, stage_records=records))
    assert collect_rows(loads) == [
        ("order_detail", date(2022, 3, 7), 1, 2, "loaded", 2),
        ("order_detail", date(2022, 3, 8), 1, 2, "failed", 0),
        ("order_detail", date(2022, 3, 9), 1, 1, "loaded", 1),
        ("order_detail", date(2022, 3, 10), 1, 1, "failed", 0),
    ]


def test_strict_load_does_not_duplicate_rows_after_crash(
    stage, stage_dir, warehouse, crash
):
    Loader(warehouse, ORDER_DETAIL).reset()
    write_stage(stage_dir, {ORDER_DETAIL_DIR + "a.csv": make_order_lines_csv(1)})
    with crash(2):
        load_days_strictly(stage, warehouse, [ORDER_DETAIL])
    load_days_strictly(stage, warehouse, [ORDER_DETAIL])
    assert collect_rows(warehouse.read("raw_pos.order_detail"), "order_detail_id") == [
        (1,)
    ]


def test_unclosed_quote_rejects_only_one_multiline_menu_record(
    stage, stage_dir, warehouse
):
    records = [
        '1,,,,,,,,,,"{\n ""kcal"": 5\n}"',
        '2,,,,,,,,,,"{\n ""kcal"": 6,\n ""recipe"": [',
        '3,,,,,,,,,,"[]"',
        "4,too,few",
        "5,,,,,,,,,,",
    ]
    write_stage(stage_dir, {"raw_pos/menu/menu.csv": "\n".join(records) + "\n"})
    assert collect_rows(load_raw_zone(stage, warehouse, [MENU])) == [("menu", 1, 3, 2)]
    menu = warehouse.read("raw_pos.menu")
    assert dict(menu.dtypes)[MENU_JSON] == "variant"
    assert collect_as_strings(menu, "menu_id", MENU_JSON) == [
        ("1", '{"kcal":5}'),
        ("3", "[]"),
        ("5", None),
    ]


@pytest.mark.parametrize("failing_write", [1, 2, 3])
def test_new_files_load_exactly_once_after_crash(
    stage, stage_dir, warehouse, crash, failing_write
):
    write_stage(stage_dir, {ORDER_DETAIL_DIR + "a.csv": make_order_lines_csv(1, "x")})
    with crash(failing_write):
        load_new_files(stage, warehouse, [ORDER_DETAIL])
    write_stage(
        stage_dir, {ORDER_DETAIL_DIR + "a_again.csv": make_order_lines_csv(1, "x")}
    )
    os.utime(stage_dir / ORDER_DETAIL_DIR / "a_again.csv", (86400, 86400))
    history = load_new_files(stage, warehouse, [ORDER_DETAIL])
    loader = Loader(warehouse, ORDER_DETAIL)
    expected_paths = [
        (ORDER_DETAIL_DIR + "a.csv",),
        (ORDER_DETAIL_DIR + "a_again.csv",),
    ]
    for df in (history, loader.table.read(), loader.quarantine.read()):
        assert collect_rows(df, "file_path") == expected_paths


def test_incremental_load_skips_bulk_loaded_files(stage, stage_dir, warehouse):
    write_stage(stage_dir, {ORDER_DETAIL_DIR + "a.csv": make_order_lines_csv(1)})
    load_raw_zone(stage, warehouse, [ORDER_DETAIL])
    write_stage(stage_dir, {ORDER_DETAIL_DIR + "b.csv": make_order_lines_csv(2)})
    load_new_files(stage, warehouse, [ORDER_DETAIL])
    assert collect_rows(warehouse.read("raw_pos.order_detail"), "order_detail_id") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "first_load, later_load",
    [
        (load_raw_zone, load_new_files),
        (load_days_strictly, load_days_strictly),
        (load_new_files, load_days_strictly),
        (load_new_files, load_new_files),
    ],
)
def test_late_part_file_loads_exactly_once(
    stage, stage_dir, warehouse, first_load, later_load
):
    write_stage(stage_dir, {ORDER_DETAIL_DIR + "a.csv": make_order_lines_csv(1)})
    first_load(stage, warehouse, [ORDER_DETAIL])
    write_stage(
        stage_dir, {ORDER_DETAIL_DIR + "a.csv.part-00001": make_order_lines_csv(2)}
    )
    for _ in range(2):
        later_load(stage, warehouse, [ORDER_DETAIL])
    assert collect_rows(warehouse.read("raw_pos.order_detail"), "order_detail_id") == [
        (1,),
        (2,),
    ]


def test_quarantined_records_match_rejects_report(warehouse):
    padding = "," * 9
    menu = [
        f"1,{padding}",
        f'2,a"b{padding}',
        f'3,c"d{padding}',
        "too,few",
        f'4,"open{padding}',
    ]
    menu += [
        f'5,"open{padding}',
        f'6,{padding}"[\n]"junk',
        '7,"few\nfields"',
        f'8,{padding}"[\n1,\n2]"',
    ]
    files = {
        "raw_pos/menu/a.csv": menu,
        "raw_pos/menu/b.csv": [f"\ufeff1,{padding}"],
        ORDER_DETAIL_DIR
        + "a.csv": make_order_lines_csv("\ufeff1", "\ufeff2", 3).split(),
    }
    rows = [
        (path, n, FEED_START, text)
        for path in files
        for n, text in enumerate(files[path], 1)
    ]
    records = source("stage_records", *rows)
    specs = [MENU, ORDER_DETAIL]
    report = load_raw_zone(StageDelivery(records, specs).land(), warehouse, specs)
    assert collect_rows(report) == [("menu", 2, 2, 8), ("order_detail", 1, 1, 2)]
    menu_rejects, detail_rejects = (
        warehouse.read(f"raw_pos.{spec.name}_rejects") for spec in specs
    )
    columns = ("file_path", "reason", "column_name", "record_text")
    assert collect_rows(menu_rejects.union(detail_rejects), *columns) == collect_rows(
        find_rejects(records), *columns
    )


@pytest.mark.parametrize("load", [load_raw_zone, load_new_files])
def test_loads_custom_csv_format(stage, stage_dir, warehouse, load):
    def make_csv(*records: str) -> str:
        return "".join(f"{text}\r\n" for text in ("\ufeffExport", "names", *records))

    values = ["it's", '"it\'s"', r"\N", "1,5", '"a|b"']
    files = {
        f"{ORDER_DETAIL_DIR}{n}.csv": make_csv(f"{n}||||||||{value}")
        for n, value in enumerate(values)
    }
    files[ORDER_DETAIL_DIR + "0.csv.part-00001"] = "5||||||||\r\nnames\r\n"
    files["raw_pos/menu/a.csv"] = make_csv('1||||||||||"[\r\n1]"', "2||||||||||it's")
    write_stage(stage_dir, files)
    load(
        Stage(stage.root, CsvFormat(2, "|", "it's", "\r\n")),
        warehouse,
        [ORDER_DETAIL, MENU],
    )
    lines = collect_rows(warehouse.read("raw_pos.order_detail"))
    assert [row[-1] for row in lines] == [None, "it's", r"\N", "1,5", "a|b", None]
    assert collect_rows(
        warehouse.read("raw_pos.order_detail_rejects"), "record_text"
    ) == [("names",)]
    assert collect_as_strings(warehouse.read("raw_pos.menu"), MENU_JSON) == [
        (None,),
        ("[1]",),
    ]


def test_physical_plan_omits_staged_file_names():
    rows = [
        (f"{ORDER_DETAIL_DIR}Odd Name {n}", 1, FEED_START, "record") for n in range(5)
    ]
    records = (
        StageDelivery(source("stage_records", *rows), [ORDER_DETAIL])
        .land()
        .records(ORDER_DETAIL)
    )
    assert collect_rows(records, "file_path") == [row[:1] for row in rows]
    assert "Odd Name" not in physical_plan(records)


def test_landed_files_preserve_path_record_order_and_arrival_time():
    paths = [
        ORDER_DETAIL_DIR + name
        for name in ("a/plain.csv", "../../out.csv", "_hidden", "a:b.csv.gz")
    ]
    paths += [
        ORDER_DETAIL_DIR + name for name in ("é" * 300, "~/61~", "a.csv.part-00001")
    ]
    records = [
        (
            path,
            record_no,
            FEED_START + timedelta(seconds=record_no),
            f"record {record_no:02d}",
        )
        for record_no in range(12, 0, -1)
        for path in paths
    ]
    stage = StageDelivery(
        source("stage_records", *records), [ORDER_DETAIL], part_size=5
    ).land()
    assert (
        stage.root / ORDER_DETAIL_DIR / "a/plain.csv.part-00002"
    ).read_text() == "record 11\nrecord 12\n"
    result = (
        stage.ordered_records(ORDER_DETAIL).orderBy("file_path", "record_no").collect()
    )
    assert [(r.file_path, r.record_text) for r in result] == sorted(
        r[::3] for r in records
    )
    assert {r.staged_at.timestamp() for r in result} == {FEED_START.timestamp() + 1}


def test_member_upsert_keeps_latest_record_and_is_idempotent(
    stage, stage_dir, warehouse
):
    def make_members_csv(*records: str) -> str:
        return "".join(record + "," * 13 + "\n" for record in records)

    prefix = "raw_customer/customer_loyalty/"
    write_stage(
        stage_dir,
        {
            prefix
            + "a.csv": make_members_csv(
                "1,first", "1,last", "3,new", ",no id", "x,bad"
            ),
            prefix + "z.csv": make_members_csv("1,staged earlier"),
        },
    )
    os.utime(stage_dir / prefix / "z.csv", (86400, 86400))
    loader = Loader(warehouse, CUSTOMER_LOYALTY)
    loader.table.append(
        source("customer_loyalty", (1, "old"), (1, "older"), (2, "b"), (None, "c"))
    )
    for expected_outcome in ("inserted", "updated"):
        outcomes = upsert_members(warehouse, stage.ordered_records(CUSTOMER_LOYALTY))
        assert collect_rows(outcomes) == [(1, "updated"), (3, expected_outcome)]
        stored_rows = collect_rows(loader.table.read(), "customer_id", "first_name")
        assert stored_rows == [(None, "c"), (1, "last"), (2, "b"), (3, "new")]
        assert loader.quarantine.read().count() == 1
