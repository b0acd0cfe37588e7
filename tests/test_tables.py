from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.samples import make_df
from tillwind.operators.merge import (
    DuplicateKeyError,
    additive_merge_rules,
    delete_where,
    merge_into,
    upsert_into,
)
from tillwind.sources.paths import (
    VersionedPointer,
    SharedPath,
    get_checkpoint_folder,
    create_scratch_folder,
)
from tillwind.sources.tables import Batch, Table, TableSpec, by_id_block, by_month

DDL = "day date, amount bigint"
SPEC = TableSpec("takings", DDL, "analytics", by_month("day"))
JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))


@pytest.fixture
def table(warehouse):
    sales_table = warehouse.table(SPEC)
    sales_table.append(make_df(DDL, (JANUARY, 10), (FEBRUARY, 20)))
    return sales_table


def test_unwritten_table_reads_as_empty_with_schema(folder):
    table = Table(folder, SPEC)
    assert not table.exists()
    assert table.read().dtypes == [("day", "date"), ("amount", "bigint")]
    assert table.read().isEmpty()


def test_catalog_reflects_append_replace_and_drop(spark, warehouse, table):
    table.append(make_df(DDL, (None, 1)))
    assert collect_rows(warehouse.read("analytics.takings"), "amount") == [
        (1,),
        (10,),
        (20,),
    ]
    table.create()
    assert warehouse.read("analytics.takings").isEmpty()
    table.drop()
    assert not table.exists() and not spark.catalog.tableExists(table.catalog_name)


def test_self_overwrite_succeeds_and_retains_old_files(tmp_path, table):
    table.overwrite(table.read().withColumn("amount", F.col("amount") + 1))
    assert collect_rows(table.read(), "amount") == [(11,), (21,)]
    assert len(list(tmp_path.glob("**/done/*/_replaced/*/*.parquet"))) == 2


def test_positional_sql_inserts_are_visible_to_merge(spark, table):
    spark.sql(
        f"INSERT INTO {table.catalog_name} VALUES (DATE '{MARCH}', 30), (NULL, 40)"
    )
    assert collect_rows(table.read([str(MARCH)])) == [(MARCH, 30)]
    merge_into(table, make_df(DDL, (MARCH, 3)), ["day"], additive_merge_rules("amount"))
    expected = [(None, 40), (JANUARY, 10), (FEBRUARY, 20), (MARCH, 33)]
    assert (
        collect_rows(table.read())
        == collect_rows(spark.table(table.catalog_name))
        == expected
    )

    spark.sql(f"INSERT INTO {table.catalog_name} SELECT * FROM {table.catalog_name}")
    assert table.read().count() == 8
    table.create()
    assert table.read().isEmpty() and spark.table(table.catalog_name).isEmpty()


@pytest.mark.parametrize("write", [Table.insert, Table.append])
def test_insert_and_append_apply_defaults_and_length_limits(warehouse, write):
    constraints = {"defaults": {"amount": "7"}, "lengths": {"code": 3}}
    table = warehouse.table(
        TableSpec("codes", "code string, amount bigint", "analytics", **constraints)
    )
    table.create()
    with pytest.raises(Exception, match="(?i)exceeds.*length"):
        write(table, make_df("code string", ("EUR",), ("EURO",)))
    write(table, make_df("code string", ("€€€",), (None,)))
    assert collect_rows(warehouse.read("analytics.codes")) == [(None, 7), ("€€€", 7)]


@pytest.mark.parametrize("failing_rename", [1, 2, 3, 4, 5])
def test_merge_retry_is_idempotent_after_any_failed_rename(
    warehouse, table, crash, failing_rename
):
    merge_args = (
        make_df(DDL, (FEBRUARY, 5), (MARCH, 7)),
        ["day"],
        additive_merge_rules("amount"),
        Batch("till", 0),
    )
    with crash(failing_rename, SharedPath, "move_to"):
        merge_into(table, *merge_args)
    merge_into(warehouse.table(SPEC), *merge_args)
    assert collect_rows(warehouse.read("analytics.takings"), "amount") == [
        (7,),
        (10,),
        (25,),
    ]


def test_create_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.name("analytics.takings"))
    with pytest.raises(ValueError, match="someone else's"):
        warehouse.table(SPEC).create()
    assert warehouse.read("analytics.takings").count() == 3


def test_compaction_preserves_rows_and_applied_batches(table):
    table.append(make_df(DDL, (JANUARY, 1)), Batch("till", 0))
    rows_before = collect_rows(table.read())
    table.compact(table.partitions())
    assert (
        collect_rows(table.read()) == rows_before
        and len(table.read().inputFiles()) == 2
    )
    assert table.has_applied(Batch("till", 0))


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        table.overwrite(table.read().withColumn("amount", F.col("day").cast("string")))
    assert collect_rows(table.read(), "amount") == [(10,), (20,)]


def test_batch_append_is_idempotent_across_table_instances(warehouse, table):
    for _ in range(2):
        warehouse.table(SPEC).append(make_df(DDL, (MARCH, 1)), Batch("till", 0))
    table.append(make_df(DDL, (MARCH, 2)), Batch("other till", 0))
    assert collect_rows(table.read([str(MARCH)]), "amount") == [(1,), (2,)]


def test_additive_merge_upserts_without_rewriting_other_partitions(table):
    january_files = table.read([str(JANUARY)]).inputFiles()
    for _ in range(2):
        source = make_df(DDL, (FEBRUARY, 5), (MARCH, 7))
        merge_into(
            table, source, ["day"], additive_merge_rules("amount"), Batch("till", 0)
        )
    assert collect_rows(table.read()) == [(JANUARY, 10), (FEBRUARY, 25), (MARCH, 7)]
    assert table.read([str(JANUARY)]).inputFiles() == january_files


def test_null_keys_never_match(table):
    merge_into(
        table,
        make_df(DDL, (None, 1), (None, 2)),
        ["day"],
        additive_merge_rules("amount"),
    )
    merge_into(table, make_df(DDL, (None, 4)), ["day"], additive_merge_rules("amount"))
    assert collect_rows(table.read().filter("day IS NULL"), "amount") == [
        (1,),
        (2,),
        (4,),
    ]


def test_merge_rejects_duplicate_keys(table):
    with pytest.raises(DuplicateKeyError):
        merge_into(table, make_df(DDL, (MARCH, 1), (MARCH, 2)), ["day"])
    assert table.read().count() == 2


def test_delete_keeps_nulls_and_removes_empty_partition(table):
    table.append(make_df(DDL, (JANUARY, None), (JANUARY, 9)))
    delete_where(table, F.col("amount") >= 10)
    assert collect_rows(table.read()) == [(JANUARY, None), (JANUARY, 9)]
    assert table.partitions() == {str(JANUARY)}


def test_upsert_rewrites_only_files_with_matching_keys(folder):
    ddl = "id bigint, note string"
    table = Table(folder, TableSpec("notes", ddl, partition_by=by_id_block("id")))
    table.append(make_df(ddl, (2, "c"), (2, "c"), (None, "e"), (2**30, "far")))
    untouched_files = set(table.read().inputFiles())
    table.append(make_df(ddl, (1, "a"), (1, "b"), (3, "d")).coalesce(1))
    for note in ("new", "replayed"):
        upsert_into(
            table,
            make_df(ddl, (1, note), (-(2**63), note)),
            "id",
            batch=Batch("till", 0),
        )
    notes = [note for _, note in collect_rows(table.read())]
    assert notes == ["e", "new", "new", "c", "c", "d", "far"]
    assert untouched_files < set(table.read().inputFiles())


def test_versioned_pointer_returns_latest_value(folder):
    pointer = VersionedPointer(folder / "pointer")
    assert pointer.get() is None
    for value in range(10):
        pointer.set(value)
        assert pointer.get() == value


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(str(create_scratch_folder(spark)).removeprefix("file:")).is_relative_to(
        checkpoint_dir
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
