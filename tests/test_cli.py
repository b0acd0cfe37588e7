import pytest

from tests.compare import assert_matches_sql, collect_rows
from tillwind.cli import main
from tillwind.plans.ingest.raw_zone import unpack_stage
from tillwind.plans.summary.dashboard import stage_to_dashboard
from tillwind.sources.paths import unique_name
from tillwind.sources.schemas import RAW_TABLES


def test_queries_can_be_listed_and_run(small_data, capsys):
    main(["list"])
    assert "daily_sales_gap_filled" in capsys.readouterr().out
    main(["run", "daily_sales_gap_filled", "--data", small_data])
    assert "2022-02-28" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query is named"):
        main(["run", "nothing", "--data", small_data])


def test_purge_requires_threshold(tmp_path):
    with pytest.raises(SystemExit):
        main(["purge", "--warehouse", str(tmp_path)])


def test_warehouse_lifecycle_from_initial_load_to_purge(
    spark, small_data, tmp_path, crash
):
    def run_cli(*args: str):
        """Run a command with a unique catalog prefix to simulate a fresh session."""
        run_id = unique_name()
        warehouse_args = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--prefix",
            f"cli_{run_id}_",
        ]
        main([*args, *warehouse_args, "--output", str(tmp_path / run_id)])
        return (
            spark.read.parquet(str(tmp_path / run_id))
            if (tmp_path / run_id).exists()
            else None
        )

    stage_args = ("--stage", str(unpack_stage(spark, small_data, *RAW_TABLES).root))
    weather_args = ("--weather", small_data)
    assert run_cli("ingest", *stage_args).count() == 8
    with crash(20):
        run_cli("flow", *stage_args, *weather_args)
    assert_matches_sql(
        run_cli("flow", *stage_args, *weather_args), stage_to_dashboard, small_data
    )
    assert run_cli("backfill", *weather_args).count() == 5

    run_cli(
        "copy-orders",
        "--count",
        "100",
        "--offset",
        "1000000000",
        "--clock",
        "2022-03-08",
    )
    assert all(
        record_count >= 100 for _, record_count in collect_rows(run_cli("backlog"))
    )
    new_day_filter = "date = '2022-03-08' AND city_name = 'Hamburg'"
    assert (
        run_cli("refresh", *weather_args)
        .filter(f"{new_day_filter} AND daily_sales > 0")
        .count()
        == 1
    )
    assert collect_rows(run_cli("backlog"), "records") == [(0,), (0,)]
    assert collect_rows(run_cli("history"), "run_no", "state") == [(1, "succeeded")]
    assert run_cli("series").filter(new_day_filter).count() == 4

    audit_df = run_cli("purge", "--threshold", "1000000000")
    assert (
        audit_df.filter(
            "rows_deleted >= 100 AND simulated_records_remaining = 0"
        ).count()
        == 2
    )
