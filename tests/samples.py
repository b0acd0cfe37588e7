"""Helpers for building small test inputs. All rows, names and contact details are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwind.sources.datasets import SOURCE_TABLES

FEED_START = datetime(2022, 3, 7, tzinfo=timezone.utc)

# Minimal dimension rows needed to attribute an order from truck 1 at location 1 to Hamburg.
ONE_CITY = {
    "truck": [
        {
            "truck_id": 1,
            "primary_city": "Hamburg",
            "country": "Germany",
            "iso_country_code": "DE",
            "franchise_id": 1,
        }
    ],
    "franchise": [{"franchise_id": 1}],
    "truck_location": [{"location_id": 1}],
    "menu": [{"menu_item_id": 1}],
    "country": [{"country": "Germany", "iso_country": "DE", "city": "Hamburg"}],
    "postal_codes": [
        {"postal_code": c, "country": "DE", "city_name": "Hamburg"} for c in "12"
    ],
}

_NON_NULL_COLUMNS = {
    *(
        "change_id",
        "load_id",
        "ingested_at",
        "source_table",
        "change_action",
        "is_update",
    ),
    *("arrival_id", "arrived_at", "rate_id"),
}


def header(order_id, order_ts="2022-02-01 12:00:00", **overrides) -> dict:
    return {
        "order_id": order_id,
        "order_ts": order_ts,
        "truck_id": 1,
        "location_id": 1.0,
        **overrides,
    }


def line(order_id, price="1", **overrides) -> dict:
    return {"order_id": order_id, "price": price, "menu_item_id": 1, **overrides}


def weather_reading(
    day, temperature_f=None, precipitation_in=None, wind=None, **overrides
) -> dict:
    return {
        "postal_code": "1",
        "country": "DE",
        "city_name": "Hamburg",
        "date_valid_std": day,
        "avg_temperature_air_2m_f": temperature_f,
        "tot_precipitation_in": precipitation_in,
        "max_wind_speed_100m_mph": wind,
        **overrides,
    }


def change_record(change_id, row, hours=0.0, action="INSERT", is_update=False) -> dict:
    """Build a CDC record ingested `hours` after `FEED_START`, inferring the source table from `row`."""
    return {
        "change_id": change_id,
        "load_id": change_id,
        "ingested_at": FEED_START + timedelta(hours=hours),
        "source_table": "order_detail" if "price" in row else "order_header",
        "change_action": action,
        "is_update": is_update,
        **row,
    }


# Late-arriving data: order 1's line is ingested an hour after its header but arrives after much newer orders.
OUT_OF_ORDER_BATCHES = [
    [change_record(1, header(1), 0)],
    [change_record(3, header(2), 144), change_record(4, line(2, "4"), 144)],
    [change_record(5, header(3), 145), change_record(6, line(3, "6"), 145)],
    [change_record(2, line(1, "7"), 1)],
]


def arrow_table(ddl: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples, casting values to the schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    columns = [
        pa.array([row.get(field.name) for row in rows]).cast(field.type)
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def make_df(ddl: str, *rows) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(ddl, list(rows)), ddl)


def source(name: str, *rows) -> DataFrame:
    """Build a DataFrame with the schema of the named source table."""
    return make_df(SOURCE_TABLES[name].ddl, *rows)


def write_data_dir(path: Path, **tables: list) -> str:
    """Write all source tables to `path` as Parquet. Tables not provided are written empty."""
    for name, spec in SOURCE_TABLES.items():
        pq.write_table(
            arrow_table(spec.ddl, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def write_stage(root: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")


def write_dirty_copy(data_dir: str, target_dir: Path) -> str:
    """Copy a data directory, injecting nulls, edge-case doubles, duplicate rows and duplicate keys."""
    rng = random.Random(7)

    def maybe_corrupt(name: str, value: object) -> object:
        if name in _NON_NULL_COLUMNS or rng.random() > 0.01:
            return value
        if isinstance(value, float):
            return rng.choice([None, float("nan"), float("inf"), value + 0.5])
        return None

    for name in SOURCE_TABLES:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        rows = table.to_pylist()
        if name not in (
            "order_changes",
            "stage_records",
            "exchange_rates",
            "weather_arrivals",
        ):
            rows += rng.sample(rows, len(rows) // 20 + 1)
        if name != "stage_records":
            rows = [
                {column: maybe_corrupt(column, value) for column, value in row.items()}
                for row in rows
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
