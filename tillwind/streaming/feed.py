"""Feeds: append-only folders of Parquet files, such as the CDC streams of the order tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwind.operators.frames import union_by_name
from tillwind.sources.datasets import file_stream_reader
from tillwind.sources.paths import VersionedPointer, SharedPath, unique_name
from tillwind.sources.schemas import ORDER_CHANGES
from tillwind.sources.tables import TableSpec
from tillwind.sources.warehouse import NotSetUpError, Warehouse
from tillwind.streaming.consumers import find_active_queries

IS_HEADER = "source_table = 'order_header'"
IS_LINE = "source_table = 'order_detail'"
# An update's post-image is also recorded as an INSERT, but is not a new row.
IS_NEW = "change_action = 'INSERT' AND NOT is_update"


def filter_new_headers(changes: DataFrame) -> DataFrame:
    return changes.filter(f"{IS_HEADER} AND {IS_NEW}")


def new_lines(changes: DataFrame) -> DataFrame:
    return changes.filter(f"{IS_LINE} AND {IS_NEW}")


class Feed:
    """An append-only sequence of atomically published deliveries, numbered from 1.

    `clock` is the name of the ingestion timestamp column. Concurrent writers are not supported.
    """

    def __init__(self, folder: SharedPath, spec: TableSpec, clock: str):
        self.spark = folder.spark
        self.folder = folder
        self._spec = spec
        self._clock = clock
        self._drafts = folder / "drafts"
        self._deliveries = folder / "deliveries"
        self._deliveries.make_folder()

    def last_delivery(self) -> int:
        return self._deliveries.last_number("delivery=")

    def publish(self, df: DataFrame) -> None:
        """Publish `df` as the next delivery, unless it is empty."""
        self.deliver(self.draft(df))

    def publish_in_steps(self, df: DataFrame, *cutoffs: datetime) -> Iterator[None]:
        """Replay `df`, publishing the rows before the next cutoff on each iteration.

        The last iteration publishes the remaining rows. The input is scanned only once.
        """
        step_index = sum(
            ((F.col(self._clock) >= cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
        )
        name = self._write(df, step_index)
        for step in range(len(cutoffs) + 1):
            self.deliver(name, step)
            yield

    def draft(self, df: DataFrame, name: str | None = None) -> str:
        """Stage `df` without exposing it to consumers, and return the draft name for `deliver`.

        The write is skipped if `name` has already been used.
        """
        name = name or unique_name()
        if not (self._drafts / name).exists():
            (self._drafts / self._write(df, F.lit(0))).move_to(self._drafts / name)
        return name

    def deliver(self, draft_name: str, step: int = 0) -> None:
        """Publish a staged draft as the next delivery. No-op if it is already published."""
        if (staged_path := self._drafts / draft_name / f"step={step}").exists():
            staged_path.move_to(
                self._deliveries / f"delivery={self.last_delivery() + 1}"
            )

    def files(self, after: int = 0, until: int | None = None) -> list[str]:
        """List the files in deliveries (`after`, `until`], as named in the stream's `file` column."""
        numbers = range(
            after + 1, (self.last_delivery() if until is None else until) + 1
        )
        return self._deliveries.files_in(*(f"delivery={number}" for number in numbers))

    def read(self, files: Iterable[str] | None = None) -> DataFrame:
        """Read the given files (all by default) without advancing any consumer's offset."""
        paths = (
            [self._deliveries]
            if files is None
            else [self._deliveries / f for f in files]
        )
        return self._spec.scan(self.spark, paths)

    def stream(self) -> DataFrame:
        """Return the feed as a streaming DataFrame with added `delivery` and `file` columns."""
        reader = file_stream_reader(self.spark).schema(
            f"{self._spec.ddl}, delivery bigint"
        )
        file_expr = "concat('delivery=', delivery, '/', _metadata.file_name) AS file"
        return reader.parquet(str(self._deliveries)).selectExpr("*", file_expr)

    def _write(self, df: DataFrame, step: Column) -> str:
        name = unique_name()
        staged_df = self._spec.conform(df).withColumn("step", step)
        staged_df.write.partitionBy("step").parquet(str(self._drafts / name))
        return name


class ChangeFeed(Feed):
    """CDC feed for both order tables, using the `order_changes` schema."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder, ORDER_CHANGES, "ingested_at")

    def draft_inserts(
        self, rows_by_table: Mapping[str, DataFrame], name: str | None = None
    ) -> str:
        """Stage each order table's inserted rows as the next load. Change ids are not contiguous."""
        last_change_id, last_load_id = self._last_ids()
        inserts = (
            df.withColumn("source_table", F.lit(table))
            for table, df in rows_by_table.items()
        )
        changes = union_by_name(
            [ORDER_CHANGES.empty(self.spark), *inserts]
        ).withColumns(
            {
                "change_id": F.monotonically_increasing_id() + (last_change_id + 1),
                "load_id": F.lit(last_load_id + 1),
                "ingested_at": F.current_timestamp(),
                "change_action": F.lit("INSERT"),
                "is_update": F.lit(False),
            }
        )
        return self.draft(changes, name)

    def _last_ids(self) -> tuple[int, int]:
        """Return the latest delivery's max `change_id` and `load_id`, or zeros for an empty feed."""
        latest = self.read(self.files(after=self.last_delivery() - 1))
        return latest.selectExpr(
            "ifnull(max(change_id), 0)", "ifnull(max(load_id), 0)"
        ).first()


class OrderStreams:
    """Manages the active change feed, if any, for a warehouse's order tables."""

    def __init__(self, warehouse: Warehouse):
        self._folder = warehouse.root / "streams"
        self._pointer = VersionedPointer(self._folder / "_current")

    def current(self) -> ChangeFeed | None:
        name = self._pointer.get()
        return ChangeFeed(self._folder / name) if name else None

    def required(self) -> ChangeFeed:
        """Return the current feed, or raise `NotSetUpError` if none is open."""
        if feed := self.current():
            return feed
        raise NotSetUpError(f"no order streams are open in {self._folder}")

    def open(self) -> ChangeFeed:
        """Create an empty feed for both streams, replacing any existing one."""
        self.drop()
        name = unique_name()
        self._pointer.set(name)
        return ChangeFeed(self._folder / name)

    def drop(self) -> None:
        """Stop this session's streaming queries on the feed and disable change capture."""
        if feed := self.current():
            for query in find_active_queries(feed.folder):
                query.stop()
            self._pointer.set(None)
