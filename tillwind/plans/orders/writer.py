"""Append orders while keeping headers, lines and change streams eventually consistent."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwind.sources.paths import VersionedPointer, SharedPath
from tillwind.sources.schemas import ORDER_DETAIL, ORDER_HEADER
from tillwind.sources.warehouse import Warehouse
from tillwind.streaming.feed import OrderStreams


class Orders(NamedTuple):
    headers: DataFrame
    lines: DataFrame


class OrderWriter:
    """Appends to a warehouse's order tables and to its change streams, if they are open.

    All rows are staged before any are committed, so `recover` can finish an interrupted append.
    """

    def __init__(self, warehouse: Warehouse):
        self.headers = warehouse.raw_table(ORDER_HEADER)
        self.lines = warehouse.raw_table(ORDER_DETAIL)
        self._streams = OrderStreams(warehouse)
        self._unfinished = VersionedPointer(warehouse.root / "_unfinished_write")

    def insert(self, orders: Orders) -> Orders:
        """Append headers and lines as one batch and return them as read back from storage."""
        self.recover()
        tables = (self.headers, self.lines)
        staged = [table.draft(df) for table, df in zip(tables, orders)]
        files = [path.files_in(*path.children()) for path in staged]
        inserts = {
            table.spec.name: table.read_folder(path)
            for table, path in zip(tables, staged)
        }
        feed = self._streams.current()
        self._unfinished.set(
            [*map(str, staged), feed.draft_inserts(inserts) if feed else None]
        )
        self.recover()
        return Orders(*(table.read_files(names) for table, names in zip(tables, files)))

    def recover(self) -> None:
        """Commit the pending append, if there is one."""
        if pending_write := self._unfinished.get():
            headers_path, lines_path, staged_changes = pending_write
            # Commit lines first: they are not visible in any model until their header exists.
            for table, path in ((self.lines, lines_path), (self.headers, headers_path)):
                table.commit(SharedPath.of(table.spark, path))
            if staged_changes and (feed := self._streams.current()):
                feed.deliver(staged_changes)
            self._unfinished.set(None)
