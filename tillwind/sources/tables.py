"""Typed Parquet tables with an idempotent commit protocol.

Each table is a Parquet directory that supports regular SQL reads and inserts. Plain Parquet has no
MERGE or DELETE, and micro-batches may be replayed, so jobs write changes to a draft directory next
to the table and commit them by renaming. After a crash, the next writer completes the renames. Each
table supports one writer at a time, and readers may see a partially applied commit.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwind.sources.paths import SharedPath, unique_name

# A row's source file, as the relative path that `Table.read_files` and `Table.commit` expect.
SOURCE_FILE_EXPR = (
    "url_decode(regexp_extract(input_file_name(), '((?:part=[^/]+/)?[^/]+)$'))"
)

ID_BLOCK_WIDTH = 2**24
ID_BLOCKS = 64


def by_month(column: str) -> str:
    """Partition by the calendar month of a date or timezone-naive timestamp."""
    return f"trunc(to_date({column}), 'month')"


def by_utc_day(column: str) -> str:
    """Partition by a timestamp's UTC day, expressed as days since the Unix epoch."""
    return f"floor(unix_seconds({column}) / 86400)"


def by_id_block(column: str) -> str:
    """Partition by ID range, co-locating nearby IDs while capping the number of partitions."""
    return f"pmod({column} div {ID_BLOCK_WIDTH}, {ID_BLOCKS})"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partitioning and constraints. All expressions are Spark SQL.

    `lengths` are maximum string lengths, enforced on every write. `defaults` fill columns that a
    write omits. `checks` are additional constraints on values loaded from files. `hidden` columns
    hold internal job metadata: they are not visible to SQL, and SQL inserts leave them null.
    """

    name: str
    ddl: str
    zone: str | None = None
    partition_by: str = "'all'"
    checks: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    lengths: Mapping[str, int] = field(default_factory=dict)
    hidden: Collection[str] = ()

    @cached_property
    def types(self) -> dict[str, str]:
        return {f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.ddl)}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def partition(self) -> str:
        """The SQL expression for a row's partition value."""
        return f"coalesce(CAST({self.partition_by} AS string), 'none')"

    @property
    def declaration(self) -> str:
        """The column definitions for a CREATE TABLE statement."""
        dtypes = self.types | {
            name: f"varchar({limit})" for name, limit in self.lengths.items()
        }
        return ", ".join(
            (
                f"{c} {dtype} DEFAULT {self.defaults[c]}"
                if c in self.defaults
                else f"{c} {dtype}"
            )
            for c, dtype in dtypes.items()
            if c not in self.hidden
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select columns by name and cast them to the table schema. Overlong strings fail."""
        input_cols = set(df.columns)
        defaults = {
            name: expr for name, expr in self.defaults.items() if name not in input_cols
        }
        exprs = {
            c: f"CAST({defaults.get(c, c)} AS {dtype})"
            for c, dtype in self.types.items()
        }
        for c, limit in self.lengths.items():
            error_expr = f"raise_error('{self.name}.{c} exceeds its length of {limit}')"
            exprs[c] = f"IF(length({exprs[c]}) > {limit}, {error_expr}, {exprs[c]})"
        return df.selectExpr(*(f"{expr} AS {c}" for c, expr in exprs.items()))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
        null_cols = ", ".join(
            f"CAST(NULL AS {dtype}) AS {c}" for c, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {null_cols} WHERE false")

    def scan(self, spark: SparkSession, paths: Collection[SharedPath]) -> DataFrame:
        """Read the Parquet files under `paths` with this schema. `paths` may be empty."""
        if not paths:
            return self.empty(spark)
        return spark.read.schema(self.ddl).parquet(
            *map(str, paths), recursiveFileLookup=True
        )


class Batch(NamedTuple):
    """Identifies one unit of work, such as a streaming micro-batch."""

    writer: str
    number: int

    @property
    def name(self) -> str:
        return f"{hashlib.sha256(self.writer.encode()).hexdigest()[:16]}-{self.number}"


def list_partitions(folder: SharedPath, column: str = "part") -> set[str]:
    """Return the values of a partition column that have a subdirectory under `folder`."""
    prefix = f"{column}="
    return {
        unquote(name[len(prefix) :])
        for name in folder.children()
        if name.startswith(prefix)
    }


class Table:
    """A table defined by `spec`, stored under `parent` and optionally registered as `catalog_name`.

    Jobs write each partition to a subdirectory of `location`. SQL inserts write unpartitioned files
    directly under `location`, and the next rewrite of any partition moves those rows into their
    partitions. Replaced files are archived in `done`.
    """

    def __init__(
        self, parent: SharedPath, spec: TableSpec, catalog_name: str | None = None
    ):
        self.spark = parent.spark
        self.spec = spec
        self.catalog_name = catalog_name
        self.folder = parent / spec.name
        self.location = self.folder / "rows"
        self._pending = self.folder / "pending"
        self._done = self.folder / "done"

    def exists(self) -> bool:
        return self.location.exists()

    def create(self) -> None:
        """Create an empty table, replacing any existing data and schema."""
        self.drop()
        self.location.make_folder()
        self.register()

    def drop(self) -> None:
        """Drop the table if it exists, archiving its data files."""
        self.recover()
        if self.catalog_name:
            drop_external_table(self.spark, self.catalog_name)
        if self.exists():
            self.location.move_to(self._done / unique_name() / "_replaced")

    def register(self) -> None:
        """If the table exists, register or refresh it in this session's catalog."""
        if not (self.catalog_name and self.exists()):
            return
        if self.spark.catalog.tableExists(self.catalog_name):
            self.spark.catalog.refreshTable(self.catalog_name)
        else:
            statement = f"""CREATE TABLE {self.catalog_name} ({self.spec.declaration})
                USING parquet OPTIONS (recursiveFileLookup true) LOCATION :location"""
            self.spark.sql(statement, {"location": str(self.location)})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or given partitions, valid until its files are replaced."""
        if partitions is None:
            return self.read_folder(self.location)
        partition_dirs, unpartitioned = self._entries(partitions)
        df = self.read_files(partition_dirs + unpartitioned)
        return (
            df.filter(F.expr(self.spec.partition).isin(*partitions))
            if unpartitioned
            else df
        )

    def read_files(self, names: Iterable[str]) -> DataFrame:
        return self.spec.scan(self.spark, [self.location / name for name in names])

    def read_folder(self, folder: SharedPath) -> DataFrame:
        """Read a draft directory, or any other directory with the table's schema."""
        return self.spec.scan(self.spark, [folder] if folder.exists() else [])

    def partitions(self) -> set[str]:
        names = list_partitions(self.location)
        return {name for name in names if (self.location / f"part={name}").children()}

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in `df`."""
        return [
            row[0] for row in df.selectExpr(self.spec.partition).distinct().collect()
        ]

    def has_applied(self, batch: Batch | None) -> bool:
        """Check if `batch` is committed. Runs recovery, so only the table's writer may call it."""
        self.recover()
        return batch is not None and (self._done / batch.name).exists()

    def insert(self, df: DataFrame) -> None:
        """Add rows with a plain SQL INSERT, so Spark applies the defaults and length limits."""
        columns = ", ".join(df.columns)
        self.spark.sql(
            f"INSERT INTO {self.catalog_name} ({columns}) TABLE {{rows}}", rows=df
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows unless `batch` is already committed."""
        if not self.has_applied(batch):
            self.commit(self.draft(df), batch=batch)

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite all rows unless `batch` is already committed. `df` may read from this table."""
        if not self.has_applied(batch):
            self.commit(self.draft(df), self.location.children(), batch)

    def overwrite_partitions(
        self, df: DataFrame, partitions: Collection[str], batch: Batch | None = None
    ) -> None:
        """Like `overwrite`, but replace only the rows in `partitions`."""
        if self.has_applied(batch):
            return
        partition_dirs, unpartitioned = self._entries(partitions)
        if unpartitioned:
            retained_df = self.read_files(unpartitioned).filter(
                ~F.expr(self.spec.partition).isin(*partitions)
            )
            df = self.spec.conform(df).union(retained_df)
        self.commit(
            self.draft(df, in_few_files=True), partition_dirs + unpartitioned, batch
        )

    def compact(self, partitions: Collection[str]) -> None:
        """Compact the small files that appends leave in the given partitions."""
        self.recover()
        self.overwrite_partitions(self.read(partitions), partitions)

    def new_draft(self) -> SharedPath:
        return self.folder / "drafts" / unique_name()

    def draft(self, df: DataFrame, in_few_files: bool = False) -> SharedPath:
        """Write `df` to a new draft directory, which is invisible to readers until committed."""
        output_df = self.spec.conform(df).selectExpr(
            "*", f"{self.spec.partition} AS part"
        )
        if in_few_files:
            output_df = output_df.hint("rebalance", "part")
        draft_dir = self.new_draft()
        output_df.write.partitionBy("part").parquet(str(draft_dir))
        return draft_dir

    def commit(
        self,
        draft_dir: SharedPath,
        replaced_paths: Iterable[str] = (),
        batch: Batch | None = None,
    ) -> None:
        """Commit a draft in place of `replaced_paths`, unless it or `batch` is already committed.

        A single rename is the commit point; `recover` then moves the files into place.
        """
        if self.has_applied(batch) or not draft_dir.exists():
            return
        if not self.exists():
            self.create()
        manifest = {
            "name": batch.name if batch else unique_name(),
            "replacing": list(replaced_paths),
        }
        (draft_dir / "_note").write_text(json.dumps(manifest))
        draft_dir.move_to(self._pending)
        self.recover()

    def recover(self) -> None:
        """Finish applying the pending commit, if any."""
        if not self._pending.exists():
            return
        manifest = json.loads((self._pending / "_note").read_text())
        for name in manifest["replacing"]:
            if not (archive_path := self._pending / "_replaced" / name).exists():
                (self.location / name).move_to(archive_path)
        for partition_dir in self._pending.children():
            self._move_in(partition_dir, manifest["name"])
        self.register()
        self._pending.move_to(self._done / manifest["name"])

    def _move_in(self, partition_dir: str, commit_name: str) -> None:
        """Move one partition's pending files into the table, alongside any existing files.

        Drafts written by the same job share file names, so a name that collides is prefixed with
        the commit name.
        """
        source = self._pending / partition_dir
        target = self.location / partition_dir
        if not target.exists():
            source.move_to(target)
            return
        for name in source.children():
            target_name = f"{commit_name}-{name}" if (target / name).exists() else name
            (source / name).move_to(target / target_name)

    def _entries(self, partitions: Collection[str]) -> tuple[list[str], list[str]]:
        """Return the directories for `partitions` and the unpartitioned files from SQL inserts."""
        names = self.location.children()
        requested_dirs = {f"part={name}" for name in partitions}
        unpartitioned = [name for name in names if not name.startswith("part=")]
        return [
            name for name in names if unquote(name) in requested_dirs
        ], unpartitioned


def register_external_table(name: str, spec: TableSpec, location: SharedPath) -> None:
    """Register Parquet files as the external table `name`. The catalog never owns the files."""
    drop_external_table(location.spark, name)
    statement = f"CREATE TABLE {name} ({spec.ddl}) USING parquet LOCATION :location"
    location.spark.sql(statement, {"location": str(location)})


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog if it exists."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is someone else's: dropping it could delete its files"
            )
        spark.sql(f"DROP TABLE {name}")
