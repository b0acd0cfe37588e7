"""The warehouse: zones in Spark's catalog that hold the tables, views and SQL functions."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillwind.session import run_concurrently
from tillwind.sources.datasets import SOURCE_TABLES, read_table
from tillwind.sources.paths import SharedPath, create_scratch_folder, unique_name
from tillwind.sources.tables import Table, TableSpec, register_external_table

# Zones for raw data, derived models, the analyst-facing layer and the weather vendor's tables.
ZONES = ("raw_pos", "raw_customer", "harmonized", "analytics", "weather")


class NotSetUpError(LookupError):
    """Raised when a job requires a table or stream that does not exist in the warehouse."""


def to_identifier(text: str) -> str:
    """Sanitize text, such as a city name, for use within a catalog identifier."""
    normalized = re.sub(r"\W+", "_", text.strip().lower())
    return "".join(c if c.isascii() else f"u{ord(c):04x}" for c in normalized)


class Warehouse:
    """Maps each zone to a catalog schema named `<prefix><zone>` and a directory under `root`.

    Missing zones are created on initialization. Prefixes let multiple warehouses share one
    catalog.
    """

    def __init__(self, root: SharedPath, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a prefix has only letters, digits and underscores, not {prefix!r}"
            )
        self.spark = root.spark
        self.root = root
        self.prefix = prefix
        self._copies: set[str] = set()
        for zone in ZONES:
            statement = f"CREATE SCHEMA IF NOT EXISTS {prefix}{zone} LOCATION :folder"
            self.sql(statement, folder=str(root / zone))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for one run, isolated from any persistent warehouse."""
        return cls(create_scratch_folder(spark), f"run_{unique_name()}_")

    def link(self, data_dir: str, *table_names: str) -> Warehouse:
        """Register tables from `data_dir` as external tables in their zones, without copying."""
        folder = SharedPath.of(self.spark, data_dir)
        for name in table_names:
            spec = SOURCE_TABLES[name]
            register_external_table(
                self.name(f"{spec.zone}.{spec.name}"), spec, folder / f"{name}.parquet"
            )
        return self

    def name(self, qualified_name: str) -> str:
        """Return the catalog name for a zone-qualified name such as `harmonized.orders_v`."""
        return self.prefix + qualified_name

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table stored in the warehouse."""
        return Table(self.root / spec.zone, spec, self.name(f"{spec.zone}.{spec.name}"))

    def raw_table(self, spec: TableSpec) -> Table:
        """Return a stored source table with hidden lineage columns for the staged file and part."""
        lineage = {"file_path": "NULL", "part_no": "NULL"}
        ddl = f"{spec.ddl}, file_path string, part_no int"
        lengths = {} if spec.name in self._copies else spec.lengths
        return self.table(
            replace(spec, ddl=ddl, defaults=lineage, hidden=lineage, lengths=lengths)
        )

    def copy_in(self, data_dir: str, *table_names: str) -> Warehouse:
        """Create writable copies of tables from `data_dir`.

        As in the source data, string columns have no length limits.
        """

        def copy_table(name: str) -> None:
            self._copies.add(SOURCE_TABLES[name].name)
            self.raw_table(SOURCE_TABLES[name]).overwrite(
                read_table(self.spark, data_dir, name)
            )

        run_concurrently(self.spark, copy_table, table_names)
        return self

    def read(self, qualified_name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.name(qualified_name))

    def refresh(self, *specs: TableSpec) -> None:
        """Refresh the given source tables to pick up writes from other sessions."""
        for table in map(self.raw_table, specs):
            if table.exists():
                table.register()
            else:
                self.spark.catalog.refreshTable(table.catalog_name)

    def qualify(self, sql: str) -> str:
        """Replace zone placeholders such as `{raw_pos}` with their catalog schema names."""
        return sql.format(**{zone: self.prefix + zone for zone in ZONES})

    def sql(self, statement: str, **params: object) -> DataFrame:
        """Run SQL with zone placeholders (see `qualify`) and `:name` parameter markers."""
        return self.spark.sql(self.qualify(statement), params or None)

    def publish_view(
        self, name: str, comment: str, query: str, **params: object
    ) -> None:
        """Create or replace a view with a comment. `query` and `params` work as in `sql`."""
        statement = (
            f"CREATE OR REPLACE VIEW {self.name(name)} COMMENT :comment AS {query}"
        )
        self.sql(statement, comment=comment, **params)
