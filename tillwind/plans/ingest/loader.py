"""Load CSV records into a typed table, quarantine bad records and log each file's load status."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwind.sources.csv_records import CsvFormat, parse_records
from tillwind.sources.paths import SharedPath
from tillwind.sources.schemas import ORDER_DETAIL, ORDER_HEADER
from tillwind.sources.stage import FILE_PART_KEYS, Stage
from tillwind.sources.tables import Batch, Table, TableSpec, list_partitions
from tillwind.sources.warehouse import Warehouse
from tillwind.streaming.consumers import MicroBatchJob
from tillwind.streaming.feed import OrderStreams

QUARANTINE = TableSpec(
    "rejects",
    """file_path string, part_no int, staged_at timestamp, reason string, column_name string,
    record_text string""",
)

LOAD_HISTORY = TableSpec(
    "loads",
    """file_path string, part_no int, table_name string, staged_at timestamp, run_no int,
    status string, records bigint, rows_loaded bigint, rows_rejected bigint""",
)

# The `run_no` of full loads. Incremental runs are numbered from 1.
BULK_RUN = 0

_SINGLE_LOAD_KEY = "1"


class BadRecordsError(ValueError):
    """Raised when a strict load is rejected in full because it contains a bad record."""


class Loader:
    """Loads one raw table and maintains its `<table>_rejects` and `<table>_loads` tables."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        file_format: CsvFormat = CsvFormat(),
    ):
        def get_audit_table(base: TableSpec) -> Table:
            return warehouse.table(
                replace(base, zone=spec.zone, name=f"{spec.name}_{base.name}")
            )

        self.spec = spec
        self.table = warehouse.raw_table(spec)
        self.quarantine = get_audit_table(QUARANTINE)
        self.history = get_audit_table(LOAD_HISTORY)
        self._file_format = file_format
        self._streams = OrderStreams(warehouse)

    def reset(self) -> None:
        """Recreate the target, quarantine and load history tables as empty tables."""
        for table in (self.table, self.quarantine, self.history):
            table.create()

    def loaded_files(self) -> DataFrame:
        return self.history.read().filter("status = 'loaded'").select(FILE_PART_KEYS)

    def load(
        self, records: DataFrame, run_no: int = BULK_RUN, batch: Batch | None = None
    ) -> None:
        """Append valid records without deduplicating them, and quarantine invalid ones.

        A `batch` is loaded at most once. Its orders are also published to the order streams if
        those are open.
        """
        draft_dir = self._sort_out(records, _SINGLE_LOAD_KEY)
        history_dir = self._draft_outcomes(draft_dir, F.lit(False), run_no)
        valid_dir, invalid_dir = (
            draft_dir / f"is_good={is_good}/load={_SINGLE_LOAD_KEY}"
            for is_good in ("true", "false")
        )
        feed = self._streams.current() if batch else None
        if feed and self.spec in (ORDER_HEADER, ORDER_DETAIL):
            inserts = {self.spec.name: self.table.read_folder(valid_dir)}
            feed.deliver(feed.draft_inserts(inserts, batch.name))
        self.quarantine.commit(invalid_dir, batch=batch)
        self.table.commit(valid_dir, batch=batch)
        self.history.commit(history_dir, batch=batch)

    def load_strictly(
        self, records: DataFrame, load_key: str = _SINGLE_LOAD_KEY
    ) -> None:
        """Append each load in full, or reject it entirely if it contains a bad record.

        Records are grouped into loads by `load_key`, a SQL expression over `staged_at`.
        Raises `BadRecordsError` if any load failed, after committing the successful ones.
        """
        draft_dir = self._sort_out(records, load_key)
        failed = list_partitions(draft_dir / "is_good=false", "load")
        succeeded = list_partitions(draft_dir / "is_good=true", "load") - failed
        history_dir = self._draft_outcomes(
            draft_dir, F.expr(f"string({load_key})").isin(failed), BULK_RUN
        )
        for load_id in failed:
            self.quarantine.commit(draft_dir / f"is_good=false/load={load_id}")
        for load_id in succeeded:
            self.table.commit(draft_dir / f"is_good=true/load={load_id}")
        self.history.commit(history_dir)
        if failed:
            summary = f"{len(failed)} of {len(failed | succeeded)}"
            raise BadRecordsError(
                f"{summary} loads failed; see {self.quarantine.catalog_name}"
            )

    def _sort_out(self, records: DataFrame, load_key: str) -> SharedPath:
        """Write a draft partitioned by validity and load in one job, parsing the text only once."""
        draft_dir = self.table.new_draft()
        parse_records(records, self.spec, self._file_format).selectExpr(
            *self.spec.columns,
            *FILE_PART_KEYS,
            "staged_at",
            "reason",
            "column_name",
            "IF(reason IS NULL, NULL, record_text) AS record_text",
            "reason IS NULL AS is_good",
            f"{load_key} AS load",
            f"IF(reason IS NULL, {self.spec.partition}, {QUARANTINE.partition}) AS part",
        ).write.partitionBy("is_good", "load", "part").parquet(str(draft_dir))
        return draft_dir

    def _draft_outcomes(
        self, draft_dir: SharedPath, is_failed: Column, run_no: int
    ) -> SharedPath:
        return self.history.draft(
            self.quarantine.read_folder(draft_dir)
            .groupBy(*FILE_PART_KEYS, is_failed.alias("failed"))
            .agg(
                F.expr("min(staged_at) AS staged_at"),
                F.expr("count(*) AS records"),
                F.expr("count(reason) AS rows_rejected"),
            )
            .selectExpr(
                "*",
                f"'{self.spec.name}' AS table_name",
                f"{run_no} AS run_no",
                "IF(failed, 'failed', 'loaded') AS status",
                "IF(failed, 0, records - rows_rejected) AS rows_loaded",
            )
        )


def reload(stage: Stage, warehouse: Warehouse, spec: TableSpec) -> Loader:
    """Run a full refresh: reset a dataset's tables and load all of its staged files."""
    loader = Loader(warehouse, spec, stage.file_format)
    loader.reset()
    loader.load(stage.records(spec))
    return loader


class IncrementalFileLoader(MicroBatchJob):
    """Loads a dataset's files as they land in the stage, each file and part exactly once."""

    def __init__(
        self, stage: Stage, warehouse: Warehouse, spec: TableSpec, run_no: int = 1
    ):
        self.loader = Loader(warehouse, spec, stage.file_format)
        super().__init__(stage.stream(spec), self.loader.history.folder / "_new_files")
        self._stage = stage
        self._run_no = run_no

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # The checkpoint only tracks this stream's files, so exclude those ingested by other loads.
        records = self._stage.without_headers(batch_df)
        new_records = records.join(
            self.loader.loaded_files(), FILE_PART_KEYS, "left_anti"
        )
        self.loader.load(new_records, run_no=self._run_no, batch=batch)
