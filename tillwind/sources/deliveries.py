"""Unpack a delivery from a `stage_records` table into staged files."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwind.sources.paths import SharedPath, create_scratch_folder
from tillwind.sources.stage import (
    BYTE_ORDER_MARK,
    Stage,
    dataset_prefix,
    encode_stage_path,
)
from tillwind.sources.tables import TableSpec

RECORDS_PER_PART = 250_000

_FILE_ID = "xxhash64(file_path) AS file"


class StageDelivery:
    """Delivers the files of the given datasets to a new stage.

    Spark writes the files to a scratch folder, one task per part, and `land` renames them into
    place, so a loader never reads a partially written file.
    """

    def __init__(
        self,
        records: DataFrame,
        specs: Iterable[TableSpec],
        part_size: int = RECORDS_PER_PART,
    ):
        dataset_predicate = " OR ".join(
            f"startswith(file_path, '{dataset_prefix(spec)}')" for spec in specs
        )
        part_records = records.filter(dataset_predicate).selectExpr(
            "*", _FILE_ID, f"greatest(record_no - 1, 0) div {part_size} AS part"
        )
        self._unpacked = _write_parts(part_records)
        self._waiting = _list_parts(part_records)
        root = create_scratch_folder(records.sparkSession)
        root.make_folder()
        self.stage = Stage(root)

    def land(self, before: datetime | None = None) -> Stage:
        """Move pending files into the stage. `before` is an optional, exclusive arrival cutoff."""
        cutoff_millis = before.timestamp() * 1000 if before else float("inf")
        ready_parts = [part for part in self._waiting if part.millis < cutoff_millis]
        self._waiting = [part for part in self._waiting if part.millis >= cutoff_millis]
        for file_path, file_id, part, arrival_millis in ready_parts:
            folder = self._unpacked / f"file={file_id}/part={part}"
            (part_file,) = (folder / name for name in folder.children())
            part_file.set_modified(arrival_millis)
            part_file.move_to(self.stage.root / encode_stage_path(file_path, part))
        return self.stage


def _write_parts(part_records: DataFrame) -> SharedPath:
    """Write each part's records, in order, to a single file under `file=<id>/part=<n>`.

    If a part's first record starts with a byte-order mark, another is prepended so that the record
    is read back intact.
    """
    folder = create_scratch_folder(part_records.sparkSession)
    text = F.col("record_text")
    is_first = (
        F.row_number().over(Window.partitionBy("file", "part").orderBy("record_no"))
        == 1
    )
    bom_prefix = F.when(is_first & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK)
    (
        part_records.select(
            "file", "part", "record_no", F.concat_ws("", bom_prefix, text).alias("line")
        )
        .sortWithinPartitions("file", "part", "record_no")
        .drop("record_no")
        .write.partitionBy("file", "part")
        .option("maxRecordsPerFile", 0)
        .text(str(folder), compression="none", lineSep="\n")
    )
    return folder


def _list_parts(part_records: DataFrame) -> list[Row]:
    """Collect one metadata row per part file: path, file ID, part number and arrival time."""
    arrival_millis = F.unix_millis(
        F.min("first_record").over(Window.partitionBy("file_path"))
    )
    return (
        part_records.groupBy("file_path", "part")
        .agg(F.min("staged_at").alias("first_record"))
        .select("file_path", F.expr(_FILE_ID), "part", arrival_millis.alias("millis"))
        .collect()
    )
