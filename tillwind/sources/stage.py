"""The stage: a landing directory for CSV files, with each dataset under `<zone>/<table>/`.

A file is identified by its path relative to the stage, and its modification time is used as its
arrival time. A large file may be split on record boundaries into `NAME`, `NAME.part-00001`,
`NAME.part-00002`, etc. All parts are reported as the logical file `NAME`, but may arrive and be
loaded independently. A leading byte-order mark (BOM) is stripped.
"""

import re
from textwrap import wrap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwind.sources.csv_records import CsvFormat, literal_pattern
from tillwind.sources.datasets import file_stream_reader
from tillwind.sources.paths import SharedPath
from tillwind.sources.tables import TableSpec

BYTE_ORDER_MARK = "\ufeff"

# Columns that uniquely identify a physical file.
FILE_PART_KEYS = ["file_path", "part_no"]

_EMPTY_RECORDS_SPEC = TableSpec(
    "records",
    "file_path string, part_no int, split_start bigint, staged_at timestamp, record_text string",
)

# Paths that don't match could escape the stage, be ignored by Spark or be read as compressed files.
_PLAIN_PATH_PATTERN = re.compile(
    r"(?:[a-z0-9][\w=-]{0,99}/)+[a-z0-9][\w-]{0,99}\.csv", re.ASCII
)

_PART_SUFFIX_PATTERN = "[.]part-([0-9]{1,9})$"
_DECODED_PATH_EXPR = """
    CASE WHEN endswith(path, '~') AND path RLIKE '^[^/]+/[^/]+/~/[0-9a-f/]+~$'
         THEN string(unhex(replace(split_part(path, '~', 2), '/', '')))
         ELSE path
    END"""


def dataset_prefix(spec: TableSpec) -> str:
    """Return the dataset's path prefix within a stage."""
    return f"{spec.zone}/{spec.name}/"


def is_dataset_file(spec: TableSpec) -> Column:
    """Return a predicate that is true when `file_path` belongs to the dataset."""
    return F.col("file_path").startswith(dataset_prefix(spec))


def encode_stage_path(file_path: str, part_no: int = 0) -> str:
    """Map a logical file path to its physical path in the stage, hex-encoding unsafe paths."""
    if not _PLAIN_PATH_PATTERN.fullmatch(file_path):
        zone, table, _ = file_path.split("/", 2)
        file_path = (
            "/".join([zone, table, "~", *wrap(file_path.encode().hex(), 200)]) + "~"
        )
    return f"{file_path}.part-{part_no:05d}" if part_no else file_path


def _is_multiline(spec: TableSpec) -> bool:
    """Return whether the dataset's records can span multiple lines.

    Only JSON fields may contain line breaks. Other datasets are read in parallel file splits.
    """
    return "variant" in spec.types.values()


def _next_record_pattern(spec: TableSpec, file_format: CsvFormat) -> str:
    """Build a regex that matches the next record in a file.

    A malformed record ends at the end of its line unless a quoted field is still open. Even then,
    it ends before any line that is a complete record or starts with an ID.
    """
    field = file_format.field_pattern
    sep, line_end = map(literal_pattern, (file_format.delimiter, file_format.line_end))
    record_end = rf"(?:{line_end}|\z)"
    valid_record = f"{field}(?:{sep}{field}){{{len(spec.columns) - 1}}}(?={record_end})"
    continuation = rf"{line_end}(?!{valid_record}|-?[0-9]+{sep}|\z)"
    quoted_prefix = rf'"(?:[^"{line_end}]++|""|{continuation}|(?!{line_end})[^"])*+'
    lenient_field = (
        rf"(?:{quoted_prefix})?+(?:[^{sep}{line_end}]++|(?!{line_end})[^{sep}])*+"
    )
    return (
        rf"(?!\z)({valid_record}|{lenient_field}(?:{sep}{lenient_field})*+){record_end}"
    )


class Stage:
    """Reads staged files as records: `file_path`, `part_no`, `staged_at` and `record_text`."""

    def __init__(self, root: SharedPath, file_format: CsvFormat = CsvFormat()):
        if not root.exists():
            # Treating a mistyped path as an empty stage would let a reload truncate the tables.
            raise FileNotFoundError(f"there is no stage at {root}")
        self.spark = root.spark
        self.root = root
        self.file_format = file_format

    def records(self, spec: TableSpec) -> DataFrame:
        """Read the records from all of a dataset's files, excluding headers."""
        return self.without_headers(self._lines(spec))

    def ordered_records(self, spec: TableSpec) -> DataFrame:
        """Like `records`, but add a `record_no` sort key that gives each file's original order."""
        position = F.struct(
            "part_no", "split_start", F.monotonically_increasing_id().alias("row")
        )
        return self.without_headers(self._lines(spec).withColumn("record_no", position))

    def stream(self, spec: TableSpec) -> DataFrame:
        """Stream records from incoming files. Pass each micro-batch through `without_headers`."""
        # Use a glob so the stream can start before the directory exists.
        path_glob = str(self.root / spec.zone / f"{{{spec.name}}}")
        return self._as_records(
            file_stream_reader(self.spark).text(path_glob, **self._options(spec)), spec
        )

    def without_headers(self, lines_df: DataFrame) -> DataFrame:
        """Drop each file's header lines. If the format has any, this shuffles by file split."""
        if not self.file_format.header_lines:
            return lines_df
        split_window = Window.partitionBy(*FILE_PART_KEYS, "split_start").orderBy("row")
        return (
            lines_df.withColumn("row", F.monotonically_increasing_id())
            .withColumn("row", F.row_number().over(split_window))
            .filter(
                f"part_no > 0 OR split_start > 0 OR row > {self.file_format.header_lines}"
            )
            .drop("row")
        )

    def _options(self, spec: TableSpec) -> dict:
        line_end = self.file_format.line_end
        return {
            "recursiveFileLookup": True,
            "wholetext": _is_multiline(spec),
            "lineSep": line_end,
        }

    def _lines(self, spec: TableSpec) -> DataFrame:
        folder = self.root / dataset_prefix(spec)
        if not folder.exists():
            return _EMPTY_RECORDS_SPEC.empty(self.spark)
        return self._as_records(
            self.spark.read.text(str(folder), **self._options(spec)), spec
        )

    def _as_records(self, text_df: DataFrame, spec: TableSpec) -> DataFrame:
        record = F.col("value")
        if _is_multiline(spec):
            # Spark strips the BOM automatically only when reading line by line.
            text_without_bom = F.regexp_replace(record, rf"\A{BYTE_ORDER_MARK}", "")
            pattern = _next_record_pattern(spec, self.file_format)
            record = F.explode(F.regexp_extract_all(text_without_bom, F.lit(pattern)))
        root = self.root.url_encoded + "/"
        return (
            text_df.select(
                record.alias("record_text"), "_metadata.*", F.lit(root).alias("root")
            )
            .selectExpr(
                "*", "substr(file_path, instr(file_path, root) + length(root)) AS url"
            )
            .selectExpr(
                "*",
                "IF(contains(url, '%'), url_decode(replace(url, '+', '%2B')), url) AS name",
            )
            .selectExpr(
                "*",
                f"IF(contains(name, '.part-'), regexp_replace(name, '{_PART_SUFFIX_PATTERN}', ''), name) AS path",
                f"IF(contains(name, '.part-'), regexp_extract(name, '{_PART_SUFFIX_PATTERN}'), '') AS part",
            )
            .selectExpr(
                f"{_DECODED_PATH_EXPR} AS file_path",
                "IF(part = '', 0, int(part)) AS part_no",
                "file_block_start AS split_start",
                "file_modification_time AS staged_at",
                "record_text",
            )
        )
