r"""Parse and validate CSV records against a table's declared schema using Spark SQL expressions.

Fields may be double-quoted, with embedded quotes escaped by doubling, and whitespace is preserved.
An unquoted field that is empty or equals the null marker is null, while "" is an empty string.
See `CsvFormat` for the configurable options.

Spark's CSV reader is too permissive for validation: it repairs stray quotes, accepts `1e3` and
`1,20` as decimals, reads a quoted "\N" as null and cannot report which column is invalid.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwind.sources.schemas import DAY_PATTERN, TIME_PATTERN
from tillwind.sources.tables import TableSpec

# Required text format for each type. The subsequent cast validates the range.
_TYPE_PATTERNS = {
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+(?:[.][0-9]+)?",
    "decimal(38,4)": "-?[0-9]+(?:[.][0-9]+)?",
    "date": DAY_PATTERN,
    "timestamp_ntz": f"{DAY_PATTERN} {TIME_PATTERN}",
}


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for staged files. `header_lines` are skipped at the start of each file."""

    header_lines: int = 0
    delimiter: str = ","
    null_marker: str = r"\N"
    line_end: str = "\n"

    def __post_init__(self):
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                "the delimiter must be one character, and no quote or line break"
            )
        if self.line_end not in ("\n", "\r\n", "\r") or self.header_lines < 0:
            raise ValueError(
                "lines end in LF, CRLF or CR, and header_lines cannot be negative"
            )

    @property
    def field_pattern(self) -> str:
        # Possessive quantifiers prevent a regex stack overflow on very long fields.
        terminators = literal_pattern(self.delimiter + self.line_end)
        return rf'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{terminators}]*+)'


def literal_pattern(text: str) -> str:
    """Escape `text` as a regex literal that is safe inside SQL strings and character classes."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _sql_string_literal(text: str) -> str:
    return f"string(X'{text.encode().hex()}')"


def _split_fields_sql(file_format: CsvFormat) -> str:
    """Build SQL that splits `record_text` into unquoted fields, or null if its quoting is invalid.

    Most records have no quotes and only need a split, which is fastest with the plain delimiter as
    the pattern. Unquoting in a single `transform` rather than per column keeps the generated code
    small enough for the JVM to compile.
    """
    field_pattern = file_format.field_pattern
    delimiter = file_format.delimiter
    delimiter_pattern = literal_pattern(delimiter)
    return rf"""
        transform(
            CASE WHEN NOT contains(record_text, '"')
                 THEN split(record_text, {_sql_string_literal(re.escape(delimiter))})
                 WHEN record_text RLIKE r'\A{field_pattern}(?:{delimiter_pattern}{field_pattern})*+\z'
                 THEN regexp_extract_all(
                     record_text || {_sql_string_literal(delimiter)}, r'({field_pattern}){delimiter_pattern}')
            END,
            f -> CASE WHEN startswith(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                      WHEN f NOT IN ('', {_sql_string_literal(file_format.null_marker)}) THEN f
                 END)"""


def _safe_cast_sql(text: str, data_type: str) -> str:
    """Build SQL that casts `text` to `data_type`, yielding null for invalid values."""
    if data_type == "string":
        return text
    if data_type == "variant":
        # The JSON parser stops after one value, so wrap it in containers to detect trailing text.
        return f"""
            CASE WHEN try_parse_json('[' || {text} || ']') IS NOT NULL
                  AND try_parse_json('{{"v":' || {text} || '}}') IS NOT NULL
                 THEN try_parse_json({text})
            END"""
    return rf"IF({text} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z', try_cast({text} AS {data_type}), NULL)"


def _invalid_field_predicate(column: str, spec: TableSpec) -> str:
    """Build a predicate matching non-null fields that violate the column's type or constraints."""
    checks = [f"{column} IS NOT NULL", spec.checks.get(column, "true")]
    if column in spec.lengths:
        checks.append(f"length({column}) <= {spec.lengths[column]}")
    if spec.types[column] == "double":
        checks.append(f"abs({column}) < double('infinity')")
    return f"text_{column} IS NOT NULL AND NOT ({' AND '.join(checks)})"


def parse_records(
    records: DataFrame, spec: TableSpec, file_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Parse `record_text` by position and append the typed columns and validation result.

    `reason` is null for a valid record, 'malformed' for invalid quoting or a wrong field count,
    and otherwise 'bad_value', with the first invalid column in `column_name`.
    """
    input_columns = records.columns
    text_exprs = [f"get(fields, {i}) AS text_{c}" for i, c in enumerate(spec.columns)]
    cast_exprs = [
        f"{_safe_cast_sql(f'text_{c}', data_type)} AS {c}"
        for c, data_type in spec.types.items()
    ]
    invalid_column_cases = " ".join(
        f"WHEN {_invalid_field_predicate(c, spec)} THEN '{c}'"
        for c, data_type in spec.types.items()
        if data_type != "string" or c in spec.checks or c in spec.lengths
    )
    return (
        records.selectExpr("*", f"{_split_fields_sql(file_format)} AS fields")
        .selectExpr(
            *input_columns,
            f"NOT array_size(fields) <=> {len(text_exprs)} AS malformed",
            *text_exprs,
        )
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            "*",
            f"CASE WHEN malformed THEN NULL {invalid_column_cases} END AS column_name",
        )
        .selectExpr(
            *input_columns,
            *spec.columns,
            "IF(malformed, 'malformed', IF(column_name IS NULL, NULL, 'bad_value')) AS reason",
            "column_name",
        )
    )


def find_bad_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the records that fail validation, with their `reason` and `column_name`."""
    # A plain filter would be pushed down below the split, re-evaluating the split for each field.
    inline_error_expr = (
        "inline(IF(reason IS NULL, NULL, array(struct(reason, column_name))))"
    )
    return parse_records(records, spec).selectExpr(*records.columns, inline_error_expr)
