"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.samples import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS\n",
    "  Ünïcode İ ﬁ\xa0no-break\u2003em\x85next\x1cfile 😀 漢字 ▁mark \x00nul",
    "it's <|endoftext|>\n\n<|endoftext|> <s> 12345 a.b,c 'll  \xa0 x\u3000 \n y.",
    "a" * 3000 + " " * 100 + "ab" * 700,
]

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = [
    *(
        "key",
        "hash",
        "check",
        "line",
        "position",
        "place",
        "found",
        "start",
        "spans",
        "bitmap",
    ),
    *(
        "label",
        "fold",
        "size",
        "document",
        "epoch",
        "root",
        "leader",
        "pieces",
        "part",
        "row",
    ),
]


def documents(*rows) -> DataFrame:
    return make_df(DOCUMENTS_SCHEMA, *rows)


def make_numbered_documents(texts: list) -> DataFrame:
    return documents(*enumerate(texts))


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in (*INTERNAL_COLUMN_NAMES, "odd.name", *extra_names)
        }
    )


def assert_clashing_columns_survive(df: DataFrame) -> None:
    distinct_rows = df.select(*INTERNAL_COLUMN_NAMES, "`odd.name`").distinct().collect()
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate random text that is unlikely to contain repeated word sequences."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ké",
        "di",
        "mo",
        "lu",
        "ran",
        "tis",
        "on",
        "ve",
        "sha",
        "po",
        "ne",
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def write_dirty_corpus(data_dir: str, output_dir: Path) -> str:
    """Copy the corpus tables from `data_dir`, injecting nulls into every column but the first."""
    rng = random.Random(7)
    for name in ("documents", "labels", "embeddings", "conversations"):
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        rows = table.to_pylist()
        for column in table.column_names[1:]:
            for row in rng.sample(rows, len(rows) // 60):
                row[column] = None
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
