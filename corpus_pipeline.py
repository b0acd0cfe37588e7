"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is checkpointed as Parquet under
`spark.checkpoint.dir` and read back, so a failure recomputes at most one stage.

Null texts are treated as empty and dropped in the first stage. Null ids, languages and sources
pass through, as do extra columns until the last stage. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.llm.corpus import read_corpus_table, tokenizer_path
from tillwind.llm.frames import store
from tillwind.llm.line_dedup import drop_common_lines
from tillwind.llm.mixing import build_mixed_documents, plan_mix
from tillwind.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tillwind.llm.quality import fit_quality_model, score_quality
from tillwind.llm.queries import PACKING_TOKENIZER, packing_layout, round_robin_weight
from tillwind.llm.simhash import drop_near_duplicates
from tillwind.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the base rules and a model trained on the labelled texts in `sf_dir`."""
    training_tables = [
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    ]
    scored_df = score_quality(_nest_columns(docs), fit_quality_model(*training_tables))
    return _unnest_columns(scored_df.filter("kept"))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. All rows are kept, even if left empty."""
    return _update_char_counts(_unnest_columns(drop_common_lines(_nest_columns(docs))))


def dedupe_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each cluster linked by a SimHash Hamming distance of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop rows to match round-robin source weights of 1, 2 and 3.

    Repeated documents keep their id. Documents with no words are dropped.
    """
    return _update_char_counts(
        build_mixed_documents(docs, plan_mix(docs, round_robin_weight()))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the tokens of every row, including duplicates, to 2048-token sequences."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedupe_lines),
    ("simhash_near_dedup", dedupe_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packing layout."""
    return _apply_stages(spark, sf_dir, STAGES)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but carry the token ids through packing and return the assembled sequences."""
    mixed_df = _apply_stages(spark, sf_dir, STAGES[:-1])
    return assemble_sequences(
        pack_pieces(tokenize_into_pieces(mixed_df, tokenizer_path(PACKING_TOKENIZER)))
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument("--data", required=True, help="folder of documents and labels")
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, as Parquet"
    )
    parser.add_argument("--master", help="default: the one given to spark-submit")
    args = parser.parse_args(argv)
    training_sequences(build_session(args.master), args.data).write.parquet(args.output)


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a `row` struct so an operator's output cannot overwrite them."""
    row_struct = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", row_struct.alias("row"))


def _unnest_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("row").withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main()
