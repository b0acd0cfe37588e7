"""Queries that run each corpus operator on a full table in a data directory with default settings.

When an operator outputs texts or token ids, the query returns their digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwind.llm.chats import format_chats
from tillwind.llm.corpus import read_corpus_table, tokenizer_path
from tillwind.llm.frames import SPACE
from tillwind.llm.line_dedup import drop_common_lines
from tillwind.llm.mixing import plan_mix, get_word_allocations
from tillwind.llm.packing import tokenize_into_pieces, pack_pieces
from tillwind.llm.quality import fit_quality_model, score_quality
from tillwind.llm.simhash import near_duplicate_groups
from tillwind.llm.substring_dedup import remove_repeated_passages
from tillwind.llm.token_counts import longest_prefix, total_tokens, with_prefix_tokens
from tillwind.llm.toxicity import fit_toxicity_model, score_toxicity
from tillwind.llm.vector_search import quantize_embeddings, top_inner_products

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return byte and token counts per document, and how many characters fit in `limit` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_prefix_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.expr("bigint(ifnull(octet_length(text), 0)) AS n_bytes"),
        total_tokens().cast("long").alias("n_tokens"),
        (total_tokens() > limit).alias("over_limit"),
        longest_prefix(limit).alias("chars_within_limit"),
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return toxicity scores and toxic passages, holding out a third of the labels for testing."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.expr("ifnull(crc32(string(doc_id)) % 3 = 1, false)")
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "passages"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` other embeddings by inner product for each `vec_id` divisible by 50."""
    vectors = quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", "kept", "quality", "grade"]
    return score_quality(docs, model).select("doc_id", *count_cols, *result_cols)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return counts and a text digest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and return counts and a text digest."""
    cleaned = drop_common_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with round-robin source weights 1, 2, 3."""
    return get_word_allocations(
        plan_mix(read_corpus_table(spark, data_dir, "documents"), round_robin_weight())
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations not contained in a longer one, as ChatML with training spans."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed 2048-token sequences."""
    return packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def round_robin_weight() -> Column:
    return F.col("source_rank") % 3 + 1


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum to avoid shuffling them."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
