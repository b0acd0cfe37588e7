"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Any two fingerprints within a given Hamming distance share a midpoint. Each distinct fingerprint
therefore emits all variants within half that distance, and shuffling by variant co-locates
neighbours with no false negatives.
"""

import math
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.llm.frames import join_lookup, apply_text_udf, row_key, store
from tillwind.operators.components import connected_components
from tillwind.operators.frames import union_by_name
from tillwind.session import default_settings
from tillwind.sources.paths import unique_name

HASH_SEED = 42
# Beyond this, each fingerprint would emit over 40,000 variants.
MAX_DISTANCE = 5

_SHINGLE_BATCH_SIZE = 60_000
_HUBS_PER_TASK = 200_000
# With the default batch size, each task holds 4,096 full texts on the heap regardless of length.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    `shingle_words` is treated as a single shingle. Null or blank texts get fingerprint zero.
    """
    return docs.withColumn(
        "fingerprint",
        apply_text_udf(partial(_compute_fingerprints, shingle_words), "long"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near duplicates, returning only `doc_id`, `fingerprint` and `component_id` per row.

    Fingerprints are connected if at most `max_distance` bits differ, and `component_id` is the
    minimum id in the connected component. Blank texts get no special treatment. Rows with null or
    duplicate ids are matched on their own text; a component with only null ids has a null id.
    """
    rows, representatives = _find_group_representatives(
        docs, shingle_words, max_distance
    )
    return join_lookup(rows, F.col("fingerprint"), representatives, "leader").select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each of the `near_duplicate_groups`, with all columns."""
    _, representatives = _find_group_representatives(docs, shingle_words, max_distance)
    key = f"key_{unique_name()}"
    distinct_docs = docs.withColumn(key, row_key()).dropDuplicates([key])
    return distinct_docs.join(
        representatives.select(F.col("leader").alias(key)).distinct(), key
    ).drop(key)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, passes: int = 2
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs in `max_distance`.

    Edges join distinct fingerprints. A variant's hub is the minimum fingerprint whose half-radius
    Hamming ball contains it. The hub is within `max_distance` of every fingerprint that emits the
    variant, so edges to the hub replace all pairwise edges among them.

    For an odd distance, one side must flip one extra bit. One fingerprint of any pair has most of
    the differing bits set, so the outer shell only needs variants that clear bits (a quarter of
    them at distance 3).

    Variants are shuffled in several `passes` to limit peak disk usage. Spark estimates them to be
    as small as the input and would broadcast them, so a shuffle join is forced, with partitions
    sized by counting `fingerprints`. Pass a materialized DataFrame to avoid recomputation.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    radius, is_odd = divmod(max_distance, 2)
    ball_masks = [mask for bits in range(radius + 1) for mask in _bit_masks(bits)]
    shell_masks = _bit_masks(radius + 1) if is_odd else []
    n_partitions = max(
        int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(fingerprints.count() * len(ball_masks) / passes / _HUBS_PER_TASK),
    )
    partitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )

    def generate_variants(masks: list[int], pass_index: int) -> DataFrame:
        mask_array = F.from_json(F.lit(str(masks)), "array<long>")
        return (
            partitioned.withColumn("mask", F.explode(mask_array))
            .filter(f"bit_count(mask) <= {radius} OR fingerprint & mask = mask")
            .selectExpr("fingerprint ^ mask AS variant", "fingerprint")
            .filter(f"pmod(variant, {passes}) = {pass_index}")
            .repartition(n_partitions, "variant")
        )

    def build_edges(pass_index: int) -> DataFrame:
        hubs = (
            generate_variants(ball_masks, pass_index)
            .groupBy("variant")
            .agg(F.min("fingerprint").alias("hub"))
        )
        return store(
            generate_variants(ball_masks + shell_masks, pass_index)
            .join(hubs.hint("shuffle_hash"), "variant")
            .filter("fingerprint <> hub")
            .selectExpr(
                "least(fingerprint, hub) AS a", "greatest(fingerprint, hub) AS b"
            )
            .distinct()
        )

    return (
        union_by_name(map(build_edges, range(passes)))
        .distinct()
        .filter(f"bit_count(a ^ b) <= {max_distance}")
    )


def _bit_masks(bits: int) -> list[int]:
    """Return all signed 64-bit values with exactly `bits` bits set."""
    bit_values = [1 << bit for bit in range(63)] + [-(1 << 63)]
    return [sum(combination) for combination in combinations(bit_values, bits)]


def _find_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return (key, fingerprint) rows and a lookup from fingerprint to representative row key."""
    hashed = with_fingerprints(docs, shingle_words)
    with default_settings(docs.sparkSession, _SMALL_READ_BATCH_CONF):
        rows = store(hashed.select(row_key().alias("key"), "fingerprint"))
    min_key = F.expr("min_by(key, struct(key.id IS NULL, key))").alias("key")
    vertices = store(rows.groupBy("fingerprint").agg(min_key))
    roots = connected_components(find_spanning_edges(vertices, max_distance))
    components = join_lookup(vertices, F.col("fingerprint"), roots, "root")
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = join_lookup(
        components, F.col("root"), components.groupBy("root").agg(min_key), "leader"
    )
    return rows, representatives.select("fingerprint", "leader")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    bits = [_majority_bits(text.lower().split(), shingle_words) for text in encoded]
    return pa.array(np.packbits(bits).view(np.int64))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return 2 * bit_counts > n_shingles
