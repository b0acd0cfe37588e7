"""Exact top-k inner-product search with vector-approximation files (Weber et al., 1998).

Each query is compared with a quantized form of every vector (a few bits per component), giving
lower and upper bounds on the score. Candidates with the highest upper bounds are then rescored
exactly, until no remaining candidate can enter the query's top k.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.llm.frames import join_lookup, store
from tillwind.operators.frames import spread
from tillwind.operators.ranks import top_n_per_group

_PAGE_SCHEMA = """page long, vec_ids array<long>, lows array<double>, highs array<double>, cells binary"""
_CANDIDATE_SCHEMA = "query_id long, vec_id long, upper double"
_QUERY_BATCH_SIZE = 128


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, mapping each `x` in `embedding` to `floor(scale * x)`.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings.filter(is_finite).selectExpr("vec_id", vector_expr)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    bits: int = 6,
    page_rows: int = 8192,
    pages_per_task: int = 32,
    queries_per_task: int = 512,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Ties go to the
    smaller id, and a query never matches a vector with the same id. Rows with a null id or vector
    are dropped, duplicate ids resolve to the maximum vector, and missing components count as zero.
    Scores must fit in 64 bits. The other arguments tune quantization and task size without
    affecting the result.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and bits from 1 to 8")
    queries = store(_dedupe_by_id(queries))
    # Identical vectors tie for every query, so only those with the lowest ids can reach the top k.
    eligible = top_n_per_group(
        _dedupe_by_id(vectors), ["vector"], k + 1, F.col("vec_id")
    )
    vectors = store(eligible.drop("position"))

    num_pages = 1 + vectors.count() // page_rows
    pages = _assign_hash_bucket(vectors, "page", num_pages).groupBy("page")
    approximations = store(
        pages.applyInArrow(lambda page: _quantize_page(page, bits), _PAGE_SCHEMA)
    )

    num_files = 1 + (num_pages - 1) // pages_per_task
    num_blocks = 1 + queries.count() // queries_per_task
    approximations = approximations.withColumn("file", F.col("page") % num_files)
    task_queries = _replicate_to_buckets(
        _assign_hash_bucket(queries, "block", num_blocks), "file", num_files
    )
    task_pages = _replicate_to_buckets(approximations, "block", num_blocks)
    tasks = task_queries.groupBy("file", "block").cogroup(
        task_pages.groupBy("file", "block")
    )
    scan = partial(_scan_candidates, k, bits)
    candidates = store(
        tasks.applyInArrow(lambda block, file: scan(block, file), _CANDIDATE_SCHEMA)
    )
    return _refine(candidates, queries, vectors, k)


def _dedupe_by_id(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return typed.dropna().groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _assign_hash_bucket(rows: DataFrame, name: str, count: int) -> DataFrame:
    return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)))


def _replicate_to_buckets(rows: DataFrame, name: str, count: int) -> DataFrame:
    replicated = rows.withColumn(name, F.expr(f"explode(sequence(0L, {count - 1}L))"))
    return spread(replicated, "file", "block")


def _refine(
    candidates: DataFrame, queries: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    """Rescore candidates in growing batches, highest bound first, until none can enter the top k.

    Candidates left after two batches are near ties, which can be heavily skewed towards one query.
    The final batch takes them all without ranking, to avoid shuffling them into a single task.
    """
    top_k = candidates.sparkSession.createDataFrame(
        [], "query_id long, vec_id long, score long"
    )
    pair_keys = ["query_id", "vec_id"]
    bound_order = [F.desc("upper"), F.col("vec_id")]
    score = "aggregate(zip_with(query, vector, (a, b) -> ifnull(a * b, 0)), 0L, (a, b) -> a + b)"
    for limit in (8 * k, 32 * k, None):
        batch = (
            top_n_per_group(candidates, ["query_id"], limit, *bound_order)
            if limit
            else candidates
        )
        with_query = join_lookup(batch, F.col("query_id"), queries, "query")
        rescored = join_lookup(
            with_query, F.col("vec_id"), vectors, "vector"
        ).selectExpr(*pair_keys, score)
        combined = top_k.select(*pair_keys, "score").union(rescored)
        top_k = store(
            top_n_per_group(combined, ["query_id"], k, F.desc("score"), F.col("vec_id"))
        )
        kth = top_k.filter(f"position = {k}").selectExpr(
            "query_id", "struct(score, vec_id)"
        )
        candidates = store(
            join_lookup(candidates, F.col("query_id"), kth, "kth")
            .filter("upper > kth.score OR (upper = kth.score AND vec_id < kth.vec_id)")
            .select(*pair_keys, "upper")
            .join(batch.select(pair_keys), pair_keys, "anti")
        )
        if candidates.isEmpty():
            break
    return top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    components = pc.list_flatten(vectors).fill_null(0).to_numpy()
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def _quantize_page(page: pa.Table, bits: int) -> pa.Table:
    """Encode a page as one row of vector ids, per-dimension cell bounds and bit-packed codes."""
    page = page.sort_by("vec_id")
    matrix = _to_matrix(page["vector"])
    shifted = matrix - matrix.min(axis=0)
    num_cells = 1 << bits
    codes = (
        (shifted / (shifted.max(axis=0) + 1) * num_cells)
        .clip(0, num_cells - 1)
        .astype("u1")
    )
    cell_idx = codes + num_cells * np.arange(matrix.shape[1])
    lows, highs = (
        np.full(num_cells * matrix.shape[1], fill) for fill in (np.inf, -np.inf)
    )
    np.minimum.at(lows, cell_idx, matrix)
    np.maximum.at(highs, cell_idx, matrix)
    code_bits = np.unpackbits(codes[..., None], axis=-1, count=bits, bitorder="little")
    return pa.table(
        {
            "page": page["page"][:1],
            "vec_ids": [page["vec_id"].to_numpy()],
            "lows": [lows],
            "highs": [highs],
            "cells": [np.packbits(code_bits).tobytes()],
        }
    )


def _decode_bounding_boxes(page: dict, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre and half-width of each vector's cells, padded for floating-point error."""
    shape = (len(page["vec_ids"]), len(page["lows"]) >> bits, bits)
    code_bits = np.unpackbits(
        np.frombuffer(page["cells"], np.uint8), count=np.prod(shape)
    )
    codes = np.packbits(code_bits.reshape(shape), axis=-1, bitorder="little")[..., 0]
    cell_idx = codes + (np.arange(shape[1]) << bits)
    lows = np.array(page["lows"])[cell_idx]
    highs = np.array(page["highs"])[cell_idx]
    rounding_error = (np.abs(lows) + np.abs(highs)) * shape[1] * 2.0**-49
    return (lows + highs) / 2, (highs - lows) / 2 + rounding_error


def _scan_candidates(k: int, bits: int, block: pa.Table, file: pa.Table) -> pa.Table:
    """For each query in `block`, return the vectors in `file` that could still be in its top k."""
    query_ids = block["vec_id"].to_numpy()
    widths = pc.list_value_length(file["lows"]).to_numpy() >> bits
    queries = _to_matrix(block["vector"], widths.max(initial=1))
    top_k_lower = np.full((len(queries), k), -np.inf)
    chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for page_idx in range(len(file)):
        (page,) = file.slice(page_idx, 1).to_pylist()
        vec_ids = np.array(page["vec_ids"], np.int64)
        centres, half_widths = _decode_bounding_boxes(page, bits)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            batch_queries = queries[batch, : centres.shape[1]]
            estimate = batch_queries @ centres.T
            max_error = np.abs(batch_queries) @ half_widths.T
            not_self = query_ids[batch, None] != vec_ids
            lower = np.where(not_self, np.ceil(estimate - max_error), -np.inf)
            upper = np.floor(estimate + max_error)
            top_k_lower[batch] = np.partition(
                np.hstack([top_k_lower[batch], lower]), -k
            )[:, -k:]
            cutoff = top_k_lower[batch, :1]
            wins_ties = np.cumsum(lower >= cutoff, axis=1) <= k
            rows, columns = np.nonzero(
                not_self & ((upper > cutoff) | (upper == cutoff) & wins_ties)
            )
            chunks.append((start + rows, vec_ids[columns], upper[rows, columns]))
    rows, vec_ids, upper_bounds = map(np.concatenate, zip(*chunks))
    candidates = pa.table(
        {"query_id": query_ids[rows], "vec_id": vec_ids, "upper": upper_bounds}
    )
    return candidates.filter(pa.array(upper_bounds >= top_k_lower[rows, 0]))
