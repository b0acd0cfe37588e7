"""Command-line interface for the corpus operators: `python -m tillwind.llm COMMAND --help`.

Each command reads Parquet and writes its full result to a new directory, so they can be chained.
"""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillwind.llm.chats import format_chats
from tillwind.llm.line_dedup import drop_common_lines
from tillwind.llm.mixing import build_mixed_documents, plan_mix, weights_by_name
from tillwind.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tillwind.llm.quality import fit_quality_model, score_quality
from tillwind.llm.simhash import drop_near_duplicates
from tillwind.llm.substring_dedup import remove_repeated_passages
from tillwind.llm.token_counts import total_tokens, truncate, with_prefix_tokens
from tillwind.llm.toxicity import fit_toxicity_model, score_toxicity
from tillwind.llm.vector_search import quantize_embeddings, top_inner_products
from tillwind.session import build_session
from tillwind.sources.paths import SharedPath

Args = argparse.Namespace

_OPTIONS = {
    "--input": {"required": True, "help": "Parquet file or folder to read"},
    "--output": {"required": True, "help": "new folder for the result"},
    "--master": {"help": "default: the one given to spark-submit"},
    "--labels": {"required": True, "help": "Parquet with doc_id, quality and toxic"},
    "--tokenizer": {"required": True, "help": "path of the tokenizer file"},
    "--budget": {"type": int, "help": "cut each text to so many tokens"},
    "--min-documents": {
        "type": int,
        "default": 10,
        "help": "so many make a line common",
    },
    "--keep-first": {
        "action": "store_true",
        "help": "spare a common line's first occurrence",
    },
    "--window": {"type": int, "default": 50, "help": "words in the shortest passage"},
    "--shingle-words": {"type": int, "default": 3},
    "--max-distance": {
        "type": int,
        "default": 3,
        "help": "bits by which near copies may differ",
    },
    "--weights": {
        "required": True,
        "type": json.loads,
        "help": 'such as {"web": 1, "books": 3}',
    },
    "--share": {
        "type": float,
        "default": 1.0,
        "help": "size of the mix, against the input's",
    },
    "--max-epochs": {"type": int, "default": 3, "help": "most uses of one document"},
    "--seed": {"type": int, "default": 0},
    "--capacity": {"type": int, "default": 2048, "help": "tokens in a sequence"},
    "--end-id": {
        "type": int,
        "default": 0,
        "help": "the token that ends each document",
    },
    "--queries": {"required": True, "help": "Parquet with vec_id and embedding"},
    "--k": {"type": int, "default": 5, "help": "results for each query"},
}


def _filter_quality(docs: DataFrame, args: Args) -> DataFrame:
    """Keep documents that pass the base rules and a quality model trained on the labels."""
    model = fit_quality_model(docs, docs.sparkSession.read.parquet(args.labels))
    return score_quality(docs, model).filter("kept")


def _score_toxicity(docs: DataFrame, args: Args) -> DataFrame:
    """Add each document's toxicity probability and toxic passages."""
    model = fit_toxicity_model(docs, docs.sparkSession.read.parquet(args.labels))
    return score_toxicity(docs, model)


def _dedupe_lines(docs: DataFrame, args: Args) -> DataFrame:
    """Remove lines that appear in many documents."""
    return drop_common_lines(docs, args.min_documents, keep_first=args.keep_first)


def _dedupe_passages(docs: DataFrame, args: Args) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id."""
    return remove_repeated_passages(docs, args.window)


def _dedupe_documents(docs: DataFrame, args: Args) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def _count_tokens(docs: DataFrame, args: Args) -> DataFrame:
    """Add token counts for each text and all of its prefixes."""
    counted = with_prefix_tokens(docs, args.tokenizer)
    if args.budget is not None:
        counted = truncate(counted, args.budget)
    return counted.withColumn("n_tokens", total_tokens())


def _mix(docs: DataFrame, args: Args) -> DataFrame:
    """Repeat, trim or drop documents to match the target source weights."""
    weight = weights_by_name(args.weights)
    plan = plan_mix(docs, weight, args.share, args.max_epochs, seed=args.seed)
    return build_mixed_documents(docs, plan)


def _pack(docs: DataFrame, args: Args) -> DataFrame:
    """Tokenize documents and pack the token ids into training sequences."""
    pieces = tokenize_into_pieces(docs, args.tokenizer, args.capacity, args.end_id)
    return assemble_sequences(pack_pieces(pieces, args.capacity))


def _format_chats(turns: DataFrame, args: Args) -> DataFrame:
    """Render conversations as ChatML, dropping those that are prefixes of longer ones."""
    return format_chats(turns)


def _search(embeddings: DataFrame, args: Args) -> DataFrame:
    """Find the top-k embeddings by inner product for each query."""
    queries = embeddings.sparkSession.read.parquet(args.queries)
    return top_inner_products(
        quantize_embeddings(queries), quantize_embeddings(embeddings), args.k
    )


_COMMANDS: dict[str, tuple[Callable[[DataFrame, Args], DataFrame], Sequence[str]]] = {
    "quality": (_filter_quality, ("--labels",)),
    "toxicity": (_score_toxicity, ("--labels",)),
    "dedupe-lines": (_dedupe_lines, ("--min-documents", "--keep-first")),
    "dedupe-passages": (_dedupe_passages, ("--window",)),
    "dedupe-documents": (_dedupe_documents, ("--shingle-words", "--max-distance")),
    "count-tokens": (_count_tokens, ("--tokenizer", "--budget")),
    "mix": (_mix, ("--weights", "--share", "--max-epochs", "--seed")),
    "pack": (_pack, ("--tokenizer", "--capacity", "--end-id")),
    "chats": (_format_chats, ()),
    "search": (_search, ("--queries", "--k")),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillwind.llm")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in ("--input", "--output", *options, "--master"):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    # Fail fast: the write would only detect an existing path after most of the work has run.
    if SharedPath.of(spark, args.output).exists():
        raise SystemExit(f"{args.output} exists already")
    args.handler(spark.read.parquet(args.input), args).write.parquet(args.output)
