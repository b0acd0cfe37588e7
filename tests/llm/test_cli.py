"""Tests for the corpus CLI. The texts and chat turns defined here are synthetic."""

import pytest

from tests.compare import collect_rows
from tests.llm.samples import documents, make_numbered_documents
from tests.samples import make_df
from tillwind.llm.cli import main
from tillwind.llm.corpus import read_corpus_table, tokenizer_path
from tillwind.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tillwind.sources.paths import unique_name


@pytest.fixture
def saved(tmp_path):
    def write_parquet(df) -> str:
        path = str(tmp_path / unique_name())
        df.write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, saved, tmp_path):
    def run_command(command: str, input_df, *options: str):
        output_path = str(tmp_path / unique_name())
        main([command, "--input", saved(input_df), "--output", output_path, *options])
        return spark.read.parquet(output_path)

    return run_command


def test_commands_can_be_chained(run):
    texts = ["Menu\na b c d", "menu\nx a b c", "A  B C D", "e f", "g h"]
    docs = documents(*zip(range(5), texts, ["web", "books", "web", "mail", None]))
    docs = run("dedupe-lines", docs, "--min-documents", "2")
    docs = run("dedupe-passages", docs, "--window", "3")
    docs = run("dedupe-documents", docs)
    assert collect_rows(docs, "doc_id", "text") == [
        (0, "a b c d"),
        (1, "x "),
        (3, "e f"),
        (4, "g h"),
    ]

    docs = run("mix", docs, "--weights", '{"web": 1, "books": 1}', "--max-epochs", "1")
    count_options = ("--tokenizer", tokenizer_path(COUNTING_TOKENIZER), "--budget", "3")
    docs = run("count-tokens", docs, *count_options)
    assert collect_rows(docs, "doc_id", "text", "n_tokens") == [
        (0, "a b c", 3),
        (1, "x ", 2),
    ]
    packed_df = run(
        "pack",
        docs,
        "--tokenizer",
        tokenizer_path(PACKING_TOKENIZER),
        "--capacity",
        "7",
    )
    assert collect_rows(packed_df, "doc_ids", "lengths") == [([0, 1], [4, 3])]


def test_classifiers_train_on_labels_file(spark, small_data, run):
    docs = read_corpus_table(spark, small_data, "documents")
    label_options = ("--labels", f"{small_data}/labels.parquet")
    scored_rows = run(
        "toxicity", run("quality", docs, *label_options), *label_options
    ).collect()
    assert docs.count() / 2 < len(scored_rows) < docs.count()
    assert all(row.kept and 0 <= row.score <= 1 for row in scored_rows)


def test_chats_and_search_commands(run, saved):
    turns_df = make_df(
        "conv_id long, turn int, role string, text string", (1, 0, "user", "hi")
    )
    assert collect_rows(run("chats", turns_df), "text") == [
        ("<|im_start|>user\nhi<|im_end|>\n",)
    ]
    vectors_df = make_df(
        "vec_id long, embedding array<float>", (1, [1.0]), (2, [0.5]), (3, [2.0])
    )
    neighbors_df = run(
        "search",
        vectors_df,
        "--queries",
        saved(vectors_df.filter("vec_id = 1")),
        "--k",
        "1",
    )
    assert collect_rows(neighbors_df) == [(1, 1, 3, 256 * 512)]


def test_rejects_existing_output_path(saved):
    path = saved(make_numbered_documents(["a"]))
    with pytest.raises(SystemExit, match="exists already"):
        main(["dedupe-lines", "--input", path, "--output", path])
