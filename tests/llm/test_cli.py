"""Tests for the CLI commands, from input table to written output. All texts, hosts and addresses are synthetic."""

import os
import random

import pytest
from pyspark.errors import AnalysisException

from aerostrata.llm.cli import parse_args
from aerostrata.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from aerostrata.llm.token_store import read_token_range
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_prose, sorted_rows

LONG_TEXT = generate_prose(random.Random(3), 80)
PII_TEXT = "write to jo@example.org"


@pytest.fixture
def documents(spark):
    return spark.createDataFrame(
        [(1, LONG_TEXT), (2, LONG_TEXT), (3, PII_TEXT)], DOCUMENTS_SCHEMA
    ).coalesce(1)


@pytest.fixture
def run(tmp_path):
    """Return a function that runs a CLI command on a DataFrame and returns the output directory."""

    def run_command(command, df, *options):
        args = parse_args([command, "unread", str(tmp_path / "output"), *options])
        args.command(df, args)
        return args.output

    return run_command


def tokenizer_option(name):
    return "--tokenizer", os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("near-copies", [(1, LONG_TEXT), (3, PII_TEXT)]),
        ("repeats", [(1, LONG_TEXT), (2, ""), (3, PII_TEXT)]),
        ("redact", [(1, LONG_TEXT), (2, LONG_TEXT), (3, "write to [EMAIL]")]),
    ],
)
def test_cleaning_commands_write_documents(spark, run, documents, command, expected):
    assert (
        sorted_rows(spark.read.parquet(run(command, documents)).collect()) == expected
    )


def test_quality_drops_short_documents(spark, run, documents, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(
        labels_path := str(tmp_path / "labels")
    )
    filtered = spark.read.parquet(run("quality", documents, "--labels", labels_path))
    assert sorted_rows(filtered.collect()) == [(1, LONG_TEXT), (2, LONG_TEXT)]


def test_encode_produces_same_ids_for_duplicate_texts(spark, run, documents):
    encoded = spark.read.parquet(
        run("encode", documents, *tokenizer_option(WORD_VOCABULARY))
    )
    ids = {row.doc_id: row.ids for row in encoded.collect()}
    assert ids[1] == ids[2] != ids[3]


def test_store_writes_all_tokens_in_order(run, documents, byte_ids):
    output_dir = run(
        "store", documents, *tokenizer_option(BYTE_VOCABULARY), "--end-id", "7"
    )
    assert read_token_range(output_dir, 0, 10**6).tolist() == [
        *byte_ids(LONG_TEXT),
        7,
    ] * 2 + [*byte_ids(PII_TEXT), 7]


def test_pack_combines_documents_into_one_sequence(spark, run, documents):
    output_dir = run(
        "pack", documents, *tokenizer_option(BYTE_VOCABULARY), "--end-id", "7"
    )
    (sequence,) = spark.read.parquet(output_dir).collect()
    assert [chunk.doc_id for chunk in sequence.pieces] == [1, 2, 3]


def test_shard_writes_all_rows_and_fails_if_output_exists(spark, run, documents):
    assert spark.read.parquet(run("shard", documents, "--shards", "2")).count() == 3
    with pytest.raises(AnalysisException, match="already exists"):
        run("shard", documents)


def test_vectors_flags_duplicates_by_cosine_threshold(spark, run):
    embeddings = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>"
    )
    result = spark.read.parquet(run("vectors", embeddings, "--min-cosine", "0.7"))
    assert sorted_rows(result.select("vec_id", "kept").collect()) == [
        (1, True),
        (2, False),
    ]


def test_urls_applies_allow_and_block_rules(spark, run):
    pages = spark.createDataFrame(
        [("http://a.test/", ""), ("http://a.test/en/x", "")], "url string, html string"
    )
    result = spark.read.parquet(
        run("urls", pages, "--block", "test", "--allow", "A.test/en/")
    )
    assert sorted_rows(result.select("rule", "verdict").collect()) == [
        ("a.test/en/", "allow"),
        ("test/", "block"),
    ]
