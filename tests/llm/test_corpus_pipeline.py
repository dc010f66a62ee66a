import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from aerostrata.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_prose,
    sorted_rows,
)


def run_pipeline_stages(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    return results


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, byte_vocabulary, clashing, untouched
):
    rng = random.Random(16)
    lengths = (200, 2000, 70, 300, 300, 90, 90)
    clean, duplicate, passage, prefix_a, prefix_b, pii_base, spam_base = (
        generate_prose(rng, n) for n in lengths
    )
    injected_docs = {
        101: clean,
        102: duplicate,
        103: duplicate,
        104: f"{duplicate} More.",
        105: f"{prefix_a}\n{passage}",
        106: f"{prefix_b} {passage}",
        # Synthetic email address.
        107: f"{pii_base} jo@example.org",
        108: spam_base.replace(" ", "$$$ "),
    }
    docs = spark.createDataFrame(
        [*make_edge_case_documents(), *injected_docs.items()], DOCUMENTS_SCHEMA
    )
    docs = clashing(
        docs.withColumn("n_chars", F.length("text").cast("long")),
        "kept",
        "repeats",
        "spans",
        "length",
    )
    *cleaning_results, packed = run_pipeline_stages(spark, docs, sample_dir)

    assert all(result.dtypes == docs.dtypes for result in cleaning_results)
    cleaned_rows = cleaning_results[-1].collect()
    assert untouched(cleaned_rows) and all(
        row.n_chars == len(row.text) for row in cleaned_rows
    )
    expected = {
        101: clean,
        102: duplicate,
        105: injected_docs[105],
        106: f"{prefix_b} ",
        107: f"{pii_base} [EMAIL]",
    }
    ids_by_doc = {}
    for row in packed.filter("doc_id > 100").orderBy("piece").collect():
        ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(byte_vocabulary)
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == expected


@pytest.fixture
def odd_with_extras(odd, clashing):
    """Edge-case documents with colliding column names, plus columns of various types set only for even IDs."""
    extra_columns = {
        "lang": F.lit("en"),
        "tags": F.create_map(
            F.lit("topic"),
            F.array(F.struct(F.lit(1.5).cast("decimal(3, 1)").alias("text"))),
        ),
        "fetched_at": F.timestamp_micros(F.col("doc_id")),
        "raw": F.lit(b"\xff\x00"),
    }
    return clashing(
        odd.withColumns(
            {
                name: F.when(F.col("doc_id") % 2 == 0, expr)
                for name, expr in extra_columns.items()
            }
        )
    )


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.keep_good_documents, corpus_pipeline.keep_one_of_each_group],
)
def test_filter_stage_leaves_retained_rows_unchanged(
    spark, sample_dir, odd_with_extras, stage
):
    input_rows = odd_with_extras.collect()
    output_rows = materialize(stage(spark, odd_with_extras, sample_dir)).collect()
    assert len(output_rows) < len(input_rows) and all(
        row in input_rows for row in output_rows
    )
    assert max(input_rows, key=lambda row: len(row.text or "")) in output_rows


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.cut_repeated_passages, corpus_pipeline.redact_personal_data],
)
def test_transform_stage_changes_only_text_and_preserves_nulls(
    spark, sample_dir, odd_with_extras, stage
):
    result = materialize(stage(spark, odd_with_extras, sample_dir))
    before, after = (
        sorted_rows(df.withColumn("text", F.isnull("text")).collect())
        for df in (odd_with_extras, result)
    )
    assert after == before


def test_packing_stage_packs_all_tokens_of_edge_case_documents(
    spark, sample_dir, odd_with_extras, byte_ids
):
    chunks = corpus_pipeline.pack_sequences(
        spark, odd_with_extras, sample_dir
    ).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(byte_ids(text)) + 1 for _, text in make_edge_case_documents()
    )
    assert all(chunk.offset + chunk.length <= 2048 for chunk in chunks)


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_empty_or_fully_filtered_corpus_produces_no_chunks(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
