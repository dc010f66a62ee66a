"""From raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. All stages but the last preserve the columns of ``docs``, including any extra ones, and empty input gives
empty output. Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an executor
never forces an earlier stage to be recomputed.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.llm import line_quality, packing, pii, simhash, substring_dedup
from aerostrata.llm.queries import BYTE_VOCABULARY, PACKED_END_ID, read_corpus_table
from aerostrata.llm.tokenizing import DocumentEncoder, read_vocabulary
from aerostrata.session import build_session
from aerostrata.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive, or mostly boilerplate."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return line_quality.drop_low_quality(
        docs, line_quality.fit_line_model(training_docs, labels)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping one row with the smallest ID per cluster.

    Covers near-duplicates, exact duplicates and repeated rows. Null text is treated as empty.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, keeping the first occurrence.

    No rows are dropped, and null text stays null.
    """
    return _recompute_n_chars(
        substring_dedup.remove_repeats(docs, min_bytes=200, keep_first=True)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(pii.redact_pii(docs, pii.fit_on_synthetic_examples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into 2,048-token sequences.

    Return one row per chunk with its token IDs, sequence ID and offset. Null text encodes to just the EOS token.
    """
    chunks = packing.tokenize_and_chunk(
        docs, DocumentEncoder(read_vocabulary(BYTE_VOCABULARY), PACKED_END_ID)
    )
    packed = packing.pack_best_fit(chunks).withColumn("ids_crc32", F.crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_folder)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
