"""Queries that run the corpus operators with production settings on the tables in a data directory.

Texts, ids and spans are reduced to counts and digests, so that runs can be compared without storing their output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.llm import (
    bpe,
    line_quality,
    packing,
    pii,
    sharding,
    substring_dedup,
    token_store,
)
from aerostrata.llm.embedding_dedup import cluster_embeddings
from aerostrata.llm.simhash import cluster_by_simhash
from aerostrata.llm.tokenizing import DocumentEncoder, read_vocabulary
from aerostrata.llm.url_filter import Rule, classify_urls
from aerostrata.sources.scratch import new_scratch_path
from aerostrata.sources.tables import table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
STORED_END_ID = 2
PACKED_END_ID = 0
SHARD_COUNT = 256
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its cluster, and whether it is the representative."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return cluster_embeddings(embeddings, min_cosine=0.9).drop("embedding")


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, content line ratio, and whether it passes the filter."""
    texts = _read_texts(spark, data_dir)
    model = line_quality.fit_line_model(
        texts, read_corpus_table(spark, data_dir, "labels")
    )
    scored = line_quality.evaluate_quality(texts, model, keep_text=False)
    return scored.withColumn("n_boilerplate_lines", F.size("boilerplate_lines")).drop(
        "boilerplate_lines"
    )


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read them back, replacing the token ids with a checksum."""
    path = new_scratch_path(spark, "tokens")
    encoder = DocumentEncoder(read_vocabulary(BYTE_VOCABULARY), STORED_END_ID)
    token_store.write_token_store(_read_texts(spark, data_dir), path, encoder)
    return (
        token_store.read_token_store(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    encoder = DocumentEncoder(read_vocabulary(BYTE_VOCABULARY), PACKED_END_ID)
    chunks = packing.tokenize_and_chunk(_read_texts(spark, data_dir), encoder)
    return packing.pack_best_fit(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of repeated 200-byte substrings."""
    text, repeats = F.col("text"), F.col("repeats")
    num_removed = F.aggregate(
        repeats,
        F.lit(0).cast("long"),
        lambda acc, repeat: acc + repeat.end - repeat.start,
    )
    return substring_dedup.find_repeats(
        _read_texts(spark, data_dir), min_bytes=200, keep_first=False
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length(text)).cast("long").alias("n_bytes"),
        num_removed.alias("n_removed"),
        F.size(repeats).cast("long").alias("n_spans"),
        F.sha2(substring_dedup.extract_retained_bytes(text, repeats), 256).alias(
            "kept_sha256"
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(high_confidence_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    texts = _read_texts(spark, data_dir)
    high_confidence_spans = F.filter("spans", lambda span: span.certain)
    return pii.detect_pii(
        texts, pii.fit_on_synthetic_examples(texts), keep_text=False
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(high_confidence_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_texts(
        _read_texts(spark, data_dir), read_vocabulary(WORD_VOCABULARY), decode_too=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lookup_table_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return sharding.assign_shards(documents, sharding.generate_shard_names(SHARD_COUNT))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its cluster at Hamming distance <= 3."""
    clusters = cluster_by_simhash(
        _read_texts(spark, data_dir), shingle_words=3, radius=3
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def link_graph_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the trust and distrust propagated to its host."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return classify_urls(pages, URL_RULES).drop("url", "html")
