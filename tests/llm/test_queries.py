"""Test corpus queries on realistic tables for parity with reference SQL and determinism under shuffle data loss."""

import threading
from contextlib import contextmanager

import duckdb
import pytest

from aerostrata.llm import expected_sql, queries
from aerostrata.sources.tables import table_path
from tests.llm.corpus import sorted_rows


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        pytest.param(
            queries.embedding_near_dedup,
            "embeddings",
            expected_sql.EMBEDDING_GROUPS,
            id="embeddings",
        ),
        pytest.param(
            queries.line_quality_rules,
            "documents",
            expected_sql.TEXT_METRICS,
            id="quality",
        ),
        pytest.param(
            queries.link_graph_url_filter,
            "pages",
            expected_sql.MATCHING_URL_RULES,
            id="urls",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, table, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = conn.sql(sql)
        actual = query(spark, sample_dir).select(*expected.columns).collect()
        assert actual and sorted_rows(actual) == sorted_rows(expected.fetchall())


@contextmanager
def losing_shuffles(spark):
    """Simulate shuffle data loss by repeatedly telling the scheduler the worker holding all shuffle files was removed.

    Uses exponential backoff so that even slow stages eventually complete.
    """
    spark_context = spark._jsc.sc()
    stop_event = threading.Event()
    host = spark_context.env().blockManager().blockManagerId().host()

    def inject_worker_failures():
        delay_seconds = 0.1
        while not stop_event.wait(delay_seconds):
            spark_context.dagScheduler().workerRemoved(
                "worker", host, "lost for a test"
            )
            delay_seconds *= 1.5

    thread = threading.Thread(target=inject_worker_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_dedup,
        queries.bit_packed_tokens,
        queries.suffix_array_dedup,
        queries.simhash_near_dedup,
    ],
)
def test_shuffle_file_loss_does_not_change_results(spark, sample_dir, query):
    with losing_shuffles(spark):
        actual = query(spark, sample_dir).collect()
    assert sorted_rows(actual) == sorted_rows(query(spark, sample_dir).collect())
