import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerostrata.llm import queries
from aerostrata.llm.substring_dedup import find_repeats, remove_repeats
from aerostrata.llm.suffix_array import longest_previous_factors, sort_suffixes
from tests.llm.brute_force import find_repeated_ranges
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_prose,
    sorted_rows,
)


def ranges_by_id(rows):
    return sorted_rows(
        (row.doc_id, [tuple(repeat) for repeat in row.repeats]) for row in rows
    )


def make_overlapping_texts(width):
    """Generate texts with shared substrings near the length threshold, internal repeats, or periodic patterns."""
    rng = random.Random(width)
    shared_passage = generate_prose(rng, width)
    texts = [generate_prose(rng, width) for _ in range(8)] + [
        "é" * width,
        "abc" * width,
        "z" * width,
        "y" * (width + 1),
    ]
    for _ in range(60):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        substring = source[
            start : start
            + rng.choice([width - 9, width - 1, width, width + 1, 3 * width])
        ]
        texts.append(
            "".join(
                rng.choices(
                    [
                        generate_prose(rng, 9),
                        generate_prose(rng, 30),
                        substring,
                        shared_passage,
                    ],
                    k=3,
                )
            )
        )
    return texts + texts[:3]


@given(st.text("ab", min_size=1, max_size=70), st.integers(1, 20))
def test_longest_previous_factors_match_brute_force(text, depth):
    positions = np.arange(len(text))
    text += "b" * (depth - 1)
    suffixes, lcp = sort_suffixes(
        np.frombuffer(text.encode(), np.uint8), positions, depth
    )
    windows = [text[pos : pos + depth] for pos in positions]
    assert [windows[pos] for pos in suffixes] == sorted(windows)
    for pos, length, source_pos in zip(
        suffixes, *longest_previous_factors(suffixes, lcp)
    ):
        assert length == max(
            (len(commonprefix([windows[pos], earlier])) for earlier in windows[:pos]),
            default=0,
        )
        assert length == 0 or (
            source_pos < pos and windows[source_pos][:length] == windows[pos][:length]
        )


@pytest.mark.parametrize(
    ("width", "keep_first", "bucket_windows"),
    [
        (200, True, 1 << 17),
        (200, False, 500),
        (200, True, 500),
        (12, False, 1 << 17),
        (12, True, 30),
    ],
)
def test_repeated_ranges_match_brute_force(spark, width, keep_first, bucket_windows):
    texts = make_overlapping_texts(width)
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), DOCUMENTS_SCHEMA
    ).repartition(3)
    actual = find_repeats(documents_df, width, keep_first, bucket_windows).collect()
    assert ranges_by_id(actual) == sorted_rows(
        enumerate(find_repeated_ranges(texts, width, keep_first))
    )


def test_handles_edge_case_documents_and_column_collisions(
    odd, clashing, untouched, many_tasks
):
    ids, texts = zip(*make_edge_case_documents())
    actual = find_repeats(
        clashing(odd, "repeats", "segments"), keep_first=False
    ).collect()
    assert ranges_by_id(actual) == sorted_rows(
        zip(ids, find_repeated_ranges(texts, 200, keep_first=False))
    )
    assert untouched(actual)


def test_dedup_keeps_first_occurrence_and_respects_utf8_boundaries(
    spark, clashing, untouched
):
    passage = generate_prose(random.Random(5), 60)
    # The two accented letters differ only in their second UTF-8 byte.
    rows = [
        (1, f"<{passage}é>"),
        (2, f"[{passage}è]"),
        (3, passage),
        (4, None),
        (5, "short"),
        (5, "short"),
    ]
    documents_df = clashing(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "repeats", "marked"
    )
    deduped_df = remove_repeats(documents_df)
    actual = deduped_df.collect()
    assert sorted_rows(row[:2] for row in actual) == [
        rows[0],
        (2, "[]"),
        (3, ""),
        *rows[3:],
    ]
    assert deduped_df.dtypes == documents_df.dtypes and untouched(actual)


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeats(no_documents).collect() == []


def test_query_matches_brute_force_on_sample_table(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.001")
    documents = queries.read_corpus_table(spark, data_dir, "documents").collect()
    expected = []
    for row, ranges in zip(
        documents,
        find_repeated_ranges([row.text for row in documents], 200, keep_first=False),
    ):
        remaining = bytearray(content := row.text.encode())
        for start, end in reversed(ranges):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (
                row.doc_id,
                len(content),
                len(content) - len(remaining),
                len(ranges),
                digest,
            )
        )
    assert sorted_rows(
        queries.suffix_array_dedup(spark, data_dir).collect()
    ) == sorted_rows(expected)
