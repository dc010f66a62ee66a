"""Bounded-size sampling that is independent of input partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Return up to ``sample_size`` distinct rows with the lowest ``key`` hashes. ``total_rows`` may be approximate.

    A plain top-k would send ``sample_size`` rows from every partition to one task. Prefiltering on a hash threshold
    reduces that to a few times ``sample_size`` rows across all partitions.
    """
    key_hash = F.xxhash64(key)
    num_candidates = min(total_rows, 4 * sample_size + 100)
    hash_threshold = (2**64 - 1) * num_candidates // max(total_rows, 1) - 2**63
    return (
        df.filter(key_hash <= hash_threshold)
        .distinct()
        .orderBy(key_hash)
        .limit(sample_size)
    )
