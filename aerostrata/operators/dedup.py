"""Deterministic, skew-tolerant deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerostrata.operators.cleaning import drop_incomplete_keys
from aerostrata.operators.sieve import build_duplicate_filter, split_by_duplicate_filter
from aerostrata.schema import FLIGHT_FIELDS, FLIGHT_KEY, FLIGHT_TYPES, LANDING_ORDER
from aerostrata.sources.scratch import materialize

# Number of salt buckets that the duplicates of a key are spread across in a join.
_SALT_BUCKETS = 4096


def flight_key_hash() -> Column:
    """Hash the typed flight key. The hash is stable even if another writer stored the key in wider types."""
    return F.xxhash64(
        *(F.col(name).try_cast(FLIGHT_TYPES[name]) for name in FLIGHT_KEY)
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark also applies the rank limit before the shuffle, so each input task emits at most one row per
    key and a key with billions of duplicates costs no more than any other.
    """
    return _top_n_per_key(df, keys, order_by, 1).drop("_key_hash", "_place")


def keep_latest_records(df: DataFrame, keys: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Return the record with the latest ``ingest_date`` for each flight, breaking ties by lowest ``row_id``.

    Records without a ``row_id`` are ranked by landing order, falling back to their values. The ordering is total
    either way, so deduplicating any split of the files and then the partial results matches a single pass.
    """
    return keep_first_per_key(df, keys, _dedup_order(df, keys))


def apply_corrections(stored: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Upsert the latest correction for each flight into ``stored``, which must have one row per flight.

    ``merge_action`` is 'replaced' or 'inserted' for upserted rows and 'kept' for the rest. A single shuffle
    handles both deduplication and the merge: a flight's stored row ranks first, followed by its latest correction.
    """
    combined_df = stored.withColumn("_stored", F.lit(True)).unionByName(
        corrections_df.withColumn("_stored", F.lit(False)), allowMissingColumns=True
    )
    order_by = [F.desc("_stored"), *_dedup_order(corrections_df, FLIGHT_KEY)]
    window = _ranking_window(FLIGHT_KEY, order_by)
    rank = F.col("_place")
    action = (
        F.when(F.col("_stored") & F.lead(rank).over(window).isNull(), "kept")
        .when(~F.col("_stored") & (rank == 1), "inserted")
        .when(F.lag("_stored").over(window), "replaced")
    )
    return (
        _top_n_per_key(combined_df, FLIGHT_KEY, order_by, 2)
        .withColumn("merge_action", action)
        .dropna(subset="merge_action")
        .drop("_stored", "_key_hash", "_place")
    )


def keep_first_occurrences(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the ``row_id`` and ``value_columns`` of each key's first row, with the key's row count as ``copies``.

    Nulls in the key compare as equal. ``row_id`` must be unique.
    """
    return (
        df.groupBy(_key_hash(keys), *keys)
        .agg(
            F.min("row_id").alias("row_id"),
            *(F.min_by(name, "row_id").alias(name) for name in value_columns),
            F.count("*").alias("copies"),
        )
        .drop("_key_hash")
    )


def with_kept_row_id(typed_df: DataFrame) -> DataFrame:
    """Add ``kept_row_id``: for a flight with duplicates, the ``row_id`` that ``keep_latest_records`` retains.

    It is null for flights without duplicates and for rows with an incomplete key. The join is salted so that
    no single task receives all duplicates of a hot key.
    Rows whose key is known to be unique are split off first and never shuffled.
    """
    unique_df, candidates_df = split_by_duplicate_filter(
        typed_df,
        materialize(
            build_duplicate_filter(drop_incomplete_keys(typed_df), flight_key_hash())
        ),
        flight_key_hash(),
    )
    salted_df = candidates_df.withColumn(
        "_salt", F.pmod(F.xxhash64("row_id"), F.lit(_SALT_BUCKETS))
    )
    latest = F.min(F.struct(-F.unix_date("ingest_date"), "row_id"))
    kept_ids_df = (
        drop_incomplete_keys(salted_df)
        .groupBy(_key_hash(FLIGHT_KEY), *FLIGHT_KEY)
        .agg(
            latest["row_id"].alias("kept_row_id"),
            F.count("*").alias("copies"),
            F.collect_set("_salt").alias("salts"),
        )
        .filter(F.col("copies") > 1)
        .select(F.explode("salts").alias("_salt"), *FLIGHT_KEY, "kept_row_id")
    )
    # The lookup side grows with the input, so use a sort-merge join instead of broadcasting it.
    joined_df = salted_df.join(
        materialize(kept_ids_df).hint("merge"), ["_salt", *FLIGHT_KEY], "left"
    ).drop("_salt")
    return joined_df.unionByName(unique_df, allowMissingColumns=True)


def replace_by_key(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``stored``, matching on ``keys``."""
    unchanged_df = stored.join(changes.select(*keys), list(keys), "left_anti").select(
        *stored.columns
    )
    return unchanged_df.unionByName(changes, allowMissingColumns=True)


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key for use as the leading sort column, so most comparisons need only the eight-byte sort prefix."""
    return F.xxhash64(*keys).alias("_key_hash")


def _ranking_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy("_key_hash", *keys).orderBy(*order_by)


def _top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    hashed_df = df.select("*", _key_hash(keys))
    return hashed_df.withColumn(
        "_place", F.row_number().over(_ranking_window(keys, order_by))
    ).filter(f"_place <= {n}")


def _dedup_order(df: DataFrame, keys: Sequence[str]) -> list[Column | str]:
    columns = set(df.columns)
    landing_order = [name for name in LANDING_ORDER if name in columns]
    # File positions are unique, so values are only needed as tiebreakers for rows not read from files.
    values = (
        []
        if "source_line" in columns
        else [name for name in FLIGHT_FIELDS if name in columns - set(keys)]
    )
    # Prefer the stored record on a tie, so that replaying a batch is idempotent.
    load_order = (
        [F.asc_nulls_last("ingestion_timestamp")]
        if "ingestion_timestamp" in columns
        else []
    )
    return [
        F.desc_nulls_last("ingest_date"),
        F.asc_nulls_last("row_id"),
        *landing_order,
        *map(F.desc, values),
        *load_order,
    ]
