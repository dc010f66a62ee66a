"""Reports on flights with multiple records: conflicting values and how revisions changed the metrics.

Every query here aggregates a flight's records before ordering them, so a heavily duplicated flight is
reduced to one row per version or per ingestion date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerostrata.functions.measures import is_cancelled
from aerostrata.operators.cleaning import clean_records, fill_defaults, cast_fields
from aerostrata.operators.dedup import keep_first_occurrences, with_kept_row_id
from aerostrata.schema import FLIGHT_KEY, FLIGHT_KEY_BY_CODE, NUMERIC_FIELDS

# A record is late if it is ingested more than this many days after the flight.
LATE_AFTER_DAYS = 7

# A change in any of these fields creates a new version of a flight.
OUTCOME_FIELDS = ("dep_delay", "arr_delay", "cancelled", "diverted")

# A 32-bit float has 24 significant bits, so it is a small integer times 2 ** (24 * scale) for one of these scales.
_FLOAT_BITS = 24
_FLOAT_SCALES = range(-8, 5)


def get_first_records(
    bronze: DataFrame, keys: Sequence[str] = FLIGHT_KEY_BY_CODE
) -> DataFrame:
    """Deduplicate on ``keys``, returning each flight's first record and its record count as ``copies``.

    The default key uses the carrier code instead of its name, so spelling variants count as duplicates.
    """
    value_fields = [name for name in (*FLIGHT_KEY, *OUTCOME_FIELDS) if name not in keys]
    first_records = keep_first_occurrences(
        clean_records(bronze, [*keys, *value_fields]), keys, value_fields
    )
    return first_records.select("row_id", *keys, *value_fields, "copies")


def find_conflicting_records(bronze: DataFrame) -> DataFrame:
    """Find flights whose records differ in a numeric field, so the metrics depend on which record is kept."""
    compared_fields = sorted(set(NUMERIC_FIELDS) - set(FLIGHT_KEY))
    # Parsed values are finite, so infinity is a safe sentinel for null when comparing min and max.
    coalesced = {name: f"coalesce({name}, float('inf'))" for name in compared_fields}
    diff_exprs = [
        F.expr(f"IF(min({value}) < max({value}), '{name}', NULL)")
        for name, value in coalesced.items()
    ]
    # Most flights have a single record, so only parse and compare those with duplicates.
    duplicates = with_kept_row_id(cast_fields(bronze, FLIGHT_KEY)).dropna(
        subset="kept_row_id"
    )
    return (
        fill_defaults(cast_fields(duplicates, compared_fields))
        .groupBy(*FLIGHT_KEY, *compared_fields)
        .count()
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("distinct_versions"),
            F.concat_ws(",", *diff_exprs).alias("differing_columns"),
            F.min("arr_delay").alias("min_arr_delay"),
            F.max("arr_delay").alias("max_arr_delay"),
        )
        .filter(F.col("distinct_versions") > 1)
    )


def build_revision_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each flight's outcomes, with validity intervals based on ingestion date."""
    history_window = _flight_history_window()
    outcome = F.struct(*OUTCOME_FIELDS)
    return (
        _deduplicate_daily(bronze, OUTCOME_FIELDS)
        .withColumn("changed", ~outcome.eqNullSafe(F.lag(outcome).over(history_window)))
        .filter("changed")
        .select(
            *FLIGHT_KEY,
            F.row_number().over(history_window).alias("version_no"),
            F.col("ingest_date").alias("valid_from"),
            F.lead("ingest_date").over(history_window).alias("valid_to"),
            *OUTCOME_FIELDS,
        )
    )


def compute_restatements(bronze: DataFrame) -> DataFrame:
    """Compute the monthly metrics a full load would have published on each ingestion date affecting the month.

    A record is added on its ingestion date and retracted when superseded; the metrics are running sums over a
    month's ingestion dates. Delays are summed as exact integers, one sum per order of magnitude, so an outlier
    leaves no rounding error once it has been corrected.
    """
    sign = F.col("sign")
    delay = F.col("arr_delay").cast("double")
    scale = F.coalesce(F.floor(F.log2(F.abs(delay)) / _FLOAT_BITS) - 1, F.lit(0))
    scaled_delay = (
        (sign * delay / F.pow(2.0, _FLOAT_BITS * scale))
        .cast("long")
        .cast("decimal(28, 0)")
    )
    value_fields = ("arr_delay", "cancelled")
    deltas = (
        _deduplicate_daily(bronze, value_fields)
        .withColumn("valid_to", F.lead("ingest_date").over(_flight_history_window()))
        .selectExpr(
            "fl_date",
            *value_fields,
            "stack(2, ingest_date, 1, valid_to, -1) AS (ingest_date, sign)",
        )
        .dropna(subset="ingest_date")
        .groupBy("ingest_date", F.month("fl_date").alias("month"), scale.alias("scale"))
        .agg(
            F.sum(sign).alias("flights"),
            F.sum(sign * is_cancelled().cast("int")).alias("cancelled"),
            F.sum(F.when(delay.isNotNull(), sign)).alias("delays"),
            F.sum(scaled_delay).alias("units"),
        )
    )

    def running_sum(delta: Column | str) -> Column:
        return F.sum(F.sum(delta)).over(
            Window.partitionBy("month").orderBy("ingest_date")
        )

    sums_by_scale = {
        n: running_sum(F.when(F.col("scale") == n, F.col("units"))).cast("double")
        for n in _FLOAT_SCALES
    }
    total_delay = sum(
        F.zeroifnull(sums_by_scale[n]) * 2.0 ** (_FLOAT_BITS * n)
        for n in reversed(_FLOAT_SCALES)
    )
    return deltas.groupBy("ingest_date", "month").agg(
        running_sum("flights").alias("total_flights"),
        F.sum("flights").alias("new_flights"),
        running_sum("cancelled").alias("cancelled_flights"),
        F.try_divide(total_delay, running_sum("delays")).alias("avg_arr_delay"),
    )


def compute_ingestion_lags(bronze: DataFrame) -> DataFrame:
    """Summarise, per airline, the days from a flight to its first record (lag) and its last (settling time).

    This shows how long a flight date must stay open for corrections. Percentiles are exact; each keeps one
    counter per distinct day count, so the aggregation state is bounded by the date range.
    """

    def percentile(fraction: float, column: str) -> Column:
        return F.expr(
            f"int(percentile_disc({fraction}) WITHIN GROUP (ORDER BY {column}))"
        )

    return (
        clean_records(bronze, FLIGHT_KEY)
        .withColumn("days", F.datediff("ingest_date", "fl_date"))
        .groupBy(*FLIGHT_KEY)
        .agg(F.min("days").alias("lag"), F.max("days").alias("settle"))
        .groupBy("airline")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(F.col("lag") > LATE_AFTER_DAYS).alias("late_flights"),
            percentile(0.5, "lag").alias("median_lag_days"),
            percentile(0.95, "lag").alias("p95_lag_days"),
            F.max("lag").alias("max_lag_days"),
            percentile(0.99, "settle").alias("p99_settle_days"),
        )
    )


def _deduplicate_daily(bronze: DataFrame, value_fields: Sequence[str]) -> DataFrame:
    """Keep the first record per flight and ingestion date, and add ``key_hash``."""
    deduplicated = keep_first_occurrences(
        clean_records(bronze, value_fields), [*FLIGHT_KEY, "ingest_date"], value_fields
    )
    return deduplicated.withColumn("key_hash", F.xxhash64(*FLIGHT_KEY))


def _flight_history_window() -> WindowSpec:
    return Window.partitionBy("key_hash", *FLIGHT_KEY).orderBy("ingest_date")
