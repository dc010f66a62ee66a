"""Count the matching pairs of a band join (range join) without materializing them."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_band_pairs(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Return partial counts of the (probe, point) pairs that match on ``keys`` with the point in the probe's band.

    Both DataFrames must have the join keys, a non-negative integer ``position`` and a ``value``. A probe's band
    is the range ``[position, position + width)``. Summed over the result, ``pairs`` counts all pairs and
    ``pairs_below`` counts those where the point's value is less than the probe's.

    Uses square-root decomposition: a block holds ``sqrt(width)`` positions and a page holds that many blocks.
    A band splits into whole blocks from at most two pages and individual positions from at most two blocks.
    Each page and block is scanned once in value order with a running count per slot, and each probe sums the
    slots it covers. This takes two rows per point and at most four per probe, regardless of the number of pairs.
    Duplicate rows are pre-aggregated, and a skewed key is distributed across its pages and blocks.
    """
    num_slots = isqrt(width - 1) + 1
    weighted_df = (
        probes.withColumn("is_point", F.lit(False))
        .unionByName(points.withColumn("is_point", F.lit(True)))
        .groupBy(*keys, "is_point", "position", "value")
        .agg(F.count("*").alias("weight"))
    )
    spans = _explode_spans(weighted_df, width, num_slots).withColumn(
        "sweep_hash", F.xxhash64(*keys, "is_page", "unit")
    )

    # Sort probes before points of equal value so that ties are excluded from pairs_below.
    window = Window.partitionBy("sweep_hash", *keys, "is_page", "unit").orderBy(
        "value", "is_point"
    )
    window_frames = {
        "pairs": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
        "pairs_below": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
    }
    point_counts = [
        F.expr(f"sum(IF(is_point AND first_slot = {slot}, weight, 0))")
        for slot in range(num_slots)
    ]
    probe_weights = [
        F.expr(f"IF(first_slot <= {slot} AND {slot} < end_slot, weight, 0)")
        for slot in range(num_slots)
    ]
    pair_counts = {
        name: sum(
            weight * count.over(frame)
            for weight, count in zip(probe_weights, point_counts)
        )
        for name, frame in window_frames.items()
    }
    return (
        spans.withColumns(pair_counts)
        .filter(~F.col("is_point"))
        .select(*keys, *window_frames)
    )


def _explode_spans(df: DataFrame, width: int, num_slots: int) -> DataFrame:
    """Explode each probe or point into one row per block or page (``unit``) it covers, with its slot range.

    A block's slots are positions and a page's slots are blocks. A point occupies one slot at each level. A
    band covers individual positions in its first and last blocks, and the whole blocks between them.
    """
    is_point = F.col("is_point")
    is_page = F.col("is_page")
    position = F.col("position")
    block = F.expr(f"position DIV {num_slots}")
    last_block = F.expr(f"(position + {width}) DIV {num_slots}")
    start = F.when(~is_page, position).when(is_point, block).otherwise(block + 1)
    end = (
        F.when(is_point, start + 1)
        .when(is_page, last_block)
        .otherwise(position + width)
    )
    units = F.expr(
        f"array_distinct(array(start DIV {num_slots}, `end` DIV {num_slots}))"
    )
    unit_start = F.col("unit") * num_slots
    return (
        df.withColumn("is_page", F.explode(F.lit([False, True])))
        .withColumns({"start": start, "end": end})
        .withColumn("unit", F.explode(units))
        .withColumn("first_slot", F.greatest(F.col("start") - unit_start, F.lit(0)))
        .withColumn("end_slot", F.least(F.col("end") - unit_start, F.lit(num_slots)))
        .filter(F.col("first_slot") < F.col("end_slot"))
    )
