"""Roll back a withdrawn upload from silver, rewriting only the partitions that contain its rows."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.jobs.merge import (
    recover_interrupted_merge,
    rewrite_partitions,
    read_partitions_for_rewrite,
)
from aerostrata.jobs.silver import LoadOptions
from aerostrata.operators.cleaning import add_provenance, to_silver_rows, clean_records
from aerostrata.operators.dedup import keep_latest_records
from aerostrata.operators.expectations import violation_counts
from aerostrata.schema import FLIGHT_KEY, SILVER
from aerostrata.sources.audit_log import now
from aerostrata.sources.silver import read_silver, get_silver_merge_target

_WITHDRAWN_UPLOADS_MARKER = "withdrawn_uploads"


def withdraw_upload(
    raw: DataFrame,
    silver_path: str,
    upload: int | str,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Remove an upload's rows from silver, restoring each flight from its latest remaining record in ``raw``, if any.

    ``upload`` is an ``upload_id``, or a ``source_file`` if it is a string. Restored rows are validated before the
    table is modified. Withdrawn uploads are tracked until the next full load, so that a later withdrawal cannot
    restore their rows. Returns silver with a ``restored`` flag.
    """
    spark, run_time = raw.sparkSession, now()
    silver = get_silver_merge_target(spark, silver_path, options.grain)
    recover_interrupted_merge(silver)
    upload_col = "source_file" if isinstance(upload, str) else "upload_id"
    withdrawn = json.loads(silver.note(_WITHDRAWN_UPLOADS_MARKER) or "{}")
    withdrawn[upload_col] = sorted({*withdrawn.get(upload_col, []), upload})
    is_withdrawn = F.col(upload_col).eqNullSafe(upload)
    is_restored = F.col("ingestion_timestamp").eqNullSafe(run_time)

    if partitions := silver.partitions_of(
        read_silver(spark, silver_path).filter(is_withdrawn)
    ):
        existing = read_partitions_for_rewrite(silver, partitions, SILVER)
        remaining = add_provenance(raw)
        for col_name, uploads in withdrawn.items():
            remaining = remaining.filter(
                ~F.col(col_name).isin(uploads).eqNullSafe(True)
            )
        affected_keys = existing.filter(is_withdrawn).select(*FLIGHT_KEY)
        latest = keep_latest_records(
            clean_records(remaining).join(affected_keys, list(FLIGHT_KEY), "left_semi")
        )
        restored = to_silver_rows(latest, run_time, options.data_source).select(
            *SILVER.names
        )
        updated = existing.filter(~is_withdrawn).unionByName(
            restored, allowMissingColumns=True
        )
        rewrite_partitions(
            silver, partitions, updated, violation_counts(among=is_restored)
        ).discard()
    silver.set_note(_WITHDRAWN_UPLOADS_MARKER, json.dumps(withdrawn))
    return read_silver(spark, silver_path).withColumn("restored", is_restored)
