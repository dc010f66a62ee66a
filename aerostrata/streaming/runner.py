"""Start streaming queries that write their micro-batches with ``foreachBatch``."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aerostrata.jobs.merge import merge_into
from aerostrata.operators.dedup import replace_by_key
from aerostrata.session import with_settings
from aerostrata.sources.parquet_table import ParquetTable
from aerostrata.sources.scratch import Staged


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming query.

    With an ``interval`` such as '1 minute', the query keeps running. Without one, it processes all available
    input and stops, to be restarted by a scheduler or an upload notification. ``files_per_batch`` splits a
    backlog into micro-batches, each of which is committed on completion.

    ``state_partitions`` is the number of state store partitions and defaults to the session's shuffle partitions.
    Spark fixes it on the first start and runs a task for each one in every micro-batch, however small.
    """

    checkpoint_path: str
    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


def start_foreach_batch(
    stream_df: DataFrame,
    config: Progress,
    write_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch. The last batch may be replayed after a restart."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    if config.state_partitions:
        stream_df = _with_isolated_session(stream_df, config.state_partitions)
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", config.checkpoint_path)
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .start()
    )


def _with_isolated_session(stream_df: DataFrame, shuffle_partitions: int) -> DataFrame:
    """Bind the stream to a copy of its session, so that ``shuffle_partitions`` does not affect other queries."""
    shared_session = stream_df.sparkSession
    isolated_session = with_settings(
        shared_session, {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
    )
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(f"global_temp.{view_name}")
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)


def start_upserts(
    aggregated_df: DataFrame,
    config: Progress,
    table: ParquetTable,
    afterwards: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table, rewriting only the partitions whose groups changed.

    The table's key must uniquely identify a group, and its partition columns must be determined by that key.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        # Stage the batch so the stateful operators run only once, however many times the merge reads it.
        with Staged(batch_df) as changes:
            merge_into(
                table,
                changes.rows,
                partial(replace_by_key, keys=table.key),
                afterwards=afterwards,
            )

    return start_foreach_batch(
        aggregated_df, config, upsert_batch, output_mode="update"
    )
