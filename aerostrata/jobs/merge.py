"""Crash-safe merges and partition rewrites.

Spark deletes a partition's old files before it moves the new ones in, so a crash in between would lose rows.
New data is therefore staged in the shared scratch directory or next to the table, and a marker in the table
points to it until the commit completes. A merge that finds this marker first recovers the interrupted one.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.types import StructType

from aerostrata.errors import LakeError, ValidationError
from aerostrata.operators.expectations import enforce_rules
from aerostrata.sources.parquet_table import ParquetTable, Partition
from aerostrata.sources.publishing import (
    StagedVersion,
    recover_interrupted_swap,
    new_draft,
    pending_version,
)
from aerostrata.sources.scratch import Staged

# Takes the existing rows of the affected partitions and the changes, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_PENDING_MERGE_MARKER = "pending_merge"


def merge_into(
    table: ParquetTable,
    changes_df: DataFrame,
    merge_fn: MergeFunction,
    afterwards: Callable[[DataFrame], None] | None = None,
) -> None:
    """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

    ``changes_df`` is read twice, first only to find its partitions. The ``afterwards`` callback receives the merged
    rows so it can update derived tables. If ``merge_fn`` is idempotent, so is the merge.
    """
    partitions = table.partitions_of(changes_df)
    existing_df = read_partitions_for_rewrite(table, partitions, changes_df.schema)
    if partitions:
        with rewrite_partitions(
            table, partitions, merge_fn(existing_df, changes_df)
        ) as merged:
            if afterwards:
                afterwards(merged.rows)


def read_partitions_for_rewrite(
    table: ParquetTable, partitions: Sequence[Partition], schema: StructType
) -> DataFrame:
    """Recover any interrupted write, then read ``partitions``, including columns not declared in ``schema``."""
    recover_interrupted_merge(table)
    return table.read_partitions(partitions, schema, undeclared_too=True)


def rewrite_partitions(
    table: ParquetTable,
    partitions: Sequence[Partition],
    df: DataFrame,
    violations: Mapping[str, Column] | None = None,
    metrics: Mapping[str, Column] | None = None,
) -> Staged:
    """Overwrite ``partitions`` with ``df`` and return the staged copy, which the caller must discard.

    ``violations`` holds expressions that count load rule violations. The rules are enforced before the table changes.
    """
    staged = Staged(
        df, {"filled": table.partition_set(), **(violations or {}), **(metrics or {})}
    )
    if violations:
        try:
            enforce_rules(staged.metrics)
        except ValidationError:
            staged.discard()
            raise
    partitions_to_clear = sorted(
        set(partitions) - set(map(tuple, staged.metrics["filled"]))
    )
    table.set_note(
        _PENDING_MERGE_MARKER,
        json.dumps({"staged": staged.path, "emptied": partitions_to_clear}),
    )
    _commit_partitions(table, staged.rows, staged.row_count, partitions_to_clear)
    return staged


def overwrite_partitions_dynamically(
    table: ParquetTable,
    df: DataFrame,
    violations: Mapping[str, Column],
    metrics: Mapping[str, Column],
) -> dict[str, int]:
    """Overwrite the partitions present in ``df`` with one write and no shuffle, and return the observed ``metrics``.

    ``violations`` are checked as in ``rewrite_partitions``. Replaced directories are retained like any old version.
    """
    observation = Observation()
    observed_df = df.observe(
        observation,
        *(expr.alias(name) for name, expr in {**violations, **metrics}.items()),
    )
    with new_draft(table.spark, table.path) as staged_version:
        observed_df.write.parquet(
            staged_version.path,
            partitionBy=list(table.partition_by),
            compression="snappy",
        )
        enforce_rules(observation.get)
    table.set_note(_PENDING_MERGE_MARKER, json.dumps({"draft": staged_version.version}))
    _commit_partitions(table, staged_version)
    return observation.get


def recover_interrupted_merge(table: ParquetTable) -> None:
    """Commit any data left pending by an interrupted load or merge."""
    recover_interrupted_swap(table.spark, table.path)
    if marker := table.note(_PENDING_MERGE_MARKER):
        pending = json.loads(marker)
        if "draft" in pending:
            _commit_partitions(
                table, StagedVersion(table.spark, table.path, pending["draft"])
            )
        else:
            staged_df = table.spark.read.parquet(pending["staged"])
            _commit_partitions(table, staged_df, staged_df.count(), pending["emptied"])


def require_no_pending_merge(table: ParquetTable) -> None:
    """Raise ``LakeError`` if a load or merge is pending, since the table may be missing partitions."""
    if table.note(_PENDING_MERGE_MARKER) or pending_version(table.spark, table.path):
        raise LakeError(
            f"a load or merge into {table.path} has not finished; run it again first"
        )


def _commit_partitions(
    table: ParquetTable,
    source: DataFrame | StagedVersion,
    row_count: int | None = None,
    partitions_to_clear: Sequence[Partition] = (),
) -> None:
    table.overwrite_partitions(source, row_count)
    table.empty_partitions(partitions_to_clear)
    table.set_note(_PENDING_MERGE_MARKER, "")
