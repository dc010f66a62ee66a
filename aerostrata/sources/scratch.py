"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

What is stored there outlives any executor. Folders that back a returned DataFrame stay after the job, so
give the shared folder an expiry rule.
"""

import os
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerostrata.errors import LakeError
from aerostrata.sources import files


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then uses ``$AEROSTRATA_SCRATCH``, or a folder in its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise LakeError("set spark.checkpoint.dir to a folder that all executors share")
    return (
        os.environ.get("AEROSTRATA_SCRATCH")
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class Staged:
    """A DataFrame materialized to a new scratch table.

    ``rows`` reads the table back. ``row_count`` and the aggregates in ``metrics`` are observed during the write,
    so they need no extra pass. ``rows_per_file`` caps the file size for downstream tasks that sort the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        rows_per_file: int | None = None,
    ):
        spark = rows.sparkSession
        self._path = new_scratch_path(spark, "staged")
        observation = Observation()
        aggregates = {"row_count": F.count(F.lit(1)), **(metrics or {})}
        observed_df = rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
        writer = (
            observed_df.write.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else observed_df.write
        )
        writer.parquet(self._path)
        self.metrics: dict[str, Any] = observation.get
        self.row_count: int = self.metrics.pop("row_count")
        self.rows = spark.read.schema(rows.schema).parquet(self._path)

    @property
    def path(self) -> str:
        return self._path

    def discard(self) -> None:
        """Delete the scratch table that this object wrote."""
        fs, hadoop_path = files.resolve_path(self.rows.sparkSession, self._path)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to a new scratch table, and read it back.

    Downstream queries benefit from column pruning, and Spark uses the actual size in bytes to decide whether to
    broadcast the result in a join.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
