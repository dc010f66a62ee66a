"""Safely replace a published table by staging a new version and swapping it in.

The new version is written to a staging directory and swapped in with two renames only once it is complete and
validated. A marker file records the pending version so that the next job can finish an interrupted swap. The
previous version is retained under ``_versions`` for rollback; no job deletes it.
"""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aerostrata.sources import files
from aerostrata.sources.scratch import materialize

_MAX_CONCURRENT_RENAMES = 4


@dataclass(frozen=True)
class StagedVersion:
    """A staged ``version`` of some or all partitions of the table at ``table_path``."""

    spark: SparkSession
    table_path: str
    version: str

    @property
    def path(self) -> str:
        return _version_path(self.spark, self.table_path, f"draft-{self.version}")

    def swap_folders(self, pattern: str) -> None:
        """Swap the staged directories matching a glob pattern into the table. Safe to retry if interrupted."""
        staging_path = self.path
        backup_path = _version_path(
            self.spark, self.table_path, f"folders-until-{self.version}"
        )
        if not files.exists(self.spark, staging_path):
            raise LakeError(f"the draft {staging_path} is gone")
        staged_folders = files.glob_relative(self.spark, staging_path, pattern)
        existing_folders = set(
            files.find_existing_folders(self.spark, self.table_path, staged_folders)
        )

        def swap_folder(folder: str) -> None:
            if folder in existing_folders:
                files.rename(
                    self.spark, f"{self.table_path}/{folder}", f"{backup_path}/{folder}"
                )
            files.rename(
                self.spark, f"{staging_path}/{folder}", f"{self.table_path}/{folder}"
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(swap_folder, staged_folders))
        self.spark.catalog.refreshByPath(self.table_path)


@contextmanager
def new_draft(spark: SparkSession, path: str) -> Iterator[StagedVersion]:
    """Yield a new staged version of the table at ``path``, deleting it if the block raises."""
    staged = StagedVersion(
        spark, path, f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )
    try:
        yield staged
    except Exception:
        fs, hadoop_path = files.resolve_path(spark, staged.path)
        fs.delete(hadoop_path, True)
        raise


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and publish it as the table at ``path`` if the block succeeds."""
    recover_interrupted_swap(spark, path)
    with new_draft(spark, path) as staged:
        yield staged.path
    files.write_text_file(spark, _version_path(spark, path, "pending"), staged.version)
    recover_interrupted_swap(spark, path)


def publish(df: DataFrame, path: str | None) -> DataFrame:
    """Publish ``df`` as a new table version and read it back. Uses a scratch table if ``path`` is None."""
    if path is None:
        return materialize(df)
    with new_version(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pending_version(spark: SparkSession, path: str) -> str:
    """Return the version whose swap has not completed, or '' if there is none."""
    return files.read_text_file(spark, _version_path(spark, path, "pending"))


def recover_interrupted_swap(spark: SparkSession, path: str) -> None:
    """Finish swapping in the pending version, if there is one."""
    if not (version := pending_version(spark, path)):
        return
    staging_path = _version_path(spark, path, f"draft-{version}")
    if files.exists(spark, staging_path):
        if files.exists(spark, path):
            files.rename(spark, path, _version_path(spark, path, f"until-{version}"))
        files.rename(spark, staging_path, path)
    files.write_text_file(spark, _version_path(spark, path, "pending"), "")
    spark.catalog.refreshByPath(path)


def _version_path(spark: SparkSession, path: str, name: str) -> str:
    parent, _, table_name = files.qualify_path(spark, path).rpartition("/")
    return f"{parent}/_versions/{table_name}/{name}"
