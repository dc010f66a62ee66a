"""Detect changed date partitions so that downstream tables can be refreshed incrementally.

A partition's version is a hash of its files' paths, sizes and modification times, so it captures changes from any
writer without opening a file. A job saves the versions it started from and later compares them with the current ones.
"""

import json

from pyspark.sql import functions as F

from aerostrata.sources.parquet_table import ParquetTable, Partition

PartitionVersions = dict[Partition, int]

# Sentinel for files outside the standard partition layout, which may contain rows for any date.
WHOLE_TABLE: Partition = ()

_PARTITION_PATH_PATTERN = r"/(year=[1-9]\d*/month=[1-9]\d?(/day=[1-9]\d?)?)/[^/]*$"


def get_current_versions(table: ParquetTable) -> PartitionVersions:
    """Return the version of each partition that has files. There is at most one partition per day."""
    files_df = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table.path)
    )
    version_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    version_rows = (
        files_df.groupBy(F.regexp_extract("path", _PARTITION_PATH_PATTERN, 1))
        .agg(version_hash)
        .collect()
    )
    return {
        tuple(
            int(segment.partition("=")[2]) for segment in folder.split("/") if segment
        ): v
        for folder, v in version_rows
    }


def load_versions(table: ParquetTable, sidecar_name: str) -> PartitionVersions | None:
    """Load partition versions from one of the table's sidecar files, returning None if it is missing or empty."""
    text = table.note(sidecar_name)
    return (
        {tuple(partition): version for partition, version in json.loads(text)}
        if text
        else None
    )


def save_versions(
    table: ParquetTable, sidecar_name: str, versions: PartitionVersions
) -> None:
    table.set_note(sidecar_name, json.dumps(list(versions.items())))


def find_changed_partitions(
    previous: PartitionVersions | None, current: PartitionVersions
) -> list[Partition]:
    """Return the added, rewritten and removed partitions, or ``[WHOLE_TABLE]`` if they cannot be determined."""
    if previous is None:
        return [WHOLE_TABLE]
    changed = sorted({partition for partition, _ in previous.items() ^ current.items()})
    has_mixed_layouts = len({len(partition) for partition in previous | current}) > 1
    return [WHOLE_TABLE] if changed and has_mixed_layouts else changed
