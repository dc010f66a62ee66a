"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import itertools
import posixpath
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.errors import LakeError


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_to_uri(spark: SparkSession, path: str) -> str:
    """Return the file's URI as Spark reports it in ``_metadata.file_path``."""
    return (
        spark.read.format("binaryFile")
        .load(literal_pattern(path))
        .select("_metadata.file_path")
        .first()[0]
    )


def uri_to_path(uri: Column) -> Column:
    """Convert a file URI reported by a scan to the path format used by ``qualify_path`` and ``list_files``."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"^(\w+):///", "$1:/"
    )


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob and upstream file names are arbitrary."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_relative(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the paths under ``root`` that match a glob pattern, relative to ``root``."""
    fs, hadoop_path = resolve_path(spark, f"{literal_pattern(root)}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def count_matching_entries(
    spark: SparkSession, folder: str, name_pattern: re.Pattern
) -> int:
    """Recursively count the files and directories whose name contains a match for ``name_pattern``."""
    return sum(
        bool(name_pattern.search(posixpath.basename(path)))
        for path, _ in _walk(spark, folder)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every file, including hidden and empty files that Spark's sources skip.

    The full listing is held in driver memory, as it is whenever Spark plans a scan of the directory.
    """
    paths = (path for path, is_file in _walk(spark, folder) if is_file)
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


def _walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, bool]]:
    """Recursively yield ``(path, is_file)`` for each entry, listing every directory once."""
    fs, root = resolve_path(spark, folder)
    statuses_to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    to_scala_seq = getattr(spark._jvm, "scala.Predef").genericWrapArray

    def to_strings(java_array: JavaObject) -> list[str]:
        # Fetching elements individually would cost several JVM round trips per file.
        return to_scala_seq(java_array).mkString("\0").split("\0")

    pending_dirs = [root] if fs.isDirectory(root) else []
    while pending_dirs:
        statuses = fs.listStatus(pending_dirs.pop())
        for index, path, status in zip(
            range(len(statuses)),
            to_strings(statuses_to_paths(statuses)),
            to_strings(statuses),
        ):
            is_file = (
                f"path={path}; isDirectory=false" in status or statuses[index].isFile()
            )
            if not is_file:
                pending_dirs.append(statuses[index].getPath())
            yield path, is_file


def rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (fs, source), (_, target) = resolve_path(spark, source_path), resolve_path(
        spark, target_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise LakeError(f"could not rename {source_path} to {target_path}")


def require_disjoint_paths(
    spark: SparkSession, source_path: str, target_path: str
) -> None:
    """Raise if the paths overlap, since the target would either overwrite the source or be read as part of it."""
    source, target = (
        f"{qualify_path(spark, path).rstrip('/')}/"
        for path in (source_path, target_path)
    )
    if source.startswith(target) or target.startswith(source):
        raise LakeError(
            f"the source {source_path} and the target {target_path} must not contain each other"
        )


def find_existing_folders(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> list[str]:
    """Return the ``folders`` that exist under ``root``, using one listing per parent directory."""
    fs, hadoop_path = resolve_path(spark, root)
    existing = []
    for parent, siblings in itertools.groupby(sorted(folders), posixpath.dirname):
        pattern = posixpath.join(
            "/", parent, "{" + ",".join(map(posixpath.basename, siblings)) + "}"
        )
        statuses = fs.globStatus(hadoop_path.suffix(pattern)) or ()
        existing += [
            posixpath.join(parent, status.getPath().getName()) for status in statuses
        ]
    return existing


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning '' if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small binary file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
