"""Readers for raw flight CSV files, partitioned by ingestion date (``year=YYYY/month=MM/day=DD``).

All files are treated as data except markers (``_*``, ``.*``) and unfinished uploads (``*.tmp``). Bulk uploads
share one header and are read line by line. Small uploads with schema drift are read as whole files with
``read_drops``.

Within an ingestion date, rows follow *landing order*: file arrival time, then file path, then position in the
file. Loads and the index both derive this order from the columns that ``with_source`` adds.
"""

import csv
import itertools
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from aerostrata.errors import EmptyInputError, HeaderError
from aerostrata.functions.parsing import parse_partition_date
from aerostrata.functions.times import utc_date
from aerostrata.operators.cleaning import normalize_columns, replace_null_tokens
from aerostrata.schema import (
    FLIGHT_FIELDS,
    LONG,
    REQUIRED_FIELDS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from aerostrata.sources import files
from aerostrata.sources.parquet_table import scan_in_even_splits, create_empty_df
from aerostrata.sources.tables import file_stream_reader

LOADED = "loaded"
MARKER = "marker"
UNFINISHED = "unfinished"

# A glob cannot express "not *.tmp", so this pattern enumerates every other suffix.
_LISTING_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "{*[^p],*[^m]p,*[^t]mp,*[^.]tmp,p,mp,tmp}",
}
_EXCLUDED_NAMES = re.compile(r"\A[_.]|\.tmp\Z")
_PATH_BATCH_SIZE = 10_000

# Each file gets its own parser, which by default allocates a 2 MB buffer regardless of file size.
_PARSER_OPTIONS = {"inputBufferSize": 1 << 14}

# Holds the raw text of each line that has too few or too many fields.
_CORRUPT_RECORD_COLUMN = "_ragged_line"

# The fixed schema of Spark's ``binaryFile`` source.
_BINARY_FILE = build_schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)


@dataclass(frozen=True)
class CsvLayout:
    """CSV format options for a feed.

    ``header``: the column names in file order. If omitted, they are inferred from one of the files.
    ``multi_line``: quoted values may contain line breaks. Spark then cannot split a file across tasks.
    ``null_tokens``: strings such as ``NA`` to treat as null, in addition to empty fields.
    ``order_by_name``: order each day's files by name, for when modification times are unreliable (e.g. after a copy).
    """

    header: Sequence[str] | None = None
    multi_line: bool = False
    null_tokens: Sequence[str] = ()
    order_by_name: bool = False

    def reader_options(self) -> dict[str, object]:
        # With enforceSchema disabled, a mismatched header fails the read instead of mapping columns by position.
        csv_options = {
            "header": True,
            "enforceSchema": False,
            "escape": '"',
            "multiLine": self.multi_line,
        }
        return {
            **_LISTING_OPTIONS,
            **_PARSER_OPTIONS,
            **csv_options,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
            "columnPruning": False,
        }


def read_bronze(
    spark: SparkSession,
    path: str,
    layout: CsvLayout = CsvLayout(),
    with_source: bool = False,
) -> DataFrame:
    """Read all rows under ``path`` as strings, with normalised column names and the partition's ``ingest_date``.

    ``with_source`` adds the ``LANDING_ORDER`` columns and uses the arrival date for files outside a date partition.
    """
    patterns = [files.literal_pattern(_require_existing_path(spark, path))]
    return _read_csv(
        spark,
        patterns,
        _build_string_schema(spark, patterns, layout),
        layout,
        with_source,
    )


def read_bronze_files(
    spark: SparkSession, paths: Iterable[str], layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read only the given files, like ``read_bronze`` with source columns. Paths are processed in batches."""
    patterns = map(files.literal_pattern, paths)
    schema = None
    batch_dfs = []
    while batch := list(itertools.islice(patterns, _PATH_BATCH_SIZE)):
        schema = schema or _build_string_schema(spark, batch, layout)
        batch_dfs.append(_read_csv(spark, batch, schema, layout, with_source=True))
    return reduce(
        DataFrame.union,
        batch_dfs
        or [
            create_empty_df(spark, build_schema(**dict.fromkeys(FLIGHT_FIELDS, STRING)))
        ],
    )


def stream_bronze(
    spark: SparkSession,
    path: str,
    layout: CsvLayout = CsvLayout(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows of ``read_bronze``, reading each file once. Call ``add_line_numbers`` on each micro-batch."""
    pattern = files.literal_pattern(_require_existing_path(spark, path))
    reader = file_stream_reader(
        spark, _build_string_schema(spark, [pattern], layout), files_per_batch
    )
    return _to_raw_rows(
        reader.options(**layout.reader_options()).csv(pattern), layout, with_source=True
    )


def add_line_numbers(raw: DataFrame) -> DataFrame:
    """Add ``source_line`` in scan order. It increases monotonically within each file block."""
    return raw.withColumn("source_line", F.monotonically_increasing_id())


def list_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` of each non-empty data file that has landed."""
    reader = spark.read.options(**_LISTING_OPTIONS).format("binaryFile")
    return reader.load(
        files.literal_pattern(_require_existing_path(spark, path))
    ).select("path")


def stream_landed_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new data file. Files are never opened, so a corrupt one cannot fail the stream."""
    reader = (
        file_stream_reader(spark, _BINARY_FILE, files_per_batch)
        .options(**_LISTING_OPTIONS)
        .format("binaryFile")
    )
    return reader.load(
        files.literal_pattern(_require_existing_path(spark, path))
    ).select("path")


def count_excluded_files(spark: SparkSession, path: str) -> int:
    """Count the markers and unfinished uploads under ``path`` that the readers skip."""
    return files.count_matching_entries(
        spark, _require_existing_path(spark, path), _EXCLUDED_NAMES
    )


def list_bronze(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``file_name`` and ``disposition`` of all files under ``path``, even hidden or empty ones."""
    name = F.substring_index("path", "/", -1)
    disposition = (
        F.when(name.rlike("^[_.]"), MARKER)
        .when(name.endswith(".tmp"), UNFINISHED)
        .otherwise(LOADED)
    )
    listing = files.list_files(spark, _require_existing_path(spark, path))
    return listing.withColumns({"file_name": name, "disposition": disposition})


def read_drops(
    spark: SparkSession, path: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read each upload under ``path`` as one row with the ``csv_drops`` schema.

    ``manifest`` lists uploads by ``upload_id``, ``object_key`` and ``uploaded_at``. Each is read from its key
    under ``path``, or from ``stored_as`` if that column exists; a missing file yields an empty body. Without a
    manifest, every data file is an upload, with its path hash as the ID and its modification time as the upload time.
    """
    bodies = (
        spark.read.options(**_LISTING_OPTIONS)
        .text(
            files.literal_pattern(_require_existing_path(spark, path)), wholetext=True
        )
        .select(
            files.uri_to_path(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_modification_time").alias("uploaded_at"),
            "value",
        )
    )
    if manifest is None:
        data_files = list_bronze(spark, path).filter(F.col("disposition") == LOADED)
        uploads = data_files.withColumns(
            {"upload_id": F.xxhash64("path"), "object_key": F.col("path")}
        )
    else:
        path_column = "stored_as" if "stored_as" in manifest.columns else "object_key"
        uploads = manifest.withColumn(
            "path", F.concat(F.lit(f"{files.qualify_path(spark, path)}/"), path_column)
        )
        bodies = bodies.drop("uploaded_at")
    body = F.coalesce("value", F.lit("")).alias("body")
    return uploads.join(bodies, "path", "left").select(
        "upload_id", "object_key", "uploaded_at", body
    )


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, path):
        raise EmptyInputError(f"there is no bronze folder at {path}")
    return path


def _read_csv(
    spark: SparkSession,
    patterns: list[str],
    schema: StructType,
    layout: CsvLayout,
    with_source: bool,
) -> DataFrame:
    def scan(session: SparkSession) -> DataFrame:
        csv_df = (
            session.read.schema(schema).options(**layout.reader_options()).csv(patterns)
        )
        return _to_raw_rows(csv_df, layout, with_source)

    raw = scan_in_even_splits(spark, scan)
    return add_line_numbers(raw) if with_source else raw


def _build_string_schema(
    spark: SparkSession, patterns: list[str], layout: CsvLayout
) -> StructType:
    header = layout.header or _sample_header(spark, patterns) or FLIGHT_FIELDS
    names = header if layout.multi_line else [*header, _CORRUPT_RECORD_COLUMN]
    return StructType([StructField(name, STRING) for name in names])


def _sample_header(spark: SparkSession, patterns: list[str]) -> list[str] | None:
    lines = spark.read.options(**_LISTING_OPTIONS).text(patterns)
    header_row = lines.filter(
        (F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")
    ).first()
    return next(csv.reader([header_row.value])) if header_row else None


def _to_raw_rows(csv_df: DataFrame, layout: CsvLayout, with_source: bool) -> DataFrame:
    normalized = normalize_columns(csv_df)
    missing = [name for name in REQUIRED_FIELDS if name not in normalized.columns]
    if missing:
        raise HeaderError(f"the CSV header lacks {', '.join(missing)}")
    metadata = csv_df.metadataColumn("_metadata")
    source_columns = {"ingest_date": parse_partition_date(metadata["file_path"])}
    if with_source:
        source_columns = {
            "ingest_date": F.coalesce(
                source_columns["ingest_date"],
                utc_date(metadata["file_modification_time"]),
            ),
            "landed_at": F.when(
                F.lit(not layout.order_by_name), metadata["file_modification_time"]
            ),
            "source_file": metadata["file_path"],
            "source_block": metadata["file_block_start"],
        }
    validated = (
        normalized
        if layout.multi_line
        else normalized.filter(_require_closed_quotes(metadata["file_path"]))
    )
    return replace_null_tokens(
        validated.withColumns(source_columns).drop(_CORRUPT_RECORD_COLUMN),
        layout.null_tokens,
    )


def _require_closed_quotes(file_path: Column) -> Column:
    """Build a predicate that raises on a corrupt record with an odd number of quotes and is otherwise true.

    Such records result from a line break inside a quoted value.
    """
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    error_template = "%s has an unclosed quote in the line that starts '%s'; if values hold line breaks, use --multi-line"
    quotes_balanced = corrupt_record.isNull() | (
        F.regexp_count(corrupt_record, F.lit('"')) % 2 == 0
    )
    # Referencing fl_date also stops Spark from rejecting a query that reads only the corrupt record column.
    line_prefix = F.coalesce(corrupt_record.substr(1, 40), "fl_date")
    return F.assert_true(
        quotes_balanced, F.format_string(error_template, file_path, line_prefix)
    ).isNull()
