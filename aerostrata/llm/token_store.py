"""Store a tokenized corpus as a directory of bit-packed files, sorted by ascending document id.

Executors read and write through Arrow file systems (a shared mount, HDFS, S3 or GCS). Each file is written to a
temporary path and renamed when complete, and ``manifest.json``, which lists the files, is written last. Failed or
retried tasks therefore never expose a partial file to readers.
"""

import itertools
import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.errors import LakeError
from aerostrata.llm.batches import (
    BATCH_BYTES,
    find_run_starts,
    ship_library,
    split_batch,
)
from aerostrata.llm.token_file import TokenFileReader, TokenFileWriter, min_bit_width
from aerostrata.llm.tokenizing import ID_TYPE, DocumentEncoder, ids_as_bytes
from aerostrata.sources import files

MANIFEST = "manifest.json"


def write_token_store(
    documents: DataFrame, path: str, encoder: DocumentEncoder
) -> None:
    """Tokenize (``doc_id``, ``text``) rows into the new directory ``path``, one file per shuffle partition.

    Null and empty texts are stored as just the end token, and long texts are not truncated. Null document ids sort
    first. Duplicate rows are kept, and rows with the same id are sorted by text. Other columns are ignored. Empty
    input produces a store with no token files.
    """
    spark = documents.sparkSession
    if files.exists(spark, path):
        raise LakeError(f"{path} exists; a token store needs a new folder")
    ship_library(spark)
    store_dir = files.qualify_path(spark, path)
    bits = min_bit_width(encoder.id_count)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            file_name = f"tokens-{TaskContext.get().partitionId():06d}.bin"
            counts = _write_file(
                itertools.chain([first_batch], batches),
                store_dir,
                file_name,
                encoder,
                bits,
            )
            yield pa.RecordBatch.from_pylist([{"name": file_name, **counts}])

    sorted_docs = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", F.substring("text", 1, 32))
        .sortWithinPartitions("doc_id", "text")
    )
    # Only one row per file is collected to the driver.
    file_stats = sorted(
        sorted_docs.mapInArrow(
            write_partition, "name string, n_documents long, n_tokens long"
        ).collect()
    )
    starts = itertools.accumulate((row.n_tokens for row in file_stats), initial=0)
    entries = [
        row.asDict() | {"start": start} for row, start in zip(file_stats, starts)
    ]
    manifest = {"bits": bits, "end_id": encoder.end_id, "files": entries}
    files.write_text_file(spark, f"{store_dir}/{MANIFEST}", json.dumps(manifest))


def _write_file(
    batches: Iterator[pa.RecordBatch],
    store_dir: str,
    file_name: str,
    encoder: DocumentEncoder,
    bits: int,
) -> dict[str, int]:
    fs, fs_path = _resolve_file_system(store_dir)
    fs.create_dir(fs_path)
    temp_path = f"{fs_path}/.{file_name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink:
        writer = TokenFileWriter(sink, bits)
        for batch in batches:
            for chunk in split_batch(batch, "text"):
                writer.add(chunk["doc_id"], *encoder.encode(chunk["text"]))
        writer.finish()
    fs.move(temp_path, f"{fs_path}/{file_name}")
    return {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and binary ``ids``.

    Token ids are encoded as little-endian unsigned 32-bit integers. Each file is read by a separate task.
    """
    ship_library(spark)
    store_dir = files.qualify_path(spark, path)
    if not (manifest := files.read_text_file(spark, f"{store_dir}/{MANIFEST}")):
        raise LakeError(f"there is no finished token store at {path}")
    entries = json.loads(manifest)["files"]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_idx in batch["id"].to_pylist():
                yield from _read_file(
                    f"{store_dir}/{entries[file_idx]['name']}",
                    entries[file_idx]["start"],
                )

    file_indices = spark.range(0, len(entries), numPartitions=max(1, len(entries)))
    return file_indices.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_file(path: str, base_offset: int) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _resolve_file_system(path)
    with fs.open_input_file(fs_path) as source:
        reader = TokenFileReader(source)
        batch_starts = find_run_starts(
            reader.offsets[:-1] * ID_TYPE.itemsize // BATCH_BYTES
        )
        for start, end in itertools.pairwise([*batch_starts, len(reader.doc_ids)]):
            offsets = reader.offsets[start : end + 1]
            ids = ids_as_bytes(
                reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            columns = [
                reader.doc_ids[start:end],
                base_offset + offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_range(path: str, start: int, end: int) -> np.ndarray:
    """Read the token ids in the offset range ``[start, end)`` without Spark, e.g. from a training loop."""
    fs, fs_path = _resolve_file_system(path)
    with fs.open_input_stream(f"{fs_path}/{MANIFEST}") as manifest:
        entries = json.loads(manifest.read())["files"]
    chunks = [np.empty(0, ID_TYPE)]
    for entry in entries:
        local_start = max(start - entry["start"], 0)
        local_end = min(end - entry["start"], entry["n_tokens"])
        if local_start < local_end:
            with fs.open_input_file(f"{fs_path}/{entry['name']}") as source:
                chunks.append(TokenFileReader(source).read(local_start, local_end))
    return np.concatenate(chunks)


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Hadoop-style path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", path)))
