"""Run NumPy code on Arrow batches of bounded size."""

import functools
import io
import itertools
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from aerostrata.sources import files
from aerostrata.sources.scratch import new_scratch_path

# Intermediate arrays are roughly a dozen times larger than the input text.
BATCH_BYTES = 1 << 21


def map_column(
    df: DataFrame,
    source_col: str,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]],
    schema: str,
    keep_source: bool = True,
) -> DataFrame:
    """Apply ``func`` to chunks of ``source_col`` and append the results as the columns defined by ``schema``.

    Each chunk holds about ``BATCH_BYTES`` bytes or elements; values are never split across chunks. Input columns
    with the same name as an output column are replaced.
    """
    ship_library(df.sparkSession)
    new_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in new_schema]
    columns = df.columns
    source_idx = [name.lower() for name in columns].index(source_col)
    drop_cols = {*new_schema.names} if keep_source else {*new_schema.names, source_col}
    keep_indices = [
        i for i, name in enumerate(columns) if name.lower() not in drop_cols
    ]
    renamed = df.toDF(*(f"_{i}" for i in range(len(columns))))
    output_schema = StructType(
        [renamed.schema[i] for i in keep_indices] + new_schema.fields
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, source_idx):
                values = map(_to_arrow_array, func(chunk[source_idx]), arrow_types)
                yield pa.record_batch(
                    [*(chunk[i] for i in keep_indices), *values],
                    names=output_schema.names,
                )

    return renamed.mapInArrow(append_columns, output_schema).toDF(
        *(columns[i] for i in keep_indices), *new_schema.names
    )


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def split_batch(batch: pa.RecordBatch, column: int | str) -> Iterator[pa.RecordBatch]:
    """Split a batch where the cumulative string or list length of ``column`` crosses a multiple of ``BATCH_BYTES``."""
    chunk_ids = np.cumsum(_value_lengths(batch[column])) // BATCH_BYTES
    for start, end in itertools.pairwise([*find_run_starts(chunk_ids), len(chunk_ids)]):
        yield batch.slice(start, end - start)


def _value_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_value_lengths, values.flatten()))
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast strings to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets, treating nulls as empty."""
    texts = as_bytes(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors as a zip, so Python workers can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, module in _iter_module_files(
            resources.files("aerostrata"), "aerostrata"
        ):
            archive.writestr(name, module.read_bytes())
    path = files.qualify_path(spark, f"{new_scratch_path(spark, 'aerostrata')}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_module_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
