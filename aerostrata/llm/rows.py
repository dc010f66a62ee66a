"""Helpers for passing input columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with an operator's own columns."""
    return F.struct("*").alias("row")


def pack_row_without_text() -> Column:
    """Like ``pack_row`` but with empty ``text``, for operators that handle the text separately and restore it."""
    return F.struct("*").withField("text", F.lit("")).alias("row")


def unpack_row(df: DataFrame, *names: str, **expressions: Column) -> DataFrame:
    """Expand the ``row`` struct and add the given columns, replacing any packed column of the same name."""
    extra_columns = {name: F.col(name) for name in names} | expressions
    row_columns = {
        name.lower() if name.lower() in extra_columns else name: F.col("row").getField(
            name
        )
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(column.alias(name) for name, column in (row_columns | extra_columns).items())
    )


def document_key() -> Column:
    """Build a non-null key that distinguishes documents with null or duplicate ids. Keys sort by id, nulls first."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")
