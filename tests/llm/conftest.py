import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerostrata.llm.queries import BYTE_VOCABULARY
from aerostrata.llm.tokenizing import read_vocabulary
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_edge_case_documents

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = [
    "row",
    "document",
    "node",
    "root",
    "key",
    "size",
    "start",
    "copies",
    "count",
    "first",
    "_0",
    "a.b",
]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(
        make_edge_case_documents(), DOCUMENTS_SCHEMA
    ).repartition(3)


@pytest.fixture
def no_documents(spark, tmp_path):
    """An empty DataFrame, read from disk so that the optimizer cannot tell it is empty."""
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "nothing"))
    return spark.read.parquet(str(tmp_path / "nothing"))


@pytest.fixture(scope="session")
def clashing():
    """Return a function that adds a string column for each of ``CLASHING_NAMES`` and any extra names."""

    def add_columns(df, *extra_names):
        return df.select(
            "*",
            *(F.lit("mine").alias(name) for name in [*CLASHING_NAMES, *extra_names])
        )

    return add_columns


@pytest.fixture(scope="session")
def untouched():
    """Return a predicate that checks collected rows are non-empty and their ``CLASHING_NAMES`` columns unchanged."""
    return lambda rows: bool(rows) and all(
        row[name] == "mine" for row in rows for name in CLASHING_NAMES
    )


@pytest.fixture(scope="session")
def byte_vocabulary():
    return read_vocabulary(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def byte_ids(byte_vocabulary):
    """Return a reference encoder that tokenizes a whole text with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(byte_vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
