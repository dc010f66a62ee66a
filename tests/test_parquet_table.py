"""Test reading and truncating individual table partitions."""

from aerostrata.sources.parquet_table import ParquetTable
from tests.support import values


def test_reads_only_requested_partitions_and_skips_missing_or_truncated(
    spark, tmp_path
):
    df = spark.createDataFrame(
        [(1, 1, 1), (2, 1, 11), (3, 1, 2), (4, 11, 1)], "id int, month int, day int"
    )
    table = ParquetTable(spark, str(tmp_path / "table"), ("month", "day"))

    def read_ids(*partitions):
        return values(
            table.read_partitions(partitions, df.schema, undeclared_too=True), "id"
        )

    assert read_ids((1, 1)) == []
    table.overwrite(df)
    table.empty_partitions([(1, 2), (5, 5)])
    assert read_ids((1, 1), (1, 2), (1, 3), (5, 5), (11, 1)) == [1, 4]
    assert read_ids((1, 2), (5, 5)) == read_ids() == []
