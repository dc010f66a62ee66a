import pytest
from pyspark.sql import functions as F

from aerostrata.llm.sampling import sample_by_hash


@pytest.mark.parametrize("total", [0, 7, 50_000])
def test_samples_distinct_rows_with_lowest_hashes(spark, total):
    df = spark.range(total).selectExpr("id DIV 2 AS key")
    assert sample_by_hash(df, "key", 20, total).collect() == df.distinct().orderBy(
        F.xxhash64("key")
    ).take(20)
