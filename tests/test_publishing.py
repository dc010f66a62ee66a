"""Test that a user-specified table is replaced only after a complete write and is never deleted."""

import pytest
from pyspark.sql import functions as F

from aerostrata.sources.publishing import publish
from tests.support import values


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "scores")
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="no space left"):
        publish(spark.range(3).filter(F.raise_error("no space left").isNull()), path)
    assert values(spark.read.parquet(path), "id") == [0, 1, 2]


def test_publish_can_replace_its_source_and_archives_previous_version(spark, tmp_path):
    path = str(tmp_path / "scores")
    original_df = publish(spark.range(3), path)
    assert values(publish(original_df.filter("id > 0"), path), "id") == [1, 2]
    (archived_path,) = tmp_path.glob("_versions/scores/until-*")
    assert values(spark.read.parquet(str(archived_path)), "id") == [0, 1, 2]
