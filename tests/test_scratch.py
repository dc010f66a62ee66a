"""Test scratch directory resolution and cleanup of staged data."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from aerostrata.errors import LakeError
from aerostrata.sources.scratch import Staged, get_scratch_dir


def test_staged_data_is_written_to_checkpoint_dir_and_removed_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Staged(spark.range(5), {"total": F.sum("id")}) as staged:
        assert (staged.row_count, staged.metrics, staged.rows.count()) == (
            5,
            {"total": 10},
            5,
        )
        assert Path(staged.path).parent == checkpoint_dir and Path(staged.path).exists()
    assert checkpoint_dir.exists() and not Path(staged.path).exists()


def test_local_session_without_checkpoint_dir_uses_warehouse_dir(monkeypatch):
    local_session = Mock(conf={"spark.sql.warehouse.dir": "file:/lake/warehouse"})
    local_session.sparkContext.master = "local[2]"
    local_session.sparkContext.getCheckpointDir.return_value = None
    monkeypatch.delenv("AEROSTRATA_SCRATCH", raising=False)
    assert get_scratch_dir(local_session) == "file:/lake/warehouse/_scratch"


def test_cluster_session_does_not_fall_back_to_local_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)
