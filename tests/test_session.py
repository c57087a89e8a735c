"""Tests for scoped Spark settings and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from farelake.errors import LakeError
from farelake.session import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    scratch_path,
    settings,
    shared_folder,
)


def test_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.farelake.unset": "set"}
    with pytest.raises(KeyError), settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    assert scratch_path(spark, "label").startswith(f"{checkpoint_dir}/")
    materialized_df = materialize(spark.range(1).selectExpr("uuid()"))
    assert any(Path(checkpoint_dir).glob("*/rdd-*"))
    assert materialized_df.union(materialized_df).distinct().count() == 1


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(LakeError, match=CHECKPOINT_DIR_SETTING):
        shared_folder(cluster_session)
