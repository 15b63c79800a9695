"""Test session configuration, the shared scratch directory, and concurrent jobs."""

import threading
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from chartlake import scratch
from chartlake.session import run_concurrently
from tests.support import rows


def test_recommended_config_applies_only_to_unset_keys(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_workspace_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize_as_table(spark.range(1))
    with scratch.workspace(spark):
        (workspace_df,) = run_concurrently(
            spark, [lambda: scratch.materialize_as_table(spark.range(2))]
        )
        file = Path(workspace_df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()
    assert rows(outer_df) == [(0,)]


@pytest.mark.parametrize("configured", [None, "hdfs:///shared"])
def test_cluster_requires_configured_checkpoint_dir(configured):
    mock_spark = mock.Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": configured}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    if configured:
        scratch.get_scratch_root(mock_spark)
        mock_spark.sparkContext.setCheckpointDir.assert_called_once_with(configured)
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_scratch_root(mock_spark)


def test_concurrent_jobs_inherit_local_properties_but_do_not_share_them(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def run_job(name: str) -> tuple[str, str]:
        sc.setLocalProperty("own", name)
        barrier.wait()
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    actual = run_concurrently(spark, [partial(run_job, "a"), partial(run_job, "b")])
    assert actual == [("yes", "a"), ("yes", "b")]
