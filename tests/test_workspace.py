from types import SimpleNamespace

import pytest

from stopwise import workspace
from stopwise.sources.files import exists


def fake_cluster_session(**settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_checkpoint_root_uses_configured_directory():
    assert (
        workspace.get_checkpoint_root(
            fake_cluster_session(**{"spark.checkpoint.dir": "hdfs://shared/"})
        )
        == "hdfs://shared"
    )


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = workspace.IterationCheckpoint("counting")
    first_df = checkpoint.save(spark.range(3))
    first_file = first_df.inputFiles()[0]
    second_df = checkpoint.save(first_df.selectExpr("id + 1 AS id"))
    assert not exists(spark, first_file)
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]
