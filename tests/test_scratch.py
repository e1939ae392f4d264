from unittest.mock import Mock

import pytest

from cinelake import scratch
from cinelake.sources import files


def session_without_checkpoints(master, conf):
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_is_required_outside_local_mode():
    assert scratch.shared_folder(session_without_checkpoints("local[2]", {}))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(session_without_checkpoints(master, {}))


def test_temporary_folder_is_under_shared_folder_and_removed_on_exit(spark):
    with scratch.temporary_folder(spark, "test") as temp_dir:
        spark.range(1).write.parquet(temp_dir)
        assert temp_dir.startswith(scratch.shared_folder(spark))
    assert not files.exists(spark, temp_dir)


def test_temporary_checkpoint_is_removed_and_source_checkpoint_is_preserved(spark):
    source_df = scratch.materialize(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    existing_checkpoints = set(files.find(spark, checkpoint_dir, "*"))
    with scratch.temporary_checkpoint(source_df) as checkpointed_df:
        (new_checkpoint,) = (
            set(files.find(spark, checkpoint_dir, "*")) - existing_checkpoints
        )
        assert checkpointed_df.count() == 3
    assert not files.exists(spark, f"{checkpoint_dir}/{new_checkpoint}")
    assert source_df.count() == 3


def test_broadcast_hint_is_omitted_above_max_rows(spark):
    def count_broadcast_hints(num_rows):
        df = scratch.broadcast_if_small(spark.range(num_rows), max_rows=5)
        return df._jdf.queryExecution().analyzed().toString().count("broadcast")

    assert (count_broadcast_hints(5), count_broadcast_hints(6)) == (1, 0)
