"""Where jobs keep intermediate results, for sessions with and without a checkpoint folder."""

from __future__ import annotations

from epiwarehouse.session import checkpoint_root, scratch_path


class _Conf:
    def __init__(self, values: dict[str, str]):
        self.values = values

    def get(self, key: str, default=None):
        return self.values.get(key, default)


class _Session:
    """Stands in for a SparkSession; only its settings are read."""

    def __init__(self, **values: str):
        self.conf = _Conf(values)


def test_the_sessions_checkpoint_folder_is_used_when_set():
    session = _Session(**{"spark.checkpoint.dir": "s3a://shared/checkpoints"})
    assert checkpoint_root(session) == "s3a://shared/checkpoints"
    assert scratch_path(session, "stage").startswith("s3a://shared/checkpoints/stage-")


def test_a_session_without_one_uses_the_shared_warehouse():
    session = _Session(
        **{
            "spark.master": "yarn",
            "spark.app.id": "application-test-2",
            "spark.sql.warehouse.dir": "hdfs://nn/warehouse",
        }
    )
    root = checkpoint_root(session)
    assert root.startswith("hdfs://nn/warehouse/_checkpoints/")
    assert checkpoint_root(session) == root
