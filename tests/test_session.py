"""Session helpers: the shared folder comes from the session, and generated names never repeat."""

from __future__ import annotations

import pytest

from quarry.session import CHECKPOINT_KEY, fresh_dir, shared_dir, unique_name


def test_shared_dir_reads_the_session_setting(spark):
    base = spark.conf.get(CHECKPOINT_KEY)
    assert shared_dir(spark) == base.rstrip("/")
    a, b = fresh_dir(spark, "stage"), fresh_dir(spark, "stage")
    assert a != b and a.startswith(base.rstrip("/") + "/stage-")


def test_shared_dir_is_required(spark):
    class NoSetting:
        class conf:
            @staticmethod
            def get(key, default=None):
                return default

        class sparkContext:
            master = "yarn"

            @staticmethod
            def getCheckpointDir():
                return None

    with pytest.raises(RuntimeError):
        shared_dir(NoSetting())


def test_unique_names():
    names = {unique_name("t") for _ in range(1000)}
    assert len(names) == 1000 and all(n.startswith("t_") for n in names)
