import threading
from functools import partial
from types import SimpleNamespace

import pytest

from rxgradient.errors import JobError
from rxgradient.runtime import run_concurrently, get_scratch_root
from tests.support import settings


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2)

    def run_step(name: str) -> tuple[str, str]:
        inherited_owner = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        barrier.wait(timeout=60)
        return inherited_owner, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    results = run_concurrently(spark, partial(run_step, "a"), partial(run_step, "b"))
    assert results == [("caller", "a"), ("caller", "b")]


def test_scratch_root_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        spark.conf.set("spark.checkpoint.dir", get_scratch_root(spark))
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert get_scratch_root(spark) == str(tmp_path)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=stub_context, conf={}))
