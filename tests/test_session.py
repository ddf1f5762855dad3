from functools import partial
from threading import Barrier

import pytest

from shoplake.plans.warehouse import Warehouse
from shoplake.session import run_concurrently
from shoplake.sources import jdbc, scratch
from tests.rows import Stopped, stop


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_job(name):
        sc.setLocalProperty("own", name)
        barrier.wait()
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    assert run_concurrently(spark, {name: partial(run_job, name) for name in "ab"}) == {
        "a": ("yes", "a"),
        "b": ("yes", "b"),
    }


def test_job_failure_is_raised_after_other_jobs_complete(spark):
    results = []
    with pytest.raises(Stopped):
        run_concurrently(
            spark,
            {"failing": stop, "slow": lambda: results.append(spark.range(10).count())},
        )
    assert results == [10]


def test_skew_join_optimisation_is_enabled_unless_explicitly_disabled(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.unset(conf_key)
    assert Warehouse(session, str(tmp_path)).spark.conf.get(conf_key) == "true"
    session.conf.set(conf_key, "false")
    assert Warehouse(session, str(tmp_path)).spark.conf.get(conf_key) == "false"


def test_cluster_requires_shared_folder_and_database(spark, monkeypatch):
    for module in (scratch, jdbc):
        monkeypatch.setattr(module, "is_local", lambda _: False)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.left.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    for get_shared_resource in (scratch.shared_folder, jdbc.configured_database):
        with pytest.raises(RuntimeError, match="every executor can reach"):
            get_shared_resource(spark)
