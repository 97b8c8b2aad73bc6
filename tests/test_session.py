from types import SimpleNamespace

import pytest

from cohortmill.runtime import collect_small, run_in_parallel, materialise
from cohortmill.session import JOB_SETTINGS, apply_job_settings, shared_folder


def test_checkpoints_use_configured_directory(spark):
    assert materialise(spark.range(3)).count() == 3
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert shared_folder(spark) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_job_settings_apply_defaults_without_overriding_session_conf(spark):
    session = spark.newSession()
    user_set_key = "spark.sql.codegen.hugeMethodLimit"
    for key in JOB_SETTINGS:
        session.conf.unset(key)
    session.conf.set(user_set_key, "65535")
    apply_job_settings(session)
    assert {key: session.conf.get(key) for key in JOB_SETTINGS} == JOB_SETTINGS | {
        user_set_key: "65535"
    }


def test_collect_small_enforces_row_limit(spark):
    assert len(collect_small(spark.range(3), 3, "centres")) == 3
    with pytest.raises(ValueError, match="at most 3 centres"):
        collect_small(spark.range(10**12), 3, "centres")


def test_run_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert run_in_parallel(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
