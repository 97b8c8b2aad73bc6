import os
from functools import partial

import pytest

from cohortmill.runtime import small_table
from cohortmill.session import build_session
from tests.support import JobResult, run_jobs


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the jobs on this folder of tables instead",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        folders = metafunc.config.getoption("--tables", None) or [
            "small_tables",
            "awkward_tables",
        ]
        metafunc.parametrize("tables", folders, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # On a few hundred rows the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Allow a task retry, as on a cluster, so that tests can inject a failure into the first attempt.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from `(rows, schema)`."""
    return partial(small_table, spark)


@pytest.fixture
def tables(request) -> str:
    """Return the input directory for each dataset that the jobs are tested on."""
    return _resolve_folder(request, request.param)


@pytest.fixture
def run(selected_runs, job, tables) -> JobResult:
    """Return the result of the job under test."""
    return selected_runs[job, tables].result()


@pytest.fixture(scope="session")
def selected_runs(request, spark):
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "run" in item.fixturenames
    ]
    return run_jobs(
        spark,
        [
            (params["job"], _resolve_folder(request, params["tables"]))
            for params in selected_params
        ],
    )


@pytest.fixture(scope="session")
def small_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _resolve_folder(request, path_or_fixture: str) -> str:
    return (
        path_or_fixture
        if os.path.isdir(path_or_fixture)
        else request.getfixturevalue(path_or_fixture)
    )
