import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from casario.catalog import jobs
from casario.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose expressions that depend on the session time zone.
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "Europe/Lisbon",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Look up a job's result as an Arrow table. Query planning dominates small jobs, so they run concurrently."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in module_items
        if "result_of" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)

    @cache
    def submit_jobs(data_dir):
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), jobs()[name])
            for name in job_names
        }

    yield lambda name, data_dir: submit_jobs(data_dir)[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
