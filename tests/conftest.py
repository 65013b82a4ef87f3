import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.dirty_tables import write_dirty_tables
from wattledger.queries.catalog import QUERIES
from wattledger.session import build_session
from wattledger.sources.store import Store

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # The tests run many short jobs, which do not benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("wattledger-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> Path:
    return write_dirty_tables(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session", params=["sample", "dirty"])
def data_dir(request, sample_tables) -> str:
    """Parametrize a test over the sample tables and the synthetic dirty tables."""
    if request.param == "sample":
        return str(sample_tables / "sf0.01")
    return str(request.getfixturevalue("dirty_dir"))


@pytest.fixture(scope="module")
def query_result(spark, request):
    """Look up a query's result, for a module whose tests are parametrized by query `name`.

    Small queries leave most cores idle, so the first lookup runs all selected queries concurrently.
    """
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    futures = {}

    def run_query(name: str, input_dir: str):
        return QUERIES[name](spark, input_dir).toArrow()

    def get_result(name: str, input_dir: str):
        if input_dir not in futures:
            futures[input_dir] = {
                q: pool.submit(run_query, q, input_dir) for q in query_names
            }
        return futures[input_dir].pop(name).result()

    pool = ThreadPoolExecutor(max_workers=4)
    yield get_result
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.at(spark, tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
