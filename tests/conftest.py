from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from rxgradient.cli import discover_jobs
from rxgradient.runtime import build_session
from rxgradient.sources.store import Store
from tests import support


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run many small queries once, so the optimising JIT compiler would never pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span several partitions like large ones."""
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def options() -> dict[str, dict]:
    """Keyword arguments for the jobs run by ``results``, by job name. Modules may override this."""
    return {}


@pytest.fixture(scope="module")
def results(request, spark, inputs, options):
    """Run the ``job`` of each selected test in the module and yield the futures by job name.

    Jobs run concurrently because a single job leaves cores idle.
    """

    def run_job(name: str):
        return discover_jobs()[name](spark, inputs, **options.get(name, {})).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)
