import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from scoreloom.operators import ranges

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Use a zone far from UTC with daylight saving time to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def tables_folder():
    """Return the test table directory under ``TEST_DATA_DIR``. ``TEST_TABLES`` overrides the default ``sf0.01``."""
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01"))
    )


@pytest.fixture(scope="session")
def duck(tables_folder, tmp_path_factory):
    with duckdb.connect(
        config={"temp_directory": str(tmp_path_factory.mktemp("duck"))}
    ) as connection:
        for path in Path(tables_folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        yield connection


@pytest.fixture(scope="module")
def running_plans(request, spark, tables_folder):
    """Submit the ``plan`` of each selected test in the module to a thread pool.

    On small tables, running one plan at a time would leave most cores idle.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "plan" in item.fixturenames
    ]
    plans = [item.callspec.params["plan"] for item in tests]
    pool = ThreadPoolExecutor(4)
    yield {
        plan: pool.submit(lambda plan_fn: plan_fn(spark, tables_folder).toArrow(), plan)
        for plan in plans
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def plan_table(running_plans, plan):
    return running_plans[plan].result()


@pytest.fixture
def small_ranges(monkeypatch):
    """Lower the minimum range size so that even small test tables are split into many ranges."""
    monkeypatch.setattr(ranges, "MIN_RANGE_ROWS", 10)
