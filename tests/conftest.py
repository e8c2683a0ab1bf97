import os

import pytest

from placemill.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the data folder inside TEST_DATA_DIR"
    )
    parser.addoption(
        "--awkward-seed", default=0, type=int, help="varies the made-up odd rows"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A large, fractional-hour UTC offset exposes any dependence on local time.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Codegen takes longer than execution on small inputs. `test_results` re-enables it.
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("placemill-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crawled(request) -> Tables:
    """Return the generated crawl tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Tables(
        os.path.join(os.environ["TEST_DATA_DIR"], request.config.getoption("--scale"))
    )


@pytest.fixture(scope="session")
def awkward(request, tmp_path_factory) -> Tables:
    """Generate small tables with many edge-case rows."""
    seed = request.config.getoption("--awkward-seed")
    return Tables(write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed))


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Mount `tmp_path` in ViewFs and return a URI that only Hadoop can resolve."""
    mount_table = tmp_path.name.replace("_", "")
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./disk", tmp_path.as_uri())
    return f"viewfs://{mount_table}/disk"
