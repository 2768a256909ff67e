import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_topics, write_edge_case_tables
from tests.messages import InputFolder
from tillhouse.operators.hot_keys import HOT_KEY_ROWS_SETTING
from tillhouse.session import CHECKPOINT_SETTING, build_session, default_settings
from tillhouse.sources.inputs import CHANGE_TOPIC, Inputs
from tillhouse.streaming.jobs import Warehouse

# Force small test datasets to use the query plans intended for large data.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # The tests run thousands of small plans once each, so the JVM's optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillhouse-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    folder = InputFolder(tmp_path_factory.mktemp("awkward"), sample_dir)
    write_edge_case_tables(folder)
    for topic, payloads in generate_edge_case_topics().items():
        folder.deliver(topic, payloads)
    return str(folder)


@pytest.fixture
def folder(tmp_path, sample_dir: str) -> InputFolder:
    return InputFolder(tmp_path / "input", sample_dir)


@pytest.fixture
def house(spark: SparkSession, folder: InputFolder, tmp_path) -> Warehouse:
    return Warehouse(
        Inputs(spark, str(folder)), str(tmp_path / "tables"), str(tmp_path / "state")
    )


@pytest.fixture
def run(folder: InputFolder):
    """Provide a helper that publishes payloads, runs a job on all available input and returns its result."""

    def publish_and_run(job, *payloads, topic=CHANGE_TOPIC):
        folder.deliver(topic, payloads)
        job.house.run(job)
        return job.result()

    return publish_and_run


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with default_settings(spark, LARGE_DATA_SETTINGS):
        yield
