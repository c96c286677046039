"""Shared fixtures for the local Spark session and test data directories."""

import os
import re
import threading
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardlens.plans.loading.loads import SourceFiles
from cardlens.session import build_session
from cardlens.sources.warehouse import Warehouse
from tests import awkward, tiny_sources
from tests.helpers import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Start in an empty directory so that Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]).absolute() / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]).absolute() / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small multi-file tables with many nulls, duplicates, ties and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def source_files(tmp_path_factory: pytest.TempPathFactory) -> SourceFiles:
    """Write a few source records whose expected results can be computed by hand."""
    source_dir = tmp_path_factory.mktemp("sources")
    for name, text in tiny_sources.SOURCE_FILE_CONTENTS.items():
        (source_dir / name).write_text(text, encoding="utf-8")
    return SourceFiles(
        **{name: str(source_dir / name) for name in tiny_sources.SOURCE_FILE_CONTENTS}
    )


@pytest.fixture
def states_file(tmp_path: Path) -> str:
    path = tmp_path / "states.csv"
    path.write_text(tiny_sources.STATES_CSV, encoding="utf-8")
    return str(path)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def losing_outputs(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering one map output of each new shuffle."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    def get_shuffle_ids():
        return set(
            map(int, re.findall(r"\d+", tracker.shuffleStatuses().keys().mkString(",")))
        )

    existing_ids = get_shuffle_ids()
    invalidated_ids = set()
    stop_event = threading.Event()

    def unregister_map_outputs():
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - existing_ids - invalidated_ids:
                if tracker.getNumAvailableOutputs(shuffle_id) > 0:
                    tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                    invalidated_ids.add(shuffle_id)

    thread = threading.Thread(target=unregister_map_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
    assert invalidated_ids
