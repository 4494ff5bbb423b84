from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spanloom.messaging import offsets
from spanloom.operators import forest
from spanloom.plans import joins, ordered
from spanloom.sensors import monitors
from spanloom.session import get_session
from spanloom.store import blocks, search
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session with a fractional-hour UTC offset, to catch results that depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("spanloom-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to a dataset with five days of realistic traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small dataset that consists mostly of edge cases."""
    return samples.write_dataset(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def dataset(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower every size threshold, so that small inputs exercise the code paths for large and skewed data."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "SAMPLE_RATE", 1.0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    monkeypatch.setattr(ordered, "ROWS_PER_PIECE", 7)
    monkeypatch.setattr(forest, "PACK_LIMIT", 2)
    monkeypatch.setattr(forest, "QUADRATIC_PACK_LIMIT", 2)
    monkeypatch.setattr(forest, "MAX_LISTED_TRACES", 1)
    monkeypatch.setattr(offsets, "OFFSET_CHUNK", 8)
    monkeypatch.setattr(search, "MAP_SIDE_RANK_LIMIT", 0)
    monkeypatch.setattr(blocks, "ROWS_PER_LANE", 20)
    monkeypatch.setattr(monitors, "READINGS_PER_SALT", 1)


@pytest.fixture
def shuffled_bytes(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """A function that runs an action and returns the total size of the shuffle files it wrote."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def measure(action: Callable[[], object]) -> int:
        existing_files = get_shuffle_file_sizes()
        action()
        return sum(
            size
            for file, size in get_shuffle_file_sizes().items()
            if file not in existing_files
        )

    return measure


@pytest.fixture
def rows_read(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """A function that runs an action and returns the number of rows its tasks read from files."""
    jvm_context = spark.sparkContext._jsc.sc()

    def measure(action: Callable[[], object]) -> int:
        first_job_id = jvm_context.dagScheduler().numTotalJobs()
        action()
        jvm_context.listenerBus().waitUntilEmpty()
        job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
        stage_ids = {
            stage_id
            for job_id in job_ids
            for stage_id in spark.sparkContext.statusTracker()
            .getJobInfo(job_id)
            .stageIds
        }
        tracked_stage_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo, stage_ids
        )
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in tracked_stage_ids
        )

    return measure
