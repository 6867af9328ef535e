from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fundwright.runtime import CHECKPOINT_DIR
from fundwright.session import session_builder
from tests import sample_data
from tests.helpers import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        session_builder("fundwright-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(params=["small", "large"])
def any_size(request, spark) -> Iterator[None]:
    """Run a test twice: with default settings, and with low thresholds that force the large-data code paths."""
    settings = LARGE_DATA_SETTINGS if request.param == "large" else {}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return sample_data.write_parquet(
        sample_data.build_dirty_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def tidy_dir(tmp_path_factory) -> str:
    return sample_data.write_parquet(
        sample_data.build_clean_tables(), tmp_path_factory.mktemp("tidy")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return sample_data.write_parquet({}, tmp_path_factory.mktemp("empty"))
