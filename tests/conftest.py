"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gapwatch.session import LOCAL_SETTINGS, local_session
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone whose DST gap overlaps the test timestamps."""
    java_options_key = "spark.driver.extraJavaOptions"
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        # On inputs this small, the optimising JIT compiler costs more time than it saves.
        java_options_key: f"{LOCAL_SETTINGS[java_options_key]} -XX:TieredStopAtLevel=1",
    }
    session = local_session("gapwatch tests", 4, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample datasets (about 60,000 checks)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample datasets")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge case datasets with many ties, nulls, duplicates and malformed values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_datasets(data_dir)
    return str(data_dir)


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return a job output directory that does not exist yet."""
    return str(tmp_path / "out")
