from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from labmeter import build_session, set_default_settings
from labmeter.operators.slicing import HOT_KEY_ROWS
from tests.builders import SAMPLE_SETTINGS, write_lab
from tests.messy_lab import messy_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session that retries failed tasks once and uses a time zone that exposes daylight saving bugs."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    set_default_settings(SAMPLE_SETTINGS)
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample labs ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_lab(tmp_path_factory.mktemp("messy"), **messy_tables())


@pytest.fixture
def small_keys_are_hot(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small test labs trigger the same slicing as large ones."""
    spark.conf.set(HOT_KEY_ROWS, "12")
    yield
    spark.conf.unset(HOT_KEY_ROWS)
