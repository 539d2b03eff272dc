"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os

import pytest

from cartquote.session import get_session
from tests.comparison import Expected
from tests.tables import Tables, generate_random_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[8]",
        {
            "spark.driver.memory": "6g",
            # One session compiles thousands of plans, which would fill the default code cache.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "1",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return a function that maps a scale factor to its sample data path."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def odd_tables() -> Tables:
    """Generate small random tables with many nulls, duplicates and orphaned foreign keys."""
    return generate_random_tables(seed=7)


@pytest.fixture(scope="session")
def odd_folder(odd_tables, tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_expected(odd_folder) -> Expected:
    return Expected(odd_folder)
