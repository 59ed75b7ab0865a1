"""Shared fixtures: a single Spark session for all tests, and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from retailmart.operators.frames import discard_intermediates
from retailmart.session import build_session
from retailmart.sources.tables import Tables
from tests.building import make_tables, write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone with historical DST transitions to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    discard_intermediates()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_sample() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def rough_sample(sample: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a copy of the sample with extra nulls, duplicate rows and duplicate keys."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(sample), folder)
    return str(folder)


@pytest.fixture
def tables(spark: SparkSession) -> Callable[..., Tables]:
    """Return a factory that builds source tables from lists of dicts; see ``make_tables``."""
    return partial(make_tables, spark)


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides session settings until the end of the test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure: Callable[[dict[str, object]], None]) -> None:
    """Disable broadcasts and partition coalescing so small tables use large-table code paths."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.retailmart.smallTableBytes": 0,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 7,
        }
    )
