from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from storytide.operators.skew import HOT_KEY_ROWS_SETTING
from storytide.session import build_session
from storytide.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset
from tests.support import override_spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("tables")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples: str) -> str:
    """Return the path to the sample dataset with ten feeds over ten days."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def small_sample_dir(samples: str) -> str:
    """Return the path to the sample dataset with one feed over ten days."""
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["1000000", "4"], ids=["ordinary keys", "hot keys"])
def any_skew(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test along the path for ordinary keys and along that for hot ones."""
    with override_spark_conf(spark, {HOT_KEY_ROWS_SETTING: request.param}):
        yield
