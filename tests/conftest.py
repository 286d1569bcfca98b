import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from clipshelf import build_session
from clipshelf.schemas import INPUT_SCHEMAS
from tests.helpers import collect_tuples, write_inputs
from tests.odd_tables import generate_edge_case_rows

# Each example runs a Spark job, so property tests use a few large examples and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    """Provide a non-UTC Spark session to expose any dependence on the session time zone."""
    config = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for the duration of one test."""
    original_config = {}

    def apply_config(config: dict[str, str]) -> None:
        for key, value in config.items():
            original_config.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_config
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_inputs() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_inputs() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_inputs(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(list(INPUT_SCHEMAS))
    )


@pytest.fixture(scope="session")
def empty_inputs(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
    )


@pytest.fixture(params=["sample", "odd"])
def inputs(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over realistic sample inputs and edge-case inputs."""
    return request.getfixturevalue(f"{request.param}_inputs")


@pytest.fixture
def store(tmp_path: Path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def report(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Run an entry point on the given tables (others empty) and return the named columns, or all, as sorted tuples."""

    def run_report(
        entry_point: Callable, columns: str = "", **tables: list
    ) -> list[tuple]:
        inputs = write_inputs(tmp_path, **dict.fromkeys(INPUT_SCHEMAS, ()) | tables)
        return collect_tuples(entry_point(spark, inputs), *columns.split())

    return run_report
