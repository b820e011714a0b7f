import pytest

from farebox.session import build_session
from farebox.sources.catalog import Database
from tests import odd_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a daylight saving time zone, to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": base_dir / "warehouse",
            "spark.checkpoint.dir": base_dir / "shared",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def database(spark) -> Database:
    return Database.scratch(spark, "test")


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory) -> str:
    return odd_data.write_dataset(tmp_path_factory.mktemp("odd data"))


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return odd_data.write_dataset(tmp_path_factory.mktemp("empty"), empty=True)
