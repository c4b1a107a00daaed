import os

import pytest

from roadplume.runtime import session_builder
from tests.builders import write_tables
from tests.tangled_town import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many tiny queries, for which the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = (
        session_builder("roadplume-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class DatasetFolders(dict):
    """Dataset directories by name. External datasets are resolved lazily, so only their tests need `TEST_DATA_DIR`."""

    def __missing__(self, name: str) -> str:
        return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the dataset directories: external data at each scale, synthetic edge cases and empty tables."""
    datasets = {"tangled": make_edge_case_tables(), "empty": {}}
    return DatasetFolders(
        {
            name: write_tables(tmp_path_factory.mktemp(name), tables)
            for name, tables in datasets.items()
        }
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
