import os
from pathlib import Path

import pytest

from tests import shop
from tillcast.operators.catalog import Catalog
from tillcast.schema import CATEGORIES_SCHEMA, GRID_SCHEMA, ITEMS_SCHEMA
from tillcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Use four cores and retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        # DST skips midnight on 2015-10-18 in this time zone, which exposes accidental local-time conversions.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tillcast-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    shop.write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def raw(spark):
    return shop.raw_sales(spark, shop.SALES)


@pytest.fixture(scope="session")
def catalog(spark):
    return Catalog(
        shop.table(spark, ITEMS_SCHEMA, shop.ITEMS),
        shop.table(spark, CATEGORIES_SCHEMA, shop.CATEGORIES),
    )


@pytest.fixture(scope="session")
def grid(spark):
    return shop.table(spark, GRID_SCHEMA, shop.GRID)


@pytest.fixture
def source_folder(tmp_path) -> Path:
    return shop.write_source_folder(tmp_path / "source")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
