"""Shared fixtures: a Spark session and factories for lakes, DataFrames and source files."""

import os
from itertools import count
from pathlib import Path

import pytest

from lakeproducts import schemas
from lakeproducts.jobs.products_build import CountryListPaths
from lakeproducts.session import build_session
from lakeproducts.storage.lake import Lake
from tests import datasets, rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone far from UTC to catch time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def new_lake(spark, tmp_path, parquet):
    """Return a factory for lakes, optionally seeded with works and history rows."""
    counter = count()

    def create_lake(works=(), history=()):
        lake = Lake(spark, str(tmp_path / f"lake-{next(counter)}"))
        if works:
            lake.adopt_works(parquet(schemas.WORKS, *works), watermark="2026-06-24")
        if history:
            lake.adopt_history(parquet(schemas.AIR_RELEASES, *history), version=16)
        return lake

    return create_lake


@pytest.fixture
def country_lists(parquet):
    """Return paths to the test country lists, in which XB stops reporting after 2019."""
    exits_path = parquet(
        schemas.REPORTING_EXITS, {"country_code": "XB", "last_reporting_year": 2019}
    )
    return CountryListPaths(
        parquet(schemas.REPORTING_COUNTRIES, *rows.COUNTRIES), exits_path
    )


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and dicts; missing fields are null."""
    return lambda schema, *records: spark.createDataFrame(
        rows.arrow(schema, records), schema
    )


@pytest.fixture
def parquet(tmp_path):
    """Return a factory that writes records to a new Parquet file and returns its path."""
    counter = count()
    return lambda schema, *records: rows.write(
        tmp_path / f"source-{next(counter)}.parquet", schema, records
    )


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def tiny_data():
    return _get_sample_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return _get_sample_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _get_sample_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("odd"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def bare_data(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("bare"), datasets.make_null_filled_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("empty"), datasets.make_empty_tables()
    )


def _get_sample_dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
