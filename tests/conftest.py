"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from skipscan.session import build_session
from tests.odd_tables import VARIANTS, write_tables
from tests.support import session_settings, write_parquet

FILES_PER_TABLE = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to expose results that depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    """Generate each variant of the metering database and return the folders by variant name."""
    return {
        name: write_tables(tmp_path_factory.mktemp(name), make_rows())
        for name, make_rows in VARIANTS.items()
    }


@pytest.fixture(params=["sample", *VARIANTS])
def data_dir(request, data_dirs):
    """Parametrize over the datasets. The ``odd`` variant forces large-input query plans, so both kinds are covered."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.001")
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame backed by multiple Parquet files from tuples or single-column values."""

    def create_table(rows, schema):
        folder = tmp_path_factory.mktemp("table")
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        for file_index in range(FILES_PER_TABLE):
            write_parquet(
                folder / f"part-{file_index}.parquet",
                rows[file_index::FILES_PER_TABLE],
                schema,
            )
        return spark.read.schema(schema).parquet(str(folder))

    return create_table


@pytest.fixture
def as_if_large(spark):
    """Force large-input query plans by disabling automatic broadcast joins and shuffle partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test twice: with the default settings and with large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
