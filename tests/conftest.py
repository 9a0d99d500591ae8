"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tallymill.session import build_session
from tests import messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving and a half-hour offset exposes results that are not computed in UTC.
    session = build_session(
        cores=4, settings={"spark.sql.session.timeZone": "America/St_Johns"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **messy_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory with populated catalogue tables and no deliveries."""
    tables = messy_tables.generate_tables(seed=1)
    catalogue = {
        name: tables[name] for name in ("markets", "indicator_rules", "data_dictionary")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **catalogue)


@pytest.fixture
def data(tmp_path):
    """Return a factory that writes the given tables, creates the rest empty, and returns their directory."""
    return lambda **tables: write_tables(tmp_path / "input tables", **tables)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "job output"
