import os
from pathlib import Path

import pytest

from cinelake.session import build_session
from tests import odd_tables
from tests.support import TEST_SETTINGS, write_table


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return odd_tables.build()


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in odd_rows.items():
        write_table(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)
