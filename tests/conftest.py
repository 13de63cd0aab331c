import os
from pathlib import Path

import pytest

from pricelake.session import build_session
from tests.awkward_market import write_edge_case_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_market():
    """Path to a generated market dataset with about 50 symbols."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_market():
    """Path to a generated market dataset with about 500 symbols."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory):
    """Path to a small market dataset with frequent ties, duplicates, gaps and invalid values."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_market(folder)
    return str(folder)
