from __future__ import annotations

import os

import pytest

from rowtide.session import build_session
from tests import hostile
from tests.support import CLUSTER_LIKE_SETTINGS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rowtide-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster_like(spark):
    """Yield the session configured to plan queries on small inputs as it would on large ones."""
    with configured(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return hostile.write(tmp_path_factory.mktemp("hostile"), seed=1)
