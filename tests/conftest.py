"""Shared fixtures: a session-scoped SparkSession and a toggle that forces the large-data code paths."""

import pytest

from lendscope.session import build_session
from lendscope.settings import Settings
from tests.support import large_data_paths


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn800m -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large():
    with large_data_paths():
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test twice: on the default code paths and on the large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def settings(tmp_path):
    """Return default settings with a temporary output directory that the test can inspect."""
    return Settings(output_dir=str(tmp_path / "output"))
