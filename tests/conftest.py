"""Shared fixtures for the Spark session, temporary storage and forced skew handling."""

import pytest

from plumeline.operators.skew import SKEW_THRESHOLD_SETTING
from plumeline.session import build_session
from plumeline.sources.inputs import InputFolder
from plumeline.sources.store import Store
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving so that every test checks that results are time zone independent.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "3g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("plumeline-tests", settings)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def landing(spark, tmp_path):
    return InputFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def sliced(spark):
    """Treat every key with more than 12 rows as skewed."""
    with session_settings(spark, {SKEW_THRESHOLD_SETTING: "12"}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def whole_and_sliced(request):
    """Run a test twice: with each key in one task, and with skewed keys split across tasks."""
    if request.param == "sliced":
        request.getfixturevalue("sliced")
