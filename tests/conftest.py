import os
from pathlib import Path

import pytest

from gaugehouse.operators import joins
from gaugehouse.session import build_session
from tests.events import IGNORED_EVENTS, EventLog


@pytest.fixture(scope="session")
def checkpoint_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("checkpoints")


@pytest.fixture(scope="session")
def event_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(checkpoint_folder, event_folder):
    """Create a session with a half-hour UTC offset and DST to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(checkpoint_folder),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_folder),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(IGNORED_EVENTS),
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=America/St_Johns",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def events(spark, event_folder) -> EventLog:
    return EventLog(spark, next(event_folder.glob("local-*")))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force lookups onto their large-data code paths: shuffle joins with salted hot keys."""
    monkeypatch.setattr(joins.join_lookup, "__defaults__", ("inner", -1, 20))
    monkeypatch.setattr(joins.narrowed_to, "__defaults__", (-1,))
