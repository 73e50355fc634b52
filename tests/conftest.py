import os
from pathlib import Path

import pytest

from casaflow import storage
from casaflow.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "casaflow-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Short runs on small data finish before the optimising JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # An unusual UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_once(monkeypatch):
    """Inject a one-time failure just before or after a job commits a given version of a stored table."""
    create_text = storage.create_text

    def inject_failure(table_path: str, version: int, after: bool = False) -> None:
        def create_or_fail(spark, path: str, text: str) -> None:
            is_target_version = path == f"{table_path}/_versions/{version:012d}.json"
            if after or not is_target_version:
                create_text(spark, path, text)
            if is_target_version:
                monkeypatch.setattr(storage, "create_text", create_text)
                raise InterruptedError("stopped on purpose")

        monkeypatch.setattr(storage, "create_text", create_or_fail)

    return inject_failure
