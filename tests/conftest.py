import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from moundwork import build_session
from moundwork.storage import files
from moundwork.storage.published import SUMMARY_CSV, PublishedFolder
from tests.messy_league import generate_messy_tables
from tests.support import drop_pitch_name_column, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@contextmanager
def _inject_failure(
    owner: object, function: str, when: Callable[[object], bool]
) -> Iterator[None]:
    """Fail the enclosed job at the first ``function`` call whose second argument meets ``when``."""
    original = getattr(owner, function)

    def call_or_raise(*args: object, **kwargs: object) -> None:
        if when(args[1]):
            raise InterruptedError("stopped by the test")
        original(*args, **kwargs)

    with patch.object(owner, function, call_or_raise), pytest.raises(
        Exception, match="by the test"
    ):
        yield


@pytest.fixture
def stop_at() -> Callable[[str], AbstractContextManager]:
    """Fail a job after it writes a version's data, just before it writes the metadata file."""
    return lambda suffix: _inject_failure(
        files, "write_note", lambda path: path.endswith(suffix)
    )


@pytest.fixture
def stop_before_summaries() -> Callable[[], AbstractContextManager]:
    """Fail a job between writing the detail files and the summary files."""
    return lambda: _inject_failure(
        PublishedFolder, "write", lambda kind: kind == SUMMARY_CSV
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables (about 60,000 pitches)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def nameless_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return drop_pitch_name_column(
        write_tables(
            tmp_path_factory.mktemp("nameless"), **generate_messy_tables(seed=1)
        )
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), pitch_codes=[])
