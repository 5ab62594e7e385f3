from collections.abc import Iterator

import pytest

from tests.messy import generate_messy_tables
from tests.tables import sample_dir, write_tables
from tideline.operators import joins, ordered, skew, swaps
from tideline.session import build_session
from tideline.store import layout


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="1",
        help="a seed for small tables full of odd rows, or a folder in TEST_DATA_DIR",
    )
    parser.addoption(
        "--low-limits",
        action="store_true",
        help="treat even small groups as huge, in every test",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Disable automatic broadcast joins so that plans match those for large tables.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # On a few hundred rows, planning and code generation take far longer than execution.
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
    }
    session = build_session("local[*]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory, pytestconfig) -> str:
    """Return the input directory for tests that must pass on any dataset."""
    seed_or_dir = pytestconfig.getoption("tables")
    return (
        write_tables(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(int(seed_or_dir))
        )
        if seed_or_dir.isdigit()
        else sample_dir(seed_or_dir)
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def low_limits(monkeypatch) -> None:
    """Lower the size thresholds so that small groups exercise the code paths for very large groups."""
    monkeypatch.setattr(skew, "BUSY_ROWS", 3)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(ordered, "MIN_RANGE_ROWS", 5)
    monkeypatch.setattr(joins, "BITMAP_WORDS", 2)
    monkeypatch.setattr(swaps, "SHORT_QUEUE", 12)


@pytest.fixture
def small_buckets(monkeypatch) -> None:
    """Lower the bucket size so that small tables use the storage layout for very large tables."""
    monkeypatch.setattr(layout, "BUCKET_BYTES", 4000)


@pytest.fixture
def adaptive(spark) -> Iterator[None]:
    """Enable adaptive query execution and code generation to match production."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.codegen.wholeStage": "true",
        "spark.sql.codegen.factoryMode": "FALLBACK",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(autouse=True)
def chosen_limits(request) -> None:
    if request.config.getoption("low_limits"):
        request.getfixturevalue("low_limits")
