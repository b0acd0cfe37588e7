import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tests.samples import write_dirty_copy
from tillwind.session import build_session
from tillwind.sources.paths import SharedPath, unique_name
from tillwind.sources.tables import Table
from tillwind.sources.warehouse import Warehouse


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Limit retained query history, which would otherwise fill the default heap.
            "spark.sql.ui.retainedExecutions": "10",
            # DST starts here on 2022-03-13, within the change feed. Results must not be affected.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_data(sample_data, tmp_path_factory) -> str:
    return write_dirty_copy(sample_data, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath.of(spark, tmp_path)


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse(folder / "warehouse", f"test_{unique_name()}_")


@pytest.fixture
def crash(monkeypatch):
    """`with crash(n):` injects a failure in place of the n-th table commit and expects it to raise.

    Pass a class and a method name to inject the failure into that method instead.
    """

    @contextmanager
    def fail_on_call(
        call_number: int, owner: type = Table, method_name: str = "commit"
    ):
        original_method = getattr(owner, method_name)
        call_counter = count(1)

        def failing_method(*args, **kwargs):
            if next(call_counter) == call_number:
                raise OSError("made-up crash")
            return original_method(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(owner, method_name, failing_method)
            yield

    return fail_on_call
