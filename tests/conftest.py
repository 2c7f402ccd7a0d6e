import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import awkward, support
from threadmood.models.word_weights import sentiment_model
from threadmood.session import get_session
from threadmood.sources.store import Store
from threadmood.sources.table import Table


@pytest.fixture(scope="session")
def spark():
    configs = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Use a half-hour UTC offset with DST: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[*]", configs)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session configs."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame with a named table's schema."""
    return lambda name, rows: spark.createDataFrame(
        support.make_arrow_table(name, rows)
    )


@pytest.fixture
def data_dir(tmp_path):
    """Write tables to a new data directory; defaults to one community, one post and no comments."""

    def write_tables(**tables):
        defaults = {
            "communities": [support.community("cats")],
            "forum_posts": [support.post("p1")],
        }
        for name, rows in (defaults | {"forum_comments": []} | tables).items():
            support.add_parquet_file(tmp_path / "data", name, rows)
        return str(tmp_path / "data")

    return write_tables


@pytest.fixture
def store_with(spark, data_dir):
    return lambda **tables: Store(spark, data_dir(**tables))


@pytest.fixture(scope="session")
def model(frame):
    """Return a sentiment model that classifies "good" as positive and "bad" as negative."""
    return sentiment_model(frame("model_weights", support.WEIGHTS))


@pytest.fixture
def stop_before_write(monkeypatch):
    """Make the n-th write to a named table fail once, to simulate an interrupted job."""
    original_write = Table._write

    def inject_failure(table_name, nth=1):
        write_calls = []

        def failing_write(table, *args):
            if table.name == table_name:
                write_calls.append(args)
                if len(write_calls) == nth:
                    raise support.Stopped(table_name)
            return original_write(table, *args)

        monkeypatch.setattr(Table, "_write", failing_write)

    return inject_failure
