import os

import pytest

from kithgraph import settings
from kithgraph.session import local_session
from tests.networks import edge_case_tables, write_tables
from tests.support import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        # Results must not depend on the session time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = local_session(4, "4g", overrides)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def scale_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01 to run this test"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return scale_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return scale_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture
def as_if_large(spark):
    """Force large-scale query plans on small inputs: key salting, chunked lists, bucketing and no broadcasts."""
    thresholds = {
        settings.HOT_KEY_ROWS: "12",
        settings.PIECE_IDS: "7",
        settings.HUB_FRIENDS: "5",
        settings.BUCKET_BYTES: "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, thresholds):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every intermediate table materialized during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_observe = dataframe_cls.observe

    def capture_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_observe(df, *args)

    monkeypatch.setattr(dataframe_cls, "observe", capture_plan)
    return plans
