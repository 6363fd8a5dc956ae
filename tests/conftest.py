"""Shared pytest fixtures: the Spark session, data directories and sample data."""

import os
import random

import hypothesis
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tallyframe.settings import BROADCAST_BYTES, JOIN_KEY_ROWS, SORTED_GROUP_BYTES
from tallyframe.sources.tables import create_local_dataframe
from tests.support import settings

hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to catch date logic that depends on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "Asia/Seoul")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _data_folder("sf0.1")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def people(spark):
    """Return a DataFrame with a skewed group key, many ties, nulls, NaNs and a learnable label."""
    rng = random.Random(3)

    def make_row(key):
        score = rng.gauss(0, 1)
        colour = rng.choice(["red", "red", "green", "blue", None])
        label = int(score + (colour == "green") + rng.gauss(0, 0.7) > 1)
        group = rng.choice(["big", "big", "big", None, f"g{key % 40}"])
        hours = rng.choice([40] * 6 + [None, rng.randrange(100), rng.randrange(30, 50)])
        score = rng.choice([score] * 20 + [None, float("nan")])
        return key, group, colour, rng.choice("ST"), score, hours, label

    schema = "key long, group string, colour string, size string, score double, `hours-a week` long"
    return create_local_dataframe(
        spark, f"{schema}, label int", [make_row(key) for key in range(900)]
    )


@pytest.fixture(scope="session")
def people_frame(people):
    return pd.DataFrame(people.collect(), columns=people.columns)


@pytest.fixture
def as_if_large(spark):
    """Force small inputs to use the query plans for tables too large to broadcast."""
    large_table_conf = {
        BROADCAST_BYTES.key: "0",
        SORTED_GROUP_BYTES.key: "0",
        JOIN_KEY_ROWS.key: "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run the test with both the small-table and the large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
