import os
from dataclasses import replace
from functools import partial

import pytest
from pyspark import RDD, SparkContext

from tests import awkward_tables
from tests.support import SMALL_RESULT_BYTES, array_bytes, write_tables
from threadmood.models import sentiment_model, tallies
from threadmood.operators.normalising import Lexicon
from threadmood.session import build_session
from threadmood.settings import load_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # Many queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def lexicon(spark, awkward_data):
    return Lexicon.read(spark, awkward_data)


@pytest.fixture(scope="session")
def quick_params(spark, tmp_path_factory):
    """Write a parameter file for fast training in tests that do not depend on model quality."""
    path = tmp_path_factory.mktemp("params") / "params.yaml"
    path.write_text(
        replace(load_settings(spark), n_estimators=4, max_features=300).to_yaml()
    )
    return str(path)


@pytest.fixture
def result_sizes(monkeypatch):
    """Force distributed boosting with a low result size limit; record each job's result bytes."""
    sizes = []

    def track_result_size(action):
        def wrapper(*args):
            result = action(*args)
            sizes.append(array_bytes(result))
            return result

        return wrapper

    monkeypatch.setattr(RDD, "collect", track_result_size(RDD.collect))
    monkeypatch.setattr(SparkContext, "runJob", track_result_size(SparkContext.runJob))
    monkeypatch.setattr(tallies, "MAX_RESULT_BYTES", SMALL_RESULT_BYTES)
    monkeypatch.setattr(
        sentiment_model, "boost", partial(sentiment_model.boost, max_local_bytes=0)
    )
    return sizes
