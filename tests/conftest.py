import os
import time
from pathlib import Path

import pytest

from farelake.session import build_session, settings
from farelake.sources.lake import Lake
from farelake.sources.snapshot import read_table

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark converts collected timestamps to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    remote_dir = tmp_path_factory.mktemp("remote")
    session = build_session(
        "farelake-tests",
        {
            # Retry failed tasks once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # Tests are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            # Fail on implicit Cartesian products anywhere in a job.
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Mount `viewfs://remote/` as a file system that only Hadoop can access, as on a cluster.
            "spark.hadoop.fs.viewfs.mounttable.remote.link./data": remote_dir.as_uri(),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["may broadcast", "too large to broadcast"])
def either_size(request, spark):
    """Run a test with and without automatic broadcast joins, to cover the large-table join path."""
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, {} if request.param == "may broadcast" else no_broadcast_conf):
        yield


@pytest.fixture(scope="session")
def realistic_snapshot() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture
def realistic_silver(spark, realistic_snapshot):
    return read_table(spark, str(realistic_snapshot), "silver_trips")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake in a temporary directory."""
    return Lake.at(spark, str(tmp_path / "lake"))
