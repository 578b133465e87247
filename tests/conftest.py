from __future__ import annotations

import itertools
import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from lendmill.session import local_session
from tests.rows import write_sources

# Every example runs Spark jobs, so property-based tests use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)
settings.load_profile("spark")

# Make small datasets behave like large ones: multiple partitions after each shuffle, and no automatic broadcast joins.
CLUSTER_LIKE_OPTIONS = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone far from UTC, to catch results that depend on the session time zone."""
    session = local_session(
        os.cpu_count(),
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spark_options(spark):
    """Yield a function that overrides Spark config options for the duration of one test."""
    original_options = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_options.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(spark_options):
    spark_options(CLUSTER_LIKE_OPTIONS)


@pytest.fixture
def plan(capsys, spark_options):
    """Return a function that captures a DataFrame's physical plan as a string."""
    spark_options({"spark.sql.maxMetadataStringLength": "5000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def plans_run(spark):
    """Return a function that runs a callable and captures the final physical plans of its queries as strings."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                status_store.executionsList()
            )
        )

    def capture_plans(func) -> list[str]:
        last_id = max((query.executionId() for query in list_executions()), default=-1)
        func()
        return [
            query.physicalPlanDescription()
            for query in list_executions()
            if query.executionId() > last_id
        ]

    return capture_plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def source_dir(tmp_path):
    """Return a function that writes the given rows to a new source folder. Omitted tables are empty."""
    counter = itertools.count()
    return lambda **tables: write_sources(
        tmp_path / f"sources-{next(counter)}", **tables
    )
