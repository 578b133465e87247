"""Working space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendmill.files import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Paths of the scratch tables written by this process, keyed by the DataFrame returned for each.
_materialized_tables: WeakKeyDictionary = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendmill-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    The table is deleted when the application exits, or as soon as a later table ``replaces`` it, e.g. in a loop.
    """
    spark = rows.sparkSession
    scratch_dir = StoragePath(spark, make_scratch_path(spark, "work"))
    rows.write.mode("errorifexists").parquet(scratch_dir.uri)
    file_system, path = scratch_dir.hadoop()
    file_system.deleteOnExit(path)
    if replaces in _materialized_tables:
        file_system.delete(_materialized_tables.pop(replaces), True)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir.uri)
    _materialized_tables[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column, replaces: DataFrame | None = None
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and compute ``aggregates`` in the same pass. Any metric may be null for empty input."""
    observation = Observation()
    exprs = {
        f"measure_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    materialized_df = materialize(
        rows.observe(observation, *(col.alias(key) for key, col in exprs.items())),
        replaces,
    )
    return materialized_df, [observation.get.get(key) for key in exprs]


def materialize_and_test(
    rows: DataFrame, condition: Column, replaces: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and check in the same pass whether any row matches ``condition``."""
    materialized_df, (match_count,) = materialize_with_metrics(
        rows, F.count_if(condition), replaces=replaces
    )
    return materialized_df, bool(match_count)
