"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from starloom.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately delete its upstream shuffle files.

    Spark would otherwise keep these files, several times the corpus size, until its next garbage
    collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def deterministic_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` distinct rows.

    The result carries a broadcast hint, so the rows should be narrow.
    """
    hash_ordered_df = df.distinct().orderBy(xxhash64(*df.columns), *df.columns)
    return broadcast(hash_ordered_df.limit(limit))
