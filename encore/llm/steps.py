"""Steps of long jobs that later steps start from."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.sources.storage import materialize

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def finished(df: DataFrame) -> DataFrame:
    """``df`` computed, written to the shared checkpoint folder and read from there.

    Lost executors no longer matter to it, so the shuffle files that led to it are
    removed at once; a long job would otherwise keep those of all its steps on disk.
    """
    conf = df.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLES)
    conf.set(_REMOVE_SHUFFLES, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_REMOVE_SHUFFLES, before)
