"""Where jobs keep what they write: the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir``). Jobs write
their tables under it and use it to cut lineage with ``checkpoint()``; no
machine-local temporary folder is ever used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT = "encore"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{_ROOT}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where a column is not deterministic on recomputation (row numbers
    taken from a sort), so every later use and every retried task sees the
    same values, and the lineage stays short.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def forget_estimate(stored: DataFrame) -> DataFrame:
    """``stored``, a materialized table, without the size that Spark estimated for it.

    For tables that a loop builds from those of the round before. Spark takes a join to
    be as large as the product of its sides, and a checkpoint keeps that number. From
    round to round its digits multiply, until it fills the driver's memory.
    """
    spark = stored.sparkSession
    rows = spark._jsparkSession.createDataFrame(stored._jdf.toJavaRDD(), stored._jdf.schema())
    return DataFrame(rows, spark)


def complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders under ``parent`` that a finished write left there; none if ``parent`` doesn't exist."""
    location = spark._jvm.org.apache.hadoop.fs.Path(parent)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        return []
    names = [status.getPath().getName() for status in files.listStatus(location) if status.isDirectory()]
    return [name for name in names if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{parent}/{name}/_SUCCESS"))]
