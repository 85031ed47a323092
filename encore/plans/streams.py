"""The streaming jobs as functions of (spark, folder of store tables).

Each call streams the tables of ``path`` (``<table>.parquet``, a file or a folder
of part files) into a fresh run folder under the session's shared checkpoint
folder, runs until the available files are processed, and returns the
final table it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.storage import run_folder
from encore.sources.store import read_table, table_path
from encore.streaming import store_streams as S


def _stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The table's files: its own folder, or the one file, which a stream has to pick out of ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(table_path(path, table))
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return S.read_stream(spark, table_path(path, table), table)
    return S.read_stream(spark, path, table, file_glob=f"{table}.parquet")


def stream_invoice_line_ingest(spark: SparkSession, path: str) -> DataFrame:
    run = run_folder(spark, "stream_invoice_line_ingest")
    S.ingest_invoice_lines(_stream(spark, path, "invoice_line"), f"{run}/invoice_line", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/invoice_line")


def stream_customer_last_purchase(spark: SparkSession, path: str) -> DataFrame:
    run = run_folder(spark, "stream_customer_last_purchase")
    S.customer_last_purchase(_stream(spark, path, "invoice"), f"{run}/state", f"{run}/checkpoint")
    S.compact_state(spark, f"{run}/state", ["customer_id"])
    return S.read_state(
        spark, f"{run}/state", ["customer_id"], ["invoices", "total_spent", "first_purchase", "last_purchase"]
    )


def stream_genre_units(spark: SparkSession, path: str) -> DataFrame:
    run = run_folder(spark, "stream_genre_units")
    S.genre_units(
        _stream(spark, path, "invoice_line"),
        read_table(spark, path, "track"),
        read_table(spark, path, "genre"),
        f"{run}/state",
        f"{run}/checkpoint",
    )
    S.compact_state(spark, f"{run}/state", ["genre_id", "genre"])
    return S.read_state(spark, f"{run}/state", ["genre_id", "genre"], ["units", "revenue"])


def stream_country_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    run = run_folder(spark, "stream_country_daily_revenue")
    S.country_daily_revenue(
        _stream(spark, path, "invoice"), _stream(spark, path, "invoice_line"), run, f"{run}/checkpoint"
    )
    S.compact_state(spark, f"{run}/daily", ["billing_country", "day"])
    return S.read_state(spark, f"{run}/daily", ["billing_country", "day"], ["invoices", "lines", "revenue"])
