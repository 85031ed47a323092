"""Streaming jobs restarted from their checkpoints count every row exactly once.

The store tables arrive in two batches, split by invoice date; the second
batch also re-delivers copies of lines from the first. Each job runs once
per arrival on the same checkpoint, then once more with nothing new, and
must end with the result of its SQL over the whole tables.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir, duckdb_rows
from encore.operators.sql import oracle_queries
from encore.sources.store import read_table
from encore.streaming import store_streams as S

SQL = oracle_queries()


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """Two arrival folders per streamed table, built from the sf0.01 tables."""
    src = data_dir("sf0.01")
    root = str(tmp_path_factory.mktemp("arrivals"))
    invoice = read_table(spark, src, "invoice")
    split = invoice.agg(F.percentile_approx("invoice_date", 0.5)).first()[0]
    early_ids = invoice.where(F.col("invoice_date") < F.lit(split)).select("invoice_id")
    lines = read_table(spark, src, "invoice_line")
    parts = {
        "invoice": (
            invoice.where(F.col("invoice_date") < F.lit(split)),
            invoice.where(~(F.col("invoice_date") < F.lit(split)) | F.col("invoice_date").isNull()),
        ),
        "invoice_line": (
            lines.join(early_ids, "invoice_id", "left_semi"),
            # Later lines, plus copies of the first arrival's lines delivered again.
            lines.join(early_ids, "invoice_id", "left_anti").unionByName(
                lines.join(early_ids, "invoice_id", "left_semi").where(F.col("quantity") > 1)
            ),
        ),
    }
    for table, (first, second) in parts.items():
        first.write.parquet(os.path.join(root, table, "1"))
        second.write.parquet(os.path.join(root, table, "2"))
    return root


def _stream(spark, root, table, upto):
    return S.read_stream(spark, os.path.join(root, table, f"[1-{upto}]"), table)


def _expect(name, df, columns):
    cols, want = duckdb_rows(data_dir("sf0.01"), SQL[name])
    rows = df.select(*cols).collect()
    assert list(cols) == columns
    assert_same(cols, rows, cols, want)


def test_customer_state_survives_restart(spark, arrivals, scratch):
    state, ckpt = f"{scratch}/state", f"{scratch}/checkpoint"
    for upto in (1, 2, 2):
        S.customer_last_purchase(_stream(spark, arrivals, "invoice", upto), state, ckpt)
    columns = ["customer_id", "invoices", "total_spent", "first_purchase", "last_purchase"]
    _expect("stream_customer_last_purchase", S.read_state(spark, state, columns[:1], columns[1:]), columns)


def test_daily_revenue_survives_restart(spark, arrivals, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/checkpoint"
    for upto in (1, 2, 2):
        S.country_daily_revenue(
            _stream(spark, arrivals, "invoice", upto), _stream(spark, arrivals, "invoice_line", upto), out, ckpt
        )
    assert not os.path.exists(f"{ckpt}/state")  # lines wait for their invoices in tables, not in a state store
    columns = ["billing_country", "day", "invoices", "lines", "revenue"]
    _expect("stream_country_daily_revenue", S.read_state(spark, f"{out}/daily", columns[:2], columns[2:]), columns)


def test_a_batch_that_stopped_half_way_is_replayed_without_loss(spark, scratch):
    # Made-up states: the second batch first leaves only one of its two keys behind.
    state, columns = f"{scratch}/state", "customer_id long, invoices long"
    S.write_state(spark.createDataFrame([(1, 1), (2, 1), (3, 1)], columns), state, 0)
    S.write_state(spark.createDataFrame([(1, 5)], columns), state, 1)

    def read():
        return sorted(map(tuple, S.read_state(spark, state, ["customer_id"], ["invoices"]).collect()))

    assert read() == [(1, 5), (2, 1), (3, 1)]
    S.write_state(spark.createDataFrame([(1, 5), (2, 4)], columns), state, 1)
    assert read() == [(1, 5), (2, 4), (3, 1)]


def test_compaction_keeps_one_row_per_key_and_survives_a_stop(spark, scratch):
    """Made-up states of three batches; a compaction stops before its last file is in place."""
    state, columns, stored = f"{scratch}/state", "customer_id long, invoices long", f"{scratch}/state/_snapshots"

    S.write_state(spark.createDataFrame([(1, 1), (2, 1), (None, 1)], columns), state, 0)
    S.write_state(spark.createDataFrame([(1, 5)], columns), state, 1)
    S.compact_state(spark, state, ["customer_id"])
    assert spark.read.parquet(f"{stored}/upto=1").count() == 3
    S.write_state(spark.createDataFrame([(2, 7), (3, 2)], columns), state, 2)
    everything = spark.createDataFrame([(None, 1), (1, 5), (2, 7), (3, 2)], columns).collect()
    rows = S.read_state(spark, state, ["customer_id"], ["invoices"])
    assert sorted(rows.collect(), key=str) == sorted(everything, key=str)

    # What a stopped compaction leaves: some rows, and no mark that the write was finished.
    spark.createDataFrame([(1, 5)], columns).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{stored}/upto=2"
    )
    assert sorted(S.read_state(spark, state, ["customer_id"], ["invoices"]).collect(), key=str) == sorted(everything, key=str)
    S.compact_state(spark, state, ["customer_id"])
    assert sorted(spark.read.parquet(f"{stored}/upto=2").collect(), key=str) == sorted(everything, key=str)
    S.compact_state(spark, state, ["customer_id"])  # nothing new


def test_streams_compact_their_state_as_they_run(spark, arrivals, scratch, monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 1)
    state, columns = f"{scratch}/state", ["customer_id", "invoices", "total_spent", "first_purchase", "last_purchase"]
    for upto in (1, 2):
        S.customer_last_purchase(_stream(spark, arrivals, "invoice", upto), state, f"{scratch}/checkpoint")
    _expect("stream_customer_last_purchase", spark.read.parquet(f"{state}/_snapshots/upto=1"), columns)
