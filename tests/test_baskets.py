"""Made-up purchases: how the work on baskets is dealt out and what it keeps."""

from __future__ import annotations

import re
from dataclasses import fields, replace
from datetime import datetime

import pytest

from compare import data_dir
from encore.operators import mart, quality
from encore.operators import common as K
from encore.sources.store import StoreTables


@pytest.fixture()
def store(spark, monkeypatch):
    """40 customers who buy tracks 0 to 5 on one invoice each, in tasks of 10 invoices."""
    monkeypatch.setattr(K, "TASK_INVOICES", 10)
    invoices = [(n, n, datetime(2024, 1, 1)) for n in range(40)]
    lines = [(10 * n + track, n, track, 1) for n in range(40) for track in range(6)]
    frame = spark.createDataFrame
    return replace(
        StoreTables(**{f.name: None for f in fields(StoreTables)}),
        invoice=frame(invoices, "invoice_id long, customer_id long, invoice_date timestamp_ntz").selectExpr("*", "cast(5 as decimal(10,2)) as total"),
        invoice_line=frame(lines, "invoice_line_id long, invoice_id long, track_id long, quantity int").selectExpr("*", "cast(1 as decimal(10,2)) as unit_price"),
        track=frame([(n, n % 3, n) for n in range(6)], "track_id long, genre_id long, album_id long"),
        genre=frame([(n, f"genre {n}") for n in range(3)], "genre_id long, name string"),
        album=frame([(n, f"album {n}", 0) for n in range(6)], "album_id long, title string, artist_id long"),
    )


def test_invoice_totals_are_dealt_out_by_the_number_of_invoices(store):
    wrong = quality.invoice_total_mismatch(store)
    assert wrong.rdd.getNumPartitions() == 4
    assert {(r.total, r.line_total) for r in wrong.collect()} == {(5, 6)} and wrong.count() == 40


def test_sold_lines_are_shuffled_by_invoice_without_a_shuffle_by_line(spark):
    sales = mart.sales_table(StoreTables.load(spark, data_dir("sf0.001")))
    assert "hashpartitioning(invoice_line_id" not in sales._jdf.queryExecution().toString()
