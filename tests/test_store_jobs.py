"""Jobs and streams over tables as clusters write them, and over their own output."""

from __future__ import annotations

import os

import pytest

from compare import data_dir
from encore.plans import streams
from encore.sources.store import read_table


@pytest.mark.parametrize("job", ["stream_invoice_line_ingest", "stream_customer_last_purchase", "stream_genre_units"])
def test_streams_read_tables_of_part_files(spark, scratch, job):
    for name in ("invoice", "invoice_line", "track", "genre"):
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    parts, whole = getattr(streams, job)(spark, scratch), getattr(streams, job)(spark, data_dir("sf0.001"))
    assert whole.count() > 0
    assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0
