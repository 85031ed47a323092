"""Building blocks shared by the sales, customer and affinity reports.

Two rules keep the plans small and free of skew at any scale:

* Lines are joined to invoices on ``invoice_id`` (a handful of lines per
  invoice), never first to the catalogue, where one best-selling track can
  hold a large share of all lines.
* Lines are aggregated per ``track_id`` (or a coarser key) *before* the
  catalogue joins. Partial aggregation collapses a hot track on the map side,
  so the catalogue joins see at most one row per track and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.sources.store import StoreTables

#: Invoices that one task works on, with their lines.
TASK_INVOICES = 100_000


def market_invoices(t: StoreTables, market: str | None, *, home: bool) -> DataFrame:
    """Invoices in a market.

    ``home=True``: the invoice's customer exists and lives in ``market``.
    ``home=False``: the invoice bills to ``market``. ``market=None``: every
    invoice. Country matching ignores case and NULL never matches.
    """
    inv = t.invoice
    if market is None:
        return inv
    if home:
        buyers = t.store_customer.where(C.in_market("country", market)).select("customer_id")
        return inv.join(buyers, "customer_id", "left_semi")
    return inv.where(C.in_market("billing_country", market))


def existing_customer_invoices(t: StoreTables) -> DataFrame:
    """Invoices whose customer exists."""
    return t.invoice.join(t.store_customer.select("customer_id"), "customer_id", "left_semi")


def invoice_lines(invoices: DataFrame, t: StoreTables, invoice_cols: Sequence[str] = ()) -> DataFrame:
    """De-duplicated lines of the given invoices, with the chosen invoice columns."""
    inv = invoices.select("invoice_id", *[c for c in invoice_cols if c != "invoice_id"])
    return t.lines.join(inv, "invoice_id")


def invoice_tasks(t: StoreTables) -> int:
    """How many tasks to deal the invoices over, so that the memory of each doesn't grow with the store."""
    return -(-t.invoice.count() // TASK_INVOICES) or 1


def per_track(lines: DataFrame, *aggs: Column, keys: Sequence[str | Column] = ()) -> DataFrame:
    """Aggregate lines per (keys, track_id) before any catalogue join."""
    return lines.groupBy(*keys, "track_id").agg(*aggs)


def track_dims(
    t: StoreTables,
    *,
    name: bool = False,
    album: bool = False,
    artist: bool = False,
    genre: bool = False,
) -> DataFrame:
    """One row per track with the requested catalogue attributes.

    Each requested level must exist (inner joins), which is how a line
    "needs" its album, artist or genre. Columns: track_id, and as requested
    track_name, album_id, album_title, artist_id, artist, genre_id, genre.
    """
    cols = ["track_id"]
    if name:
        cols.append(F.col("name").alias("track_name"))
    if album or artist:
        cols.append("album_id")
    if genre:
        cols.append("genre_id")
    dims = t.track.select(*cols)
    if album or artist:
        alb = t.album.select("album_id", F.col("title").alias("album_title"), "artist_id")
        dims = dims.join(alb, "album_id")
    if artist:
        dims = dims.join(t.artist.select("artist_id", F.col("name").alias("artist")), "artist_id")
    if genre:
        dims = dims.join(t.genre.select("genre_id", F.col("name").alias("genre")), "genre_id")
    return dims


def customer_orders(invoice: DataFrame) -> DataFrame:
    """Per customer id in ``invoice``: orders, spend, exact cents sum and first and last purchase.

    Aggregated with partial (map-side) aggregation, so a customer with very
    many invoices costs one row per map task in the shuffle.
    """
    return invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("spend"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def latest_invoice_date(invoice: DataFrame) -> Column:
    """The latest invoice_date, as a scalar subquery evaluated by Spark."""
    return invoice.agg(F.max("invoice_date")).scalar()


def churn_cutoff(invoice: DataFrame, months: int = 3) -> Column:
    """Latest invoice_date minus ``months`` calendar months (day clamped, time kept)."""
    return C.months_before(latest_invoice_date(invoice), months)


def active_customer_ids(invoice: DataFrame, cutoff: Column) -> DataFrame:
    """Distinct customer ids with an invoice at or after ``cutoff``."""
    return invoice.where(F.col("invoice_date") >= cutoff).select("customer_id").distinct()
