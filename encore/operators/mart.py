"""The sales table: every sold line with its customer, invoice and catalogue entries side by side.

Joining once and storing the result spares each later report the de-duplication of
the lines and all joins. The reports here read nothing but that table and return the
same rows as those of the same names over the separate tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators import common as K
from encore.operators.ranking import top_n
from encore.sources.store import StoreTables, dedupe_lines


def sales_table(t: StoreTables) -> DataFrame:
    """One row per invoice line whose invoice and track exist.

    Attributes of a customer, album, artist or genre that doesn't exist are NULL.
    Meant for cleaned tables. The catalogue is joined to itself first, so the lines
    meet one row per track; the lines of a best-selling track are a skewed join key of
    a plain table, which adaptive execution splits.
    """
    customer = t.store_customer.select(
        "customer_id", F.lit(True).alias("known"), F.col("country").alias("home_country"), F.col("state").alias("home_state")
    )
    invoices = t.invoice.select("invoice_id", "invoice_date", "customer_id", "billing_country").join(customer, "customer_id", "left")
    album = t.album.select("album_id", F.col("title").alias("album_title"), "artist_id")
    artist = t.artist.select("artist_id", F.col("name").alias("artist_name"), F.col("artist_id").alias("known_artist"))
    genre = t.genre.select(F.col("genre_id").alias("known_genre"), F.col("name").alias("genre_name"))
    album = album.join(artist, "artist_id", "left").select(
        F.col("album_id").alias("known_album"), "album_title", "known_artist", "artist_name"
    )
    catalogue = (
        t.track.select("track_id", F.col("name").alias("track_name"), "composer", "album_id", "genre_id")
        .join(album, F.col("album_id") == F.col("known_album"), "left")
        .join(genre, F.col("genre_id") == F.col("known_genre"), "left")
    )
    # Dealt out by invoice first, the lines are de-duplicated and meet their invoices where they are.
    tasks = K.invoice_tasks(t)
    lines = dedupe_lines(t.invoice_line.repartition(tasks, "invoice_id")).withColumn("amount", C.amount())
    return lines.join(invoices.repartition(tasks, "invoice_id"), "invoice_id").join(catalogue, "track_id").select(
        "invoice_line_id", "invoice_id", "invoice_date", "customer_id", F.col("known").isNotNull().alias("known_customer"),
        "home_country", "home_state", "billing_country", "track_id", "track_name", "composer",
        F.col("known_album").alias("album_id"), "album_title", F.col("known_artist").alias("artist_id"), "artist_name",
        F.col("known_genre").alias("genre_id"), "genre_name", "unit_price", "quantity", F.col("amount").cast(C.MONEY).alias("amount"),
    )


def _revenue(c: str | Column = "amount") -> Column:
    return F.sum(c).cast(C.MONEY)


def top_tracks_in_market(sales: DataFrame, market: str = "usa", n: int = 10) -> DataFrame:
    """The ``n`` tracks with most units sold to customers living in ``market``."""
    whole = C.in_market("home_country", market) & F.col("artist_id").isNotNull() & F.col("genre_id").isNotNull()
    rows = sales.where(whole).groupBy(
        "track_id", "track_name", F.col("artist_name").alias("artist"), F.col("genre_name").alias("genre")
    ).agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    return top_n(rows, n, [F.desc("units_sold"), F.asc("track_id")])


def top_artists_in_market(sales: DataFrame, market: str = "usa", n: int = 5) -> DataFrame:
    """The ``n`` artists earning most from customers living in ``market``."""
    rows = sales.where(C.in_market("home_country", market) & F.col("artist_id").isNotNull()).groupBy(
        "artist_id", F.col("artist_name").alias("artist")
    ).agg(_revenue().alias("revenue_usd"))
    return top_n(rows, n, [F.desc("revenue_usd"), F.asc("artist_id")])


def artist_genre_revenue(sales: DataFrame, market: str = "usa") -> DataFrame:
    """Revenue of every artist and genre among customers living in ``market``."""
    whole = C.in_market("home_country", market) & F.col("artist_id").isNotNull() & F.col("genre_id").isNotNull()
    return sales.where(whole).groupBy(
        "artist_id", "genre_id", F.col("artist_name").alias("artist"), F.col("genre_name").alias("top_genre")
    ).agg(_revenue().alias("genre_revenue"))


def genre_sales_share(sales: DataFrame, market: str | None = "usa") -> DataFrame:
    """Revenue per genre name billed to ``market`` (``None``: anywhere) and its share of the market."""
    billed = F.lit(True) if market is None else C.in_market("billing_country", market)
    per_name = sales.where(billed & F.col("genre_id").isNotNull()).groupBy(F.col("genre_name").alias("genre")).agg(
        _revenue().alias("genre_sales")
    )
    grand = F.sum("genre_sales").over(Window.partitionBy(F.lit(0)))  # one row per genre name
    share = C.exact_ratio(F.col("genre_sales"), grand, factor=100, out_type="decimal(5,2)")
    return per_name.withColumn("percentage_of_total_sales", share)


def genre_artist_sales(sales: DataFrame, market: str = "usa") -> DataFrame:
    """Revenue per genre name and artist name billed to ``market``."""
    whole = C.in_market("billing_country", market) & F.col("artist_id").isNotNull() & F.col("genre_id").isNotNull()
    return sales.where(whole).groupBy(F.col("genre_name").alias("genre"), F.col("artist_name").alias("artist")).agg(
        _revenue().alias("sales")
    )


def top_genres_in_market(sales: DataFrame, market: str = "usa", n: int = 10) -> DataFrame:
    """The ``n`` genre names earning most on invoices billed to ``market``."""
    rows = sales.where(C.in_market("billing_country", market) & F.col("genre_id").isNotNull()).groupBy(
        C.country_key("billing_country").alias("billing_country"), F.col("genre_name").alias("genre")
    ).agg(_revenue().alias("revenue"))
    return top_n(rows, n, [F.desc("revenue"), F.asc_nulls_first("genre")])


def monthly_genre_revenue(sales: DataFrame) -> DataFrame:
    """Units and revenue per calendar month and genre."""
    return sales.where("genre_id is not null").groupBy(
        C.month_start("invoice_date").alias("month"), "genre_id", F.col("genre_name").alias("genre")
    ).agg(F.sum("quantity").cast("bigint").alias("units"), _revenue().alias("revenue"))
