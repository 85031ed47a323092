"""Data quality: null audits, default filling, duplicates and broken references.

Audits read the raw tables. Each one is a single aggregation pass with
partial aggregation, so its shuffle carries one row per map task (or one
row per key for keyed audits), never the table itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import columns as C
from encore.operators import common as K
from encore.sources.storage import materialize
from encore.sources.store import (
    StoreTables,
    dedupe_lines,
    fill_customer_defaults,
    fill_employee_defaults,
    fill_track_defaults,
)

# Customer columns audited for missing values, in report order.
CUSTOMER_AUDIT_COLUMNS = (
    "first_name", "last_name", "email", "phone", "fax", "company", "state", "country", "address", "city",
)
# Track columns audited for missing values, in report order.
TRACK_AUDIT_COLUMNS = ("composer", "album_id", "genre_id", "milliseconds")
# Employee fields whose absence makes a staff row incomplete.
EMPLOYEE_REQUIRED_COLUMNS = (
    "employee_id", "last_name", "first_name", "title", "reports_to", "birth_date", "hire_date",
    "address", "city", "state", "country",
)

# Columns the cleaning run fills, with the table each belongs to.
FILLED_COLUMNS = (
    ("store_customer", "company"),
    ("store_customer", "state"),
    ("store_customer", "phone"),
    ("store_customer", "fax"),
    ("track", "composer"),
    ("employee", "reports_to"),
)

# Every foreign key of the store: (child table, child column, parent table, parent key).
STORE_REFERENCES = (
    ("invoice", "customer_id", "store_customer", "customer_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("album", "artist_id", "artist", "artist_id"),
    ("store_customer", "support_rep_id", "employee", "employee_id"),
    ("employee", "reports_to", "employee", "employee_id"),
)


def null_profile(df: DataFrame, columns) -> DataFrame:
    """One row with ``null_<column>`` = number of NULLs; NULL counts on an empty table."""
    return df.agg(*[C.null_count(c).alias(f"null_{c}") for c in columns])


def customer_null_profile(customer: DataFrame) -> DataFrame:
    """Missing values in ten columns of the raw customer table, as one row."""
    return null_profile(customer, CUSTOMER_AUDIT_COLUMNS)


def track_null_profile(track: DataFrame) -> DataFrame:
    """Missing composer, album, genre and duration of raw tracks, as one row."""
    return null_profile(track, TRACK_AUDIT_COLUMNS)


def employee_incomplete_rows(employee: DataFrame) -> DataFrame:
    """Staff rows, unchanged, that miss any required field."""
    missing = F.lit(False)
    for c in EMPLOYEE_REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    return employee.where(missing)


def customer_fill_defaults(customer: DataFrame) -> DataFrame:
    """Customers with company 'Unknown', state 'None' and phone and fax '+0 000 000 0000' where missing."""
    return fill_customer_defaults(customer)


def track_fill_defaults(track: DataFrame) -> DataFrame:
    """Tracks with composer 'Unknown' where missing."""
    return fill_track_defaults(track)


def employee_fill_defaults(employee: DataFrame) -> DataFrame:
    """Staff with ``reports_to`` 0 where missing."""
    return fill_employee_defaults(employee)


def album_add_release_year(album: DataFrame) -> DataFrame:
    """Albums with an integer ``ReleaseYear`` column, NULL for every existing album.

    A table that already has the column is returned as it is.
    """
    if "ReleaseYear" in album.columns:
        return album
    return album.withColumn("ReleaseYear", F.lit(None).cast("int"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row of ``df``, with the number of rows as ``copies``.

    One aggregation with map-side partial counts, so a key held by a third of
    the table reaches its reducer as one row per map task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (), *, descending: bool = False
) -> DataFrame:
    """One row per value of ``keys``: the first in ``order_by`` (the last if ``descending``).

    Ties in ``order_by`` are broken by the remaining columns, so the survivor
    does not depend on file or partition order. The survivor is chosen by a
    ``min_by``/``max_by`` aggregation, which runs partially on the map side:
    a key held by many rows is reduced to one candidate per map task before
    the shuffle instead of being ranked in one window partition.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    orderable = [c for c in rest if not isinstance(df.schema[c].dataType, T.MapType)]
    ranking = list(order_by) + [c for c in orderable if c not in order_by]
    pick = F.max_by if descending else F.min_by
    survivor = pick(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in ranking]))
    return df.groupBy(*keys).agg(survivor.alias("_row")).select(*keys, "_row.*").select(*df.columns)


# Primary key of every store table, audited by the key report.
STORE_KEYS = (
    ("store_customer", "customer_id"),
    ("invoice", "invoice_id"),
    ("invoice_line", "invoice_line_id"),
    ("track", "track_id"),
    ("album", "album_id"),
    ("artist", "artist_id"),
    ("genre", "genre_id"),
    ("employee", "employee_id"),
)


def store_duplicate_keys(t: StoreTables) -> DataFrame:
    """Primary key values held by more than one row, over every store table.

    Columns: ``table_name``, ``key_column``, ``key_value`` and ``copies``. A
    NULL key counts as one value, as in a grouping.
    """
    frames = t.as_dict()
    parts = [
        duplicate_keys(frames[table].select(F.col(key).alias("key_value")), ["key_value"]).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "key_value", "copies"
        )
        for table, key in STORE_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_invoice_lines(invoice_line: DataFrame) -> DataFrame:
    """Invoice line ids delivered more than once, with the number of copies."""
    return duplicate_keys(invoice_line, ["invoice_line_id"])


def deduplicate_invoice_lines(invoice_line: DataFrame) -> DataFrame:
    """Each invoice line once; dangling lines are kept, only copies go."""
    return dedupe_lines(invoice_line).select(
        "invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity"
    )


def email_key(c: str = "email"):
    """E-mail address without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def duplicate_customer_registrations(customer: DataFrame) -> DataFrame:
    """Customers sharing an e-mail key with another row, with the group size and the id to keep.

    Groups are aggregated by key (map-side partial aggregation), written out and
    joined back. Stored groups are a plain table to the join, so adaptive execution
    can split a key that very many rows share. No pairs of rows are ever formed.
    """
    keyed = customer.select("customer_id", email_key().alias("email_key"))
    groups = materialize(
        keyed.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("customer_id").alias("keep_id"))
        .where(F.col("group_size") > 1)
    )
    return keyed.join(groups, "email_key").select("customer_id", "email_key", "group_size", "keep_id")


def deduplicated_customers(customer: DataFrame) -> DataFrame:
    """The customer table with one row per e-mail key: the earliest registration (lowest id).

    Customers without an e-mail address are kept as they are; rows sharing a
    key merge into the row with the lowest ``customer_id``.
    """
    keyed = customer.withColumn("_email_key", email_key())
    with_key = deduplicate(keyed.where(F.col("_email_key").isNotNull()), ["_email_key"], ["customer_id"])
    return with_key.unionByName(keyed.where(F.col("_email_key").isNull())).drop("_email_key")


def customer_merge_map(customer: DataFrame) -> DataFrame:
    """``customer_id`` -> ``kept_id``: the lowest id sharing the row's e-mail key.

    Only keys that several rows share are written out and joined back, so the list is
    short and adaptive execution can split a key that a third of the customers share.
    A customer without an address keeps its own id.
    """
    keyed = customer.select("customer_id", email_key().alias("_key"))
    kept = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.min("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("_rows")
    )
    kept = materialize(kept.where("_rows > 1").drop("_rows"))
    return keyed.join(kept, "_key", "left").select(
        "customer_id", F.coalesce(F.col("kept_id"), F.col("customer_id")).alias("kept_id")
    )


def merged_customer_spend(t: StoreTables) -> DataFrame:
    """Orders and spend per customer once duplicate registrations are merged.

    Registrations sharing an e-mail key count as one customer under the
    lowest ``customer_id``; the name and country are that row's. Invoices
    are summed per registration before the merge join, so a customer with
    very many invoices costs one row per map task. Every merged customer is
    listed, buyers or not; invoices of ids that are not in the customer
    table are left out.
    """
    merge = customer_merge_map(t.store_customer)
    orders = K.customer_orders(t.invoice)
    per_kept = (
        merge.join(orders, "customer_id", "left")
        .groupBy("kept_id")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count("orders").alias("buying_registrations"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("invoices"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast(C.MONEY).alias("total_spend"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )
    kept = t.store_customer.select(
        F.col("customer_id").alias("kept_id"), "first_name", "last_name", C.country_key("country").alias("country")
    )
    return per_kept.join(kept, "kept_id").select(
        F.col("kept_id").alias("customer_id"), "first_name", "last_name", "country", "registrations",
        "buying_registrations", "invoices", "total_spend", "first_purchase", "last_purchase",
    )


def _reference_check(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    # Count child rows per reference value first: a value used by a third of
    # the rows becomes one row before the join with the parent keys.
    per_value = child.groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_rows"))
    keys = parent.select(F.col(key).alias("_ref")).distinct().withColumn("_found", F.lit(True))
    return per_value.join(keys, "_ref", "left").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias(
            "null_refs"
        ),
        F.coalesce(
            F.sum(F.when(F.col("_ref").isNotNull() & F.col("_found").isNull(), F.col("_rows"))), F.lit(0)
        ).cast("bigint").alias("dangling"),
    )


def referential_integrity_report(t: StoreTables) -> DataFrame:
    """For every foreign key: rows checked, empty references and references to no row."""
    frames = t.as_dict()
    frames["invoice_line"] = dedupe_lines(t.invoice_line)
    parts = []
    for child, column, parent, key in STORE_REFERENCES:
        check = _reference_check(frames[child], column, frames[parent], key)
        parts.append(
            check.select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "rows_checked",
                "null_refs",
                "dangling",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invoice_total_mismatch(t: StoreTables) -> DataFrame:
    """Invoices whose stored total differs from the sum of their lines (0 without lines)."""
    # Dealt out by invoice first, the lines are de-duplicated, summed and joined where they are.
    lines = dedupe_lines(t.invoice_line.repartition(K.invoice_tasks(t), "invoice_id")).withColumn("amount", C.amount())
    line_totals = lines.groupBy("invoice_id").agg(F.sum("amount").alias("line_total"))
    rows = t.invoice.repartition(K.invoice_tasks(t), "invoice_id").join(line_totals, "invoice_id", "left").withColumn(
        "line_total", F.coalesce(F.col("line_total"), F.lit(0)).cast(C.MONEY)
    )
    return rows.where(F.col("total") != F.col("line_total")).select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "total",
        "line_total",
        (F.col("total") - F.col("line_total")).cast("decimal(21,2)").alias("difference"),
    )


def table_null_scorecard(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, nulls and the null share in percent."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("_c")
    return counts.select(F.col("_rows").alias("rows"), stacked).select(
        F.lit(name).alias("table_name"),
        "_c.column_name",
        "rows",
        F.col("_c.nulls").cast("bigint").alias("nulls"),
        C.exact_ratio("_c.nulls", "rows", factor=100, out_type="decimal(5,2)").alias("null_pct"),
    )


def data_quality_scorecard(t: StoreTables) -> DataFrame:
    """Row count, null count and null share of every column of every raw store table."""
    parts = [table_null_scorecard(name, df) for name, df in t.as_dict().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
