"""Churn, risk, tenure and lifetime value.

Two churn rules exist, as the store has always used them:

* *Recent activity* (churn counts, regional churn, risk): a customer is
  active with an invoice at or after the cutoff, the latest invoice date
  minus three calendar months. The cutoff is a scalar subquery, computed once
  by Spark, never collected by Python.
* *Lifetime value*: a customer is churned when the last invoice is more than
  a year before ``as_of`` (today by default).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators import common as K
from encore.sources.store import StoreTables


def inactive_customers(t: StoreTables, months: int = 3) -> DataFrame:
    """Customers with no invoice at or after the cutoff, never-buyers included."""
    active = K.active_customer_ids(t.invoice, K.churn_cutoff(t.invoice, months))
    return t.store_customer.join(active, "customer_id", "left_anti").select(
        "customer_id", "first_name", "last_name", "email", "country"
    )


def churned_customer_count(t: StoreTables, months: int = 3) -> DataFrame:
    """Number of customers with no invoice at or after the cutoff."""
    return inactive_customers(t, months).agg(F.count(F.lit(1)).alias("churned_customers"))


def churn_rate(t: StoreTables, months: int = 3) -> DataFrame:
    """Customers, churned customers and the churned share in percent (NULL without customers)."""
    active = K.active_customer_ids(t.invoice, K.churn_cutoff(t.invoice, months)).withColumn(
        "_active", F.lit(1)
    )
    flags = t.store_customer.select("customer_id").join(active, "customer_id", "left")
    counts = flags.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count(F.when(F.col("_active").isNull(), F.lit(1))).alias("churned_customers"),
    )
    return counts.select(
        "total_customers",
        "churned_customers",
        C.exact_ratio("churned_customers", "total_customers", factor=100, out_type="decimal(5,2)").alias(
            "churn_rate_pct"
        ),
    )


def customer_activity(t: StoreTables, months: int = 3) -> DataFrame:
    """Every customer row with orders (0 if none), spend, first and last purchase and ``active``."""
    cutoff = K.churn_cutoff(t.invoice, months)
    orders = K.customer_orders(t.invoice)
    return (
        t.store_customer.join(orders, "customer_id", "left")
        .withColumn("orders", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint"))
        .withColumn("active", F.coalesce(F.col("last_purchase") >= cutoff, F.lit(False)))
        .withColumn("_cutoff", cutoff)
    )


def churned_customer_profile(t: StoreTables, months: int = 3) -> DataFrame:
    """Orders, spending, basket size, genres and tenure of churned against active buyers.

    Means are per buyer and unrounded; the basket size is units per invoice,
    those without lines included. Customers who never bought are left out.
    """
    catalogue = t.track.select("track_id", "genre_id").join(t.genre, "genre_id", "left_semi")
    per_genre = (
        t.lines.join(t.invoice.select("invoice_id", "customer_id"), "invoice_id")
        .join(catalogue, "track_id", "left")
        .groupBy("customer_id", "genre_id")
        .agg(F.sum("quantity").alias("units"))
    )
    baskets = per_genre.groupBy("customer_id").agg(F.sum("units").alias("units"), F.count("genre_id").alias("genres"))
    buyers = customer_activity(t, months).where(F.col("orders") > 0).join(baskets, "customer_id", "left")
    status = F.when(F.col("active"), F.lit("active")).otherwise(F.lit("churned"))
    return buyers.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("orders").alias("avg_orders"),
        (F.sum("spend").cast("double") / F.count(F.lit(1))).alias("avg_spent"),
        (F.coalesce(F.sum("units"), F.lit(0)) / F.sum("orders")).alias("avg_basket_size"),
        F.avg(F.coalesce("genres", F.lit(0))).alias("avg_genres"),
        F.avg(F.date_diff("last_purchase", "first_purchase")).alias("avg_tenure_days"),
    )


def regional_churn(t: StoreTables, months: int = 3) -> DataFrame:
    """Per home country: customers, active and churned counts, orders, revenue and mean order."""
    per_country = (
        customer_activity(t, months)
        .groupBy(C.country_key("country").alias("country"))
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count(F.when(F.col("active"), F.lit(1))).alias("active_customers"),
            F.sum("orders").cast("bigint").alias("total_orders"),
            F.sum("spend").cast(C.MONEY).alias("total_revenue"),
        )
    )
    return per_country.select(
        "country",
        "total_customers",
        "active_customers",
        (F.col("total_customers") - F.col("active_customers")).alias("churned_customers"),
        "total_orders",
        "total_revenue",
        C.exact_ratio("total_revenue", "total_orders").alias("avg_order_value"),
    )


def risk_label(orders: Column, last_purchase: Column, cutoff: Column, high_max: int, medium_max: int) -> Column:
    """'high risk' for few orders and no recent purchase, else 'medium risk' or 'low risk'."""
    return (
        F.when((orders <= high_max) & (last_purchase <= cutoff), F.lit("high risk"))
        .when(orders <= medium_max, F.lit("medium risk"))
        .otherwise(F.lit("low risk"))
    )


def customer_risk_segments(t: StoreTables, months: int = 3, high_max: int = 2, medium_max: int = 5) -> DataFrame:
    """Every customer labelled high, medium or low churn risk.

    High risk: at most ``high_max`` invoices and the last one on or before the
    cutoff. A customer without invoices falls through to 'medium risk'.
    """
    act = customer_activity(t, months)
    return act.select(
        "customer_id",
        "first_name",
        "last_name",
        "country",
        F.col("orders").alias("purchase_frequency"),
        F.col("spend").cast(C.MONEY).alias("total_spent"),
        F.col("last_purchase").alias("last_purchase_date"),
        risk_label(F.col("orders"), F.col("last_purchase"), F.col("_cutoff"), high_max, medium_max).alias(
            "risk_segment"
        ),
    )


def _tenure_category(per_customer: DataFrame) -> Column:
    """Whether a customer's ``months`` are above the mean of all."""
    mean_months = per_customer.agg(F.avg("months")).scalar()
    return F.when(F.col("months") > mean_months, F.lit("Long-term Customer")).otherwise(F.lit("Short-term Customer"))


def tenure_purchasing_habits(t: StoreTables) -> DataFrame:
    """How often, how much per order and for how much long- and short-tenured buyers buy.

    Each invoice counts once, with or without lines; averages are unrounded.
    """
    units = t.lines.groupBy("invoice_id").agg(F.sum("quantity").alias("units"))
    per_customer = t.invoice.join(units, "invoice_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total").alias("spending"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        C.whole_months(F.min("invoice_date"), F.max("invoice_date")).alias("months"),
    )
    totals = per_customer.groupBy(_tenure_category(per_customer).alias("category")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("spending").cast(C.MONEY).alias("total_spending"),
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
    )
    return totals.select(
        "category", "customers", "total_spending",
        (F.col("orders") / F.col("customers")).alias("avg_orders"),
        (F.col("total_spending").cast("double") / F.col("customers")).alias("avg_spent"),
        (F.col("units") / F.col("orders")).alias("avg_basket_size"),
    )


def tenure_cohorts(t: StoreTables) -> DataFrame:
    """Long- against short-tenured buyers, the store's way.

    Tenure is whole months from a customer id's first to last invoice; above
    the mean tenure is 'Long-term Customer'. ``total_spending`` adds an
    invoice's total once per line (once if it has none), ``basket_size`` sums
    units and ``frequency`` counts customers.
    """
    per_invoice_lines = t.lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units")
    )
    invoices = t.invoice.join(per_invoice_lines, "invoice_id", "left")
    per_customer = invoices.groupBy("customer_id").agg(
        F.sum(F.col("total") * F.greatest(F.coalesce(F.col("n_lines"), F.lit(0)), F.lit(1))).alias("spending"),
        F.sum("units").alias("units"),
        C.whole_months(F.min("invoice_date"), F.max("invoice_date")).alias("months"),
    )
    return (
        per_customer.groupBy(_tenure_category(per_customer).alias("category"))
        .agg(
            F.sum("spending").cast(C.MONEY).alias("total_spending"),
            F.sum("units").cast("bigint").alias("basket_size"),
            F.count(F.lit(1)).alias("frequency"),
        )
    )


def customer_lifetime_value(
    t: StoreTables, as_of: dt.date | None = None, long_term_days: int = 365, churn_years: int = 1
) -> DataFrame:
    """Per customer: tenure, orders, spend, segment, churn status and a yearly value estimate.

    Expects the cleaned customer table. ``predicted_annual_value`` is spend
    times 365 over the tenure in days (at least 1), rounded half away from zero.
    """
    today = F.current_date() if as_of is None else F.lit(as_of)
    churn_before = today - F.make_ym_interval(F.lit(churn_years), F.lit(0))
    orders = K.customer_orders(t.invoice)
    rows = t.store_customer.join(orders, "customer_id", "left")
    tenure = F.datediff(F.to_date("last_purchase"), F.to_date("first_purchase"))
    return rows.select(
        "customer_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("customers"),
        "country",
        F.coalesce("state", F.lit(C.MISSING_STATE_LABEL)).alias("state"),
        "city",
        tenure.cast("int").alias("customer_tenure_days"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("total_purchases"),
        F.col("spend").cast(C.MONEY).alias("total_spending"),
        C.exact_ratio("spend", "orders").alias("avg_order_value"),
        F.when(tenure >= long_term_days, F.lit("long-term")).otherwise(F.lit("short-term")).alias(
            "customer_segment"
        ),
        F.when(F.col("last_purchase") < churn_before.cast("timestamp_ntz"), F.lit("churned"))
        .otherwise(F.lit("active"))
        .alias("customer_status"),
        C.exact_ratio(F.col("spend") * F.lit(365), F.greatest(tenure, F.lit(1))).alias("predicted_annual_value"),
        F.col("spend").cast(C.MONEY).alias("lifetime_value"),
    )


def _mean(c: str) -> Column:
    return (F.sum(F.col(c)).cast("double") / F.count(F.col(c))).alias(f"avg_{c}")


def clv_segment_summary(clv: DataFrame) -> DataFrame:
    """Customers and unrounded mean tenure, lifetime and yearly value per (segment, status)."""
    return clv.groupBy("customer_segment", "customer_status").agg(
        F.count(F.lit(1)).alias("num_customers"),
        _mean("customer_tenure_days").alias("avg_tenure_days"),
        _mean("lifetime_value").alias("avg_lifetime_value"),
        _mean("predicted_annual_value").alias("avg_predicted_annual_value"),
    )


def clv_churn_by_location(clv: DataFrame) -> DataFrame:
    """Churned customers and their unrounded mean lifetime value per location and segment."""
    return (
        clv.where(F.col("customer_status") == "churned")
        .groupBy(C.country_key("country").alias("country"), "state", "city", "customer_segment")
        .agg(
            F.count(F.lit(1)).alias("churned_customers"),
            _mean("lifetime_value").alias("avg_lifetime_value"),
        )
    )


def discount_customer_retention(t: StoreTables) -> DataFrame:
    """Customers won with a discounted first order against those who paid full price, over the year that followed.

    A first order is discounted when any of its lines cost less than the track's list
    price. Customers whose first year isn't over yet are left out.
    """
    orders = K.existing_customer_invoices(t).select("customer_id", "invoice_id", "invoice_date", "total")
    first = orders.groupBy("customer_id").agg(F.min(F.struct("invoice_date", "invoice_id")).alias("first")).select(
        "customer_id", F.col("first.invoice_id").alias("first_id"), F.col("first.invoice_date").alias("won"),
        C.months_before("first.invoice_date", -12).alias("year_end"),
    )
    first = first.where(F.col("year_end") <= K.latest_invoice_date(t.invoice))
    list_price = t.track.select("track_id", F.col("unit_price").alias("list_price"))
    paid = t.lines.join(first.select(F.col("first_id").alias("invoice_id")), "invoice_id", "left_semi")
    cheap = paid.join(list_price, "track_id").where("unit_price < list_price").select(F.col("invoice_id").alias("first_id")).distinct()
    later = (F.col("invoice_id") != F.col("first_id")) & F.col("invoice_date").between(F.col("won"), F.col("year_end"))
    per_customer = orders.join(first, "customer_id").groupBy("customer_id", "first_id").agg(
        F.count_if(later).alias("orders"), F.coalesce(F.sum(F.when(later, F.col("total"))), F.lit(0)).alias("spend")
    )
    kind = F.when(F.col("discounted"), "discounted").otherwise("full price")
    per_kind = (
        per_customer.join(cheap.withColumn("discounted", F.lit(True)), "first_id", "left")
        .groupBy(kind.alias("first_order"))
        .agg(
            F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") > 0).alias("returned"),
            F.avg("orders").alias("avg_later_orders"), (F.sum("spend").cast("double") / F.count(F.lit(1))).alias("avg_later_spend"),
        )
    )
    return per_kind.select(
        "first_order", "customers", "returned",
        C.exact_ratio("returned", "customers", factor=100, out_type="decimal(5,2)").alias("return_pct"),
        "avg_later_orders", "avg_later_spend",
    )
