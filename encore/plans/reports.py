"""Every store report as a function of (spark, store).

The store is a folder of raw tables, whose defaults are filled in on the way where a
report is defined on cleaned tables, or a ``CleanedStore``, whose stored tables are
read instead. Most reports are returned as plans; those that rank a whole table
sort and store it while they are built. Parameters keep the store's usual defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from encore.operators import (
    affinity, approx, campaigns, catalogue, customers, forecast, graph, patterns, quality, retention, risk, sales,
    scorecards, staff, trends,
)
from encore.sources.store import CleanedStore, StoreTables


def _raw(spark: SparkSession, path: str | CleanedStore) -> StoreTables:
    return StoreTables.load(spark, path.raw if isinstance(path, CleanedStore) else path)


def _clean(spark: SparkSession, path: str | CleanedStore) -> StoreTables:
    return path.load(spark) if isinstance(path, CleanedStore) else StoreTables.load(spark, path).cleaned()


# Product sales in a market


def top_tracks_in_market(spark: SparkSession, path: str | CleanedStore, market: str = "usa", n: int = 10) -> DataFrame:
    return sales.top_tracks_in_market(_clean(spark, path), market, n)


def top_artists_in_market(spark: SparkSession, path: str | CleanedStore, market: str = "usa", n: int = 5) -> DataFrame:
    return sales.top_artists_in_market(_clean(spark, path), market, n)


def artist_genre_revenue(spark: SparkSession, path: str | CleanedStore, market: str = "usa") -> DataFrame:
    return sales.artist_genre_revenue(_clean(spark, path), market)


def top_artist_main_genre(spark: SparkSession, path: str | CleanedStore, market: str = "usa", n: int = 5) -> DataFrame:
    return sales.top_artist_main_genre(_clean(spark, path), market, n)


def genre_sales_share(spark: SparkSession, path: str | CleanedStore, market: str | None = "usa") -> DataFrame:
    return sales.genre_sales_share(_clean(spark, path), market)


def genre_artist_sales(spark: SparkSession, path: str | CleanedStore, market: str = "usa") -> DataFrame:
    return sales.genre_artist_sales(_clean(spark, path), market)


def genre_sales_rank(spark: SparkSession, path: str | CleanedStore, market: str = "usa") -> DataFrame:
    return sales.genre_sales_rank(_clean(spark, path), market)


def album_recommendations(spark: SparkSession, path: str | CleanedStore, market: str = "usa", n: int = 3) -> DataFrame:
    return sales.album_recommendations(_clean(spark, path), market, n)


def top_genres_in_market(spark: SparkSession, path: str | CleanedStore, market: str = "usa", n: int = 10) -> DataFrame:
    return sales.top_genres_in_market(_clean(spark, path), market, n)


def top_genres_outside_market(spark: SparkSession, path: str | CleanedStore, market: str = "usa", n: int = 10) -> DataFrame:
    return sales.top_genres_outside_market(_clean(spark, path), market, n)


def genre_market_comparison(spark: SparkSession, path: str | CleanedStore, market: str = "usa") -> DataFrame:
    return sales.genre_market_comparison(_clean(spark, path), market)


def artist_sales_rank(spark: SparkSession, path: str | CleanedStore, market: str | None = None) -> DataFrame:
    return sales.artist_sales_rank(_clean(spark, path), market)


# Customers and geography


def customer_locations(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return customers.customer_locations(_clean(spark, path).store_customer)


def revenue_by_location(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return customers.revenue_by_location(_clean(spark, path).invoice)


def top_customers_per_country(spark: SparkSession, path: str | CleanedStore, n: int = 5) -> DataFrame:
    return customers.top_customers_per_country(_clean(spark, path), n)


def top_track_per_customer(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return customers.top_track_per_customer(_clean(spark, path))


def purchase_frequency(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return customers.purchase_frequency(_clean(spark, path))


def average_order_value(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return customers.average_order_value(_clean(spark, path).invoice)


def multi_genre_customers(spark: SparkSession, path: str | CleanedStore, min_genres: int = 3) -> DataFrame:
    return customers.multi_genre_customers(_clean(spark, path), min_genres)


def country_customer_spend(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return customers.country_customer_spend(_clean(spark, path))


def country_spend_per_buyer(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return customers.country_spend_per_buyer(_clean(spark, path))


def vip_customers(spark: SparkSession, path: str | CleanedStore, quantile: float = 0.9) -> DataFrame:
    return customers.vip_customers(_clean(spark, path), quantile)


# Churn, risk, tenure and lifetime value


def churned_customer_count(spark: SparkSession, path: str | CleanedStore, months: int = 3) -> DataFrame:
    return retention.churned_customer_count(_clean(spark, path), months)


def inactive_customers(spark: SparkSession, path: str | CleanedStore, months: int = 3) -> DataFrame:
    return retention.inactive_customers(_clean(spark, path), months)


def churn_rate(spark: SparkSession, path: str | CleanedStore, months: int = 3) -> DataFrame:
    return retention.churn_rate(_clean(spark, path), months)


def churned_customer_profile(spark: SparkSession, path: str | CleanedStore, months: int = 3) -> DataFrame:
    return retention.churned_customer_profile(_clean(spark, path), months)


def regional_churn(spark: SparkSession, path: str | CleanedStore, months: int = 3) -> DataFrame:
    return retention.regional_churn(_clean(spark, path), months)


def customer_risk_segments(spark: SparkSession, path: str | CleanedStore, months: int = 3) -> DataFrame:
    return retention.customer_risk_segments(_clean(spark, path), months)


def tenure_cohorts(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return retention.tenure_cohorts(_clean(spark, path))


def tenure_purchasing_habits(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return retention.tenure_purchasing_habits(_clean(spark, path))


def customer_lifetime_value(spark: SparkSession, path: str | CleanedStore, as_of: dt.date | None = None) -> DataFrame:
    return retention.customer_lifetime_value(_clean(spark, path), as_of)


def clv_segment_summary(spark: SparkSession, path: str | CleanedStore, as_of: dt.date | None = None) -> DataFrame:
    return retention.clv_segment_summary(retention.customer_lifetime_value(_clean(spark, path), as_of))


def clv_churn_by_location(spark: SparkSession, path: str | CleanedStore, as_of: dt.date | None = None) -> DataFrame:
    return retention.clv_churn_by_location(retention.customer_lifetime_value(_clean(spark, path), as_of))


# Data quality


def customer_null_profile(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return quality.customer_null_profile(_raw(spark, path).store_customer)


def track_null_profile(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return quality.track_null_profile(_raw(spark, path).track)


def employee_incomplete_rows(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return quality.employee_incomplete_rows(_raw(spark, path).employee)


def repeated_invoice_lines(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return quality.repeated_invoice_lines(_raw(spark, path).invoice_line)


def duplicate_customer_registrations(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return quality.duplicate_customer_registrations(_raw(spark, path).store_customer)


def store_duplicate_keys(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return quality.store_duplicate_keys(_raw(spark, path))


def deduplicated_customers(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return quality.deduplicated_customers(_raw(spark, path).store_customer)


def merged_customer_spend(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return quality.merged_customer_spend(_clean(spark, path))


def referential_integrity_report(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return quality.referential_integrity_report(_raw(spark, path))


def invoice_total_mismatch(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return quality.invoice_total_mismatch(_raw(spark, path))


def data_quality_scorecard(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return quality.data_quality_scorecard(_raw(spark, path))


# Revenue and activity over time


def running_revenue_by_country(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return trends.running_revenue_by_country(_clean(spark, path).invoice)


def monthly_genre_revenue(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return trends.monthly_genre_revenue(_clean(spark, path))


def yearly_country_growth(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return trends.yearly_country_growth(_clean(spark, path).invoice)


def cohort_retention(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return trends.cohort_retention(_clean(spark, path).invoice)


def purchase_gap_days(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return trends.purchase_gap_days(_clean(spark, path).invoice)


def new_vs_returning_revenue(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return trends.new_vs_returning_revenue(_clean(spark, path).invoice)


# Products bought together


def genre_affinity(spark: SparkSession, path: str | CleanedStore, n: int = 15) -> DataFrame:
    return affinity.genre_affinity(_clean(spark, path), n)


def artist_affinity(spark: SparkSession, path: str | CleanedStore, n: int = 15) -> DataFrame:
    return affinity.artist_affinity(_clean(spark, path), n)


def album_affinity(spark: SparkSession, path: str | CleanedStore, n: int = 15) -> DataFrame:
    return affinity.album_affinity(_clean(spark, path), n)


def track_pair_affinity(spark: SparkSession, path: str | CleanedStore, n: int = 20) -> DataFrame:
    return affinity.track_pair_affinity(_clean(spark, path), n)


def genre_association_rules(spark: SparkSession, path: str | CleanedStore, min_support: float = 0.001) -> DataFrame:
    return affinity.genre_association_rules(_clean(spark, path), min_support)


def album_bundles(spark: SparkSession, path: str | CleanedStore, min_customers: int = 5) -> DataFrame:
    return patterns.album_bundles(_clean(spark, path), min_customers)


def genre_discovery_paths(spark: SparkSession, path: str | CleanedStore, min_percent: int = 5) -> DataFrame:
    return patterns.genre_discovery_paths(_clean(spark, path), min_percent)


# Approximate reports


def approx_genre_reach(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return approx.approx_genre_reach(_clean(spark, path))


def approx_spend_quantiles_by_country(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return approx.approx_spend_quantiles_by_country(_clean(spark, path))


def approx_vip_threshold(spark: SparkSession, path: str | CleanedStore, quantile: float = 0.9) -> DataFrame:
    return approx.approx_vip_threshold(_clean(spark, path), quantile)


def heavy_hitter_tracks(spark: SparkSession, path: str | CleanedStore, share: float = 0.01) -> DataFrame:
    return approx.heavy_hitter_tracks(_clean(spark, path), share)


def basket_size_distribution(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return approx.basket_size_distribution(_clean(spark, path))


# Scorecards


def market_scorecard(spark: SparkSession, path: str | CleanedStore, months: int = 3) -> DataFrame:
    return scorecards.market_scorecard(_clean(spark, path), months)


def customer_profile_360(spark: SparkSession, path: str | CleanedStore, months: int = 3) -> DataFrame:
    return scorecards.customer_profile_360(_clean(spark, path), months)


def revenue_location_rollup(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return scorecards.revenue_location_rollup(_clean(spark, path).invoice)


def artist_revenue_pareto(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return scorecards.artist_revenue_pareto(_clean(spark, path))


def customer_rfm_scores(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return scorecards.customer_rfm_scores(_clean(spark, path))


def track_copurchase_communities(spark: SparkSession, path: str | CleanedStore, min_shared: int = 3) -> DataFrame:
    return graph.track_copurchase_communities(_clean(spark, path), min_shared)


def album_recommendations_by_line_revenue(spark: SparkSession, path: str | CleanedStore, market: str = "usa", n: int = 3) -> DataFrame:
    return sales.album_recommendations(_clean(spark, path), market, n, by_line_revenue=True)


def support_rep_performance(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return customers.support_rep_performance(_clean(spark, path))


def employee_sales_hierarchy(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return staff.employee_sales_hierarchy(_clean(spark, path))


def genre_price_points(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return catalogue.genre_price_points(_clean(spark, path))


def track_duration_profile(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return catalogue.track_duration_profile(_clean(spark, path))


def genre_price_elasticity(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return catalogue.genre_price_elasticity(_clean(spark, path))


def vip_campaign_list(spark: SparkSession, path: str | CleanedStore, quantile: float = 0.9) -> DataFrame:
    return campaigns.vip_campaign_list(_clean(spark, path), quantile)


def country_revenue_forecast(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return forecast.country_revenue_forecast(_clean(spark, path).invoice)


# What goes with churn


def customer_spend_decline(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return risk.customer_spend_decline(_clean(spark, path))


def customer_survival_curve(spark: SparkSession, path: str | CleanedStore, months: int = 3) -> DataFrame:
    return risk.customer_survival_curve(_clean(spark, path), months)


def churn_risk_drivers(spark: SparkSession, path: str | CleanedStore, months: int = 3) -> DataFrame:
    return risk.churn_risk_drivers(_clean(spark, path), months)


def discount_customer_retention(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return retention.discount_customer_retention(_clean(spark, path))


def late_invoice_restatement(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return trends.late_invoice_restatement(_clean(spark, path).invoice)


def composer_yearly_statement(spark: SparkSession, path: str | CleanedStore) -> DataFrame:
    return catalogue.composer_yearly_statement(_clean(spark, path))
