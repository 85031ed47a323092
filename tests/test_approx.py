"""Approximate reports checked against exact answers computed by DuckDB."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from compare import data_dir, duckdb_rows
from encore.plans import reports

FOLDERS = ["sf0.01", "odd"]

# Exact distinct buyers per genre, over lines counted once whose invoice, track and genre exist.
GENRE_REACH_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id FROM invoice_line)
SELECT g.genre_id, COUNT(DISTINCT i.customer_id) AS customers
FROM l JOIN invoice i ON l.invoice_id = i.invoice_id
JOIN track t ON l.track_id = t.track_id
JOIN genre g ON t.genre_id = g.genre_id
GROUP BY g.genre_id
"""

# Spending of every existing customer with invoices, with the lower-cased home country.
BUYER_SPEND_SQL = """
SELECT lower(c.country) AS country, CAST(SUM(i.total) AS DECIMAL(20,2)) AS spend
FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
GROUP BY c.customer_id, lower(c.country)
"""


def _rank_ok(sorted_values, value, q) -> bool:
    """True when ``value`` sits at some 1-based position within 0.01 n of ceil(q n)."""
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = 0.01 * n
    return any(v == value and abs(pos - target) <= slack for pos, v in enumerate(sorted_values, start=1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_genre_reach_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r["genre_id"]: r["customers"] for r in reports.approx_genre_reach(spark, path).collect()}
    _, exact = duckdb_rows(path, GENRE_REACH_SQL)
    want = dict(exact)
    assert set(got) == set(want)
    for genre_id, n in want.items():
        assert abs(got[genre_id] - n) <= 0.05 * n, (genre_id, got[genre_id], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_spend_quantiles_by_country_within_rank_slack(spark, folder):
    path = data_dir(folder)
    rows = reports.approx_spend_quantiles_by_country(spark, path).collect()
    _, spend = duckdb_rows(path, BUYER_SPEND_SQL)
    per_country = defaultdict(list)
    for country, s in spend:
        per_country[country].append(s)
    assert {r["country"] for r in rows} == set(per_country)
    for r in rows:
        values = sorted(per_country[r["country"]])
        assert r["buyers"] == len(values)
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            assert _rank_ok(values, r[col], q), (r["country"], col, r[col])


@pytest.mark.parametrize("folder", FOLDERS)
def test_vip_threshold_is_one_monotone_cut(spark, folder):
    path = data_dir(folder)
    rows = reports.approx_vip_threshold(spark, path).collect()
    _, spend = duckdb_rows(path, BUYER_SPEND_SQL)
    values = sorted(s for _, s in spend)
    assert sorted(r["total_spending"] for r in rows) == values
    vip = [r["total_spending"] for r in rows if r["is_vip"]]
    rest = [r["total_spending"] for r in rows if not r["is_vip"]]
    assert vip, "someone reaches the 90th percentile"
    threshold = min(vip)
    assert not rest or max(rest) < threshold
    assert _rank_ok(values, threshold, 0.9)
