"""Learned models checked for the quality they promise, with labels computed by DuckDB."""

from __future__ import annotations

import datetime as dt
from dataclasses import fields, replace

import pytest

# Customers with an invoice before the churn cutoff, and whether they bought at or after it.
CHURN_LABEL_SQL = """
WITH cutoff AS (SELECT max(invoice_date) - INTERVAL 3 MONTH AS c FROM invoice)
SELECT c.customer_id,
  CASE WHEN bool_or(i.invoice_date >= cutoff.c) THEN 0 ELSE 1 END AS churned
FROM store_customer c JOIN invoice i ON i.customer_id = c.customer_id, cutoff
GROUP BY c.customer_id
HAVING bool_or(i.invoice_date < cutoff.c)
"""

# Spend after the split and in the year before it, per customer with an invoice before the split.
CLV_TARGET_SQL = """
WITH s AS (SELECT max(invoice_date) - INTERVAL 1 YEAR AS split FROM invoice)
SELECT c.customer_id,
  COALESCE(SUM(i.total) FILTER (WHERE i.invoice_date >= s.split), 0) AS future,
  COALESCE(SUM(i.total) FILTER (WHERE i.invoice_date < s.split AND i.invoice_date >= s.split - INTERVAL 1 YEAR), 0)
    AS last_year
FROM store_customer c JOIN invoice i ON i.customer_id = c.customer_id, s
GROUP BY c.customer_id
HAVING bool_or(i.invoice_date < s.split)
"""

# Units bought per customer and track, lines counted once, invoice and track existing.
BOUGHT_SQL = """
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id FROM invoice_line)
SELECT DISTINCT i.customer_id, l.track_id
FROM l JOIN invoice i ON l.invoice_id = i.invoice_id JOIN track t ON l.track_id = t.track_id
"""


def _auc(scores, labels) -> float:
    """Area under the ROC curve: the share of (churned, kept) pairs ranked correctly, ties half."""
    ranked = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum = 0.0
    i = 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        mid = (i + 1 + j) / 2
        rank_sum += mid * sum(lbl for _, lbl in ranked[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_auc_helper_on_known_cases():
    assert _auc([0.1, 0.2, 0.8, 0.9], [0, 0, 1, 1]) == 1.0
    assert _auc([0.9, 0.8, 0.2, 0.1], [0, 0, 1, 1]) == 0.0
    assert _auc([0.5, 0.5, 0.5, 0.5], [0, 1, 0, 1]) == 0.5
