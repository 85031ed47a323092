"""Co-purchase communities on the store tables against links found by DuckDB and a union-find."""

from __future__ import annotations

import pytest

from compare import data_dir, duckdb_rows
from encore.plans import reports
from test_graph import _union_find

# Pairs of distinct tracks bought together on one invoice by at least 3 distinct customers.
LINKS_SQL = """
WITH l AS (SELECT DISTINCT l.invoice_id, l.track_id, i.customer_id
           FROM (SELECT DISTINCT invoice_line_id, invoice_id, track_id FROM invoice_line) l
           JOIN invoice i ON l.invoice_id = i.invoice_id)
SELECT a.track_id, b.track_id
FROM l a JOIN l b ON a.invoice_id = b.invoice_id AND a.track_id < b.track_id
GROUP BY a.track_id, b.track_id
HAVING COUNT(DISTINCT a.customer_id) >= 3
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_communities_match_brute_force(spark, folder):
    path = data_dir(folder)
    got = {r["track_id"]: (r["component_id"], r["component_size"])
           for r in reports.track_copurchase_communities(spark, path).collect()}
    _, links = duckdb_rows(path, LINKS_SQL)
    root = _union_find(links)
    sizes = {}
    for r in root.values():
        sizes[r] = sizes.get(r, 0) + 1
    assert got == {t: (r, sizes[r]) for t, r in root.items()}
