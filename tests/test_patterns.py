"""Patterns grown step by step against listing every subset or ordering."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from compare import data_dir, duckdb_rows
from encore.plans import reports

ALBUMS_ON_INVOICES = """
SELECT DISTINCT invoice_id, customer_id, album_id
FROM invoice_line JOIN invoice USING (invoice_id) JOIN track USING (track_id) JOIN album USING (album_id)
"""
FIRST_PURCHASES = """
SELECT customer_id, genre_id, MIN(invoice_date)
FROM invoice_line JOIN invoice USING (invoice_id) JOIN track USING (track_id) JOIN genre USING (genre_id) GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bundles_equal_a_full_enumeration(spark, folder):
    baskets, buyers = defaultdict(set), defaultdict(set)
    for invoice, customer, album in duckdb_rows(data_dir(folder), ALBUMS_ON_INVOICES)[1]:
        baskets[invoice, customer].add(album)
    for (_, customer), albums in baskets.items():
        for size in range(3, len(albums) + 1):
            for bundle in combinations(sorted(albums), size):
                buyers[bundle].add(customer)
    want = {bundle: len(found) for bundle, found in buyers.items() if len(found) >= 5}
    rows = reports.album_bundles(spark, data_dir(folder)).collect()
    assert {tuple(r.album_ids): r.shared_customers for r in rows} == want and len(rows) == len(want) > 0
    titles = dict(duckdb_rows(data_dir(folder), "SELECT album_id, title FROM album")[1])
    assert all(r.album_titles == [titles[a] for a in r.album_ids] for r in rows)


def test_paths_equal_following_every_customer(spark):
    taken, followers = defaultdict(list), defaultdict(int)
    for customer, genre, time in duckdb_rows(data_dir("sf0.001"), FIRST_PURCHASES)[1]:
        taken[customer].append((time, genre))

    def follow(path, last, rest):
        followers[path] += 1
        for time, genre in rest:
            if (last is None or time > last) and len(path) < 4:
                follow((*path, genre), time, rest)

    for genres in taken.values():
        follow((), None, genres)
    want = {path: (n, n / followers[path[:-1]]) for path, n in followers.items() if len(path) >= 2 and 20 * n >= len(taken)}
    rows = reports.genre_discovery_paths(spark, data_dir("sf0.001")).collect()
    assert {tuple(r.genre_ids): (r.customers, r.confidence) for r in rows if len(r.genre_ids) <= 4} == want and want
