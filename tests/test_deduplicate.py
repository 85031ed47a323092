"""Generic de-duplication against a brute-force sort over made-up rows with repeated keys."""

from __future__ import annotations

import random

import pytest

from encore.operators.quality import deduplicate, duplicate_keys


def _rows(seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(300):
        key = rng.choice([1, 1, 1, 1, 2, 3, 4, None])
        rows.append((key, rng.choice(["a", "b", None]), rng.randint(0, 5), rng.choice([None, 1.5, 2.5])))
    rows += [rows[0], rows[0], rows[1]]
    return rows


SCHEMA = "k long, s string, n int, x double"


def _sort_key(row, cols):
    # NULLs sort first, as in Spark's ascending order.
    return tuple((v is not None, v if v is not None else 0) for v in (row[c] for c in cols))


@pytest.mark.parametrize("seed", [7, 8])
@pytest.mark.parametrize("descending", [False, True])
def test_survivor_is_first_in_order(spark, seed, descending):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in deduplicate(df, ["k"], ["n"], descending=descending).collect()]
    idx = {"k": 0, "s": 1, "n": 2, "x": 3}
    want = {}
    for r in rows:
        want.setdefault(r[0], []).append(r)
    expected = []
    for group in want.values():
        ordered = sorted(group, key=lambda r: _sort_key(r, [idx["n"], idx["s"], idx["x"]]), reverse=descending)
        expected.append(ordered[0])
    assert len(got) == len(want)
    assert set(got) == set(expected)


def test_duplicate_keys_counts_copies(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["k"]: r["copies"] for r in duplicate_keys(df, ["k"]).collect()}
    counts = {}
    for r in rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert got == {k: c for k, c in counts.items() if c > 1}
