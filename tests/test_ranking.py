"""The whole-table ranking primitives against plain Python on small made-up rows.

The rows lie in several partitions, so the range sort and partition offsets are
exercised.
"""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore.operators.ranking import ordered_running, rank_by, top_per_group


def _rows(n=300, seed=7):
    rng = random.Random(seed)
    # Many ties, one value shared by a third of the rows, and a few NULLs.
    out = []
    for i in range(n):
        if i % 3 == 0:
            v = Decimal("5.00")
        elif i % 17 == 0:
            v = None
        else:
            v = Decimal(rng.randint(0, 40)) / 4
        out.append((i, v))
    return out


def test_positions_and_running_sums(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, v decimal(10,2)").repartition(5)
    got = ordered_running(
        df.where("v IS NOT NULL"),
        [F.desc("v"), F.asc("id")],
        sums={"cum": F.col("v")},
    ).collect()
    want = sorted([r for r in rows if r[1] is not None], key=lambda r: (-r[1], r[0]))
    cum = Decimal(0)
    expected = {}
    for pos, (i, v) in enumerate(want, start=1):
        cum += v
        expected[i] = (pos, cum)
    assert {r["id"]: (r["position"], r["cum"]) for r in got} == expected


@pytest.mark.parametrize("dense", [False, True])
def test_rank_with_ties_and_nulls(spark, dense):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, v decimal(10,2)").repartition(4)
    got = {r["id"]: r["r"] for r in rank_by(df, ["v"], name="r", dense=dense).collect()}
    values = [v for _, v in rows]
    known = sorted({v for v in values if v is not None}, reverse=True)
    for i, v in rows:
        if v is None:
            # NULLs sort last when descending.
            assert got[i] == (len(known) + 1 if dense else sum(1 for x in values if x is not None) + 1)
        elif dense:
            assert got[i] == known.index(v) + 1
        else:
            assert got[i] == 1 + sum(1 for x in values if x is not None and x > v)


def test_top_per_group_keeps_ties_and_uses_group_limit(spark):
    df = spark.createDataFrame(
        [("a", 1, 10), ("a", 2, 10), ("a", 3, 5), ("b", 4, 1), (None, 5, 7), (None, 6, 7)],
        "g string, id long, v long",
    )
    top = top_per_group(df, ["g"], [F.desc("v")], 1)
    assert sorted(r["id"] for r in top.collect()) == [1, 2, 4, 5, 6]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
