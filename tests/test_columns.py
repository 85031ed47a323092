"""Exact rounding and calendar arithmetic on made-up values."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from encore.functions import columns as C


def _half_up(x: Decimal) -> Decimal:
    sign = -1 if x < 0 else 1
    return sign * abs(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_exact_ratio_rounds_half_away_from_zero(spark):
    cases = [
        (Decimal("0.05"), 2),  # mean 0.025 -> 0.03
        (Decimal("-0.05"), 2),  # -0.025 -> -0.03
        (Decimal("10.00"), 3),  # 3.3333 -> 3.33
        (Decimal("200000.01"), 20000),  # 10.0000005 -> 10.00
        (Decimal("100000.10"), 20000),  # 5.000005 -> 5.00
        (Decimal("1.00"), 0),  # no rows -> NULL
    ]
    df = spark.createDataFrame(cases, "s decimal(20,2), n long")
    got = [r[0] for r in df.select(C.exact_ratio("s", "n")).collect()]
    want = [None if n == 0 else _half_up(s / n) for s, n in cases]
    assert got == want


def test_exact_ratio_percent_of_large_group(spark):
    # 1 of 200,001 is 0.000499997...%, which rounds to 0.00, not 0.01.
    df = spark.createDataFrame([(1, 200_001), (1, 200_000), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(C.exact_ratio("a", "b", factor=100, out_type="decimal(5,2)")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("33.33")]


def test_months_before_clamps_to_month_end_and_keeps_time(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 5, 31, 10, 30),)], "ts timestamp_ntz")
    got = df.select(C.months_before("ts", 3)).first()[0]
    assert got == dt.datetime(2025, 2, 28, 10, 30)


def test_whole_months_needs_day_and_time(spark):
    rows = [
        (dt.datetime(2021, 1, 31), dt.datetime(2021, 2, 28), 0),
        (dt.datetime(2021, 1, 15, 12), dt.datetime(2021, 2, 15, 11), 0),
        (dt.datetime(2021, 1, 15, 12), dt.datetime(2021, 2, 15, 12), 1),
        (dt.datetime(2020, 3, 1), dt.datetime(2025, 2, 28), 59),
        (dt.datetime(2021, 1, 31, 10), dt.datetime(2021, 3, 1, 9), 1),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, m int")
    got = [(r[0], r[1]) for r in df.select(C.whole_months("a", "b"), "m").collect()]
    assert all(a == b for a, b in got)


def test_in_market_ignores_case_and_never_matches_null(spark):
    df = spark.createDataFrame([("USA",), ("usa",), ("Usa",), ("U.S.A.",), (None,)], "c string")
    assert [r[0] for r in df.select(C.in_market("c", "usa")).collect()] == [True, True, True, False, None]
    assert df.where(C.outside_market("c", "usa")).count() == 1
    assert df.select(F.count(F.lit(1))).first()[0] == 5
