"""Edge cases of length bands and the registration merge, on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from encore.operators.quality import customer_merge_map


def test_merge_map_ignores_case_and_outer_spaces_only(spark):
    # Made-up addresses for the test.
    rows = [
        (5, "Ann@Example.com"),
        (3, "  ann@example.com "),
        (9, "ann@example.com"),
        (4, "ann@exa mple.com"),
        (7, None),
        (8, None),
    ]
    df = spark.createDataFrame(rows, "customer_id long, email string")
    got = {r["customer_id"]: r["kept_id"] for r in customer_merge_map(df).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 4: 4, 7: 7, 8: 8}


def test_merge_map_has_one_row_per_customer(spark):
    df = spark.range(1, 200).select(
        F.col("id").alias("customer_id"), F.concat(F.lit("x"), (F.col("id") % 7).cast("string")).alias("email")
    )
    out = customer_merge_map(df)
    assert out.count() == 199
    assert out.select("customer_id").distinct().count() == 199
    kept = {r["kept_id"] for r in out.collect()}
    assert kept == set(range(1, 8))
