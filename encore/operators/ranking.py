"""Ranking primitives: top-n, top-n per group, and ranks over a whole table.

* :func:`top_n` is a global top-k; Spark plans it as ``TakeOrderedAndProject``,
  which keeps only n rows per partition.
* :func:`top_per_group` filters on a rank window; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so a hot group is cut to its top
  rows on the map side.
* :func:`ordered_running` and :func:`rank_by` number and rank a whole table
  that grows with the data. It is range-sorted across all partitions, row
  numbers come from the sort, and small per-partition totals turn local numbers
  into global ones, so no single task ever holds the table.
* :func:`rank_fixed` ranks a table that doesn't grow, such as genres, with one
  lazy window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.sources.storage import materialize

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (give ``order`` a unique tie-breaker)."""
    return df.orderBy(*order).limit(n)


def top_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    *,
    name: str = "rnk",
    method: str = "rank",
) -> DataFrame:
    """Rows ranked ``<= n`` within each group; ``method`` is rank, dense_rank or row_number."""
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, fn().over(w).cast("int")).where(F.col(name) <= n)


def ordered_running(
    df: DataFrame,
    order: Sequence[Column],
    *,
    position: str = "position",
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Add the 1-based ``position`` of each row in ``order`` and inclusive running sums.

    ``order`` must be a total order (end it with a unique key). The table is
    range-partitioned by the sort, each row takes its number inside its
    partition from the sort, and the numbered table is checkpointed so that
    the numbers survive retries. A table of one row per partition gives each
    partition its offset. Running sums add a window per partition, which
    holds one balanced range of rows, never the whole table.
    """
    sums = sums or {}
    base = df
    for name, value in sums.items():
        base = base.withColumn(f"_v_{name}", value)
    numbered = materialize(base.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )

    per_part = numbered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums]
    )
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_off"),
        *[F.sum(f"_t_{n}").over(earlier).alias(f"_o_{n}") for n in sums],
    )
    # One row per partition of the sort: its size is bounded by the partition count.
    out = numbered.join(F.broadcast(offsets), "_pid").withColumn(
        position, F.col("_off") + F.col("_local") + F.lit(1)
    )
    if sums:
        upto = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
        for n in sums:
            local = F.sum(f"_v_{n}").over(upto)
            out = out.withColumn(n, F.when(F.col(f"_o_{n}").isNull(), local).otherwise(F.col(f"_o_{n}") + local))
    drop = ["_mid", "_pid", "_local", "_off"] + [f"_v_{n}" for n in sums] + [f"_o_{n}" for n in sums]
    return out.drop(*drop)


def rank_by(
    df: DataFrame,
    by: Sequence[str],
    *,
    name: str = "rank",
    descending: bool = True,
    dense: bool = False,
) -> DataFrame:
    """Add ``name`` = 1 + number of rows whose ``by`` values come strictly first.

    Ties share a rank and gaps follow (``dense=True`` leaves no gaps). The
    distinct values are counted, numbered in order by :func:`ordered_running`
    and joined back; a value shared by many rows is a skewed join key, which
    adaptive execution splits.
    """
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in by]
    df = materialize(df)
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    numbered = ordered_running(counts, order, position="_dense", sums={"_upto": F.col("_n")})
    rank = F.col("_dense") if dense else F.col("_upto") - F.col("_n") + F.lit(1)
    ranks = numbered.select(*[F.col(c).alias(f"_k_{c}") for c in by], rank.cast("int").alias(name))
    cond = [df[c].eqNullSafe(ranks[f"_k_{c}"]) for c in by]
    return df.join(ranks, cond).drop(*[f"_k_{c}" for c in by])


def rank_fixed(df: DataFrame, by: str, *, name: str) -> DataFrame:
    """Add ``name``, the rank by ``by`` (largest first), to a table whose size doesn't grow with the data."""
    return df.withColumn(name, F.rank().over(Window.orderBy(F.col(by).desc_nulls_last())).cast("int"))
