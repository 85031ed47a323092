"""Mixing sources to target weights.

Each source gets a share of the mix by its weight, and documents are taken from
it in a random order until its budget of words is met to the word. The order is
a hash of the document. Sources are cut into ranges of that order, however large
they are; the sizes in each range are summed, and a document's place is the sum
of the ranges before its own plus that of the documents before it in its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.steps import finished

#: A document is used at most this many times.
MOST_EPOCHS = 3
#: Documents that are sorted together, on average.
RANGE_ROWS = 50_000

_WORD = r"[^\x20\x09-\x0D]+"
_NO_ID = (1 << 63) - 1


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Weights go to the sources by their names' code points, null last, and repeat.
    Together the targets are as large as all sources. None is above
    ``most_epochs`` times its source; what a capped source leaves is shared by
    weight among the others.

    With the sources in order of (cap / weight), those at their cap come first,
    and the words that each unit of weight gets is the largest of the levels that
    follow from capping the first 0, 1, 2, ... of them.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    cap = F.col("source_size") * most_epochs
    by_cap = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    earlier, later = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    weighed = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(later)).withColumn("level", F.max("level").over(every))
    target = F.least(cap.cast("double"), F.col("level") * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 0, most_epochs: int = MOST_EPOCHS,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    One row for each row of ``docs``: ``id``, ``text_key`` (xxhash64 of the
    text), ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``taken``. A source's taken words are its target, rounded. Every document is
    taken whole as often as the budget allows for all; the last one of the
    remaining budget may be taken in part. Reruns with one seed agree.

    Null and empty texts have size 0 and are not taken. A null source is a source.
    """
    sized = finished(
        docs.select(
            F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text_col).alias("text_key"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("place", F.shiftrightunsigned(F.xxhash64("id", "text_key", F.lit(seed)), 11))
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(sources.drop("rows"), weights, most_epochs).withColumnRenamed("source", "of")
    ranges = F.ceil(F.col("rows") / RANGE_ROWS)
    shares = targets.join(sources.select(F.col("source").alias("_s"), ranges.alias("ranges")), F.col("of").eqNullSafe(F.col("_s")))
    placed = sized.join(shares.drop("_s"), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "range", F.floor(F.col("place") / float(1 << 53) * F.col("ranges"))
    )
    sums = placed.groupBy("of", "range").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(Window.partitionBy("of").orderBy("range")) - F.col("total")
    sums = sums.select(F.col("of").alias("_s"), F.col("range").alias("_range"), before.alias("before"))
    in_range = Window.partitionBy("of", "range").orderBy("place", "id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    ordered = placed.withColumn("upto", F.sum("size").over(in_range)).join(
        sums, F.col("of").eqNullSafe(F.col("_s")) & (F.col("range") == F.col("_range"))
    )
    budget = F.round("target").cast("long")
    whole = F.coalesce(F.expr("cast(round(target) as long) div nullif(source_size, 0)"), F.lit(0))
    rest = budget - whole * F.col("source_size") - (F.col("before") + F.col("upto") - F.col("size"))
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return ordered.select("id", "text_key", "source", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The documents that the mix uses, with ``taken``, the number of their words it takes (repeats counted)."""
    docs = docs.drop("taken")
    plan = plan_mix(docs, weights, seed).where("taken > 0")
    plan = plan.groupBy("id", "text_key", F.col("source").alias("_source")).agg(F.max("taken").alias("taken"))
    same = (
        (F.coalesce(docs["doc_id"].cast("long"), F.lit(_NO_ID)) == plan["id"])
        & (F.xxhash64(docs["text"]) == plan["text_key"]) & docs["source"].eqNullSafe(plan["_source"])
    )
    return docs.join(plan, same).select(*[docs[c] for c in docs.columns], "taken")
