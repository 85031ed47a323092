"""Near-duplicate documents: an n-gram Jaccard join with Bayesian pruning.

Documents are sets of five-word shingles; two are linked when the Jaccard
similarity of their sets reaches 0.8.

1. Texts with one and the same set are copies. They collapse to one set before
   anything is compared, so copies cost a row each, never a pair.
2. MinHash values in bands file sets into buckets. Links from each set to its
   buckets' smallest sets connect into candidate groups; nothing lists pairs.
3. Each group's sets meet in blocks of bounded text. MinHash values are compared
   a few at a time, and a pair is dropped once the posterior probability that
   its similarity reaches the threshold falls below a tolerance. The pairs that
   remain are verified on the shingles themselves.
4. A block returns, for each set, how many documents it is linked to and one
   link that keeps it connected. Pairs never leave the task that compares them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.steps import finished
from encore.llm.words import Words, mix, window_hashes, word_blocks
from encore.operators.graph import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: A pair at the threshold shares a band with probability 1 - (1 - 0.8**5)**24 = 0.99993.
BANDS, BAND_ROWS = 24, 5
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-6
#: MinHash values that are compared between two decisions to drop pairs.
STEP = 12
#: Shingles of the sets that meet in one task, from either side.
BLOCK_SHINGLES = 1_000_000

_NO_ID = (1 << 63) - 1
_MULTIPLIERS = (mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal MinHash values out of ``compared`` that keep a pair alive.

    With a uniform prior on the similarity, it reaches the threshold with the
    probability that a binomial variable of ``compared + 1`` trials at the
    threshold is at most the number of matches.
    """
    n, total = compared + 1, 0.0
    for matches in range(n):
        total += math.comb(n, matches) * threshold**matches * (1 - threshold) ** (n - matches)
        if total >= tolerance:
            return matches
    return compared


def shingle_sets(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and where each text's begin.

    A text of one to four words is one shingle; a text without words has none.
    """
    size = np.diff(block.bounds)
    at = block.windows(SHINGLE_WORDS)
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    hashes = block.hashes()
    values = np.concatenate(
        [window_hashes(hashes, at, SHINGLE_WORDS), window_hashes(hashes, block.bounds[short], size[short])]
    )
    row = np.concatenate([block.row()[at], short])
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[new], row[new]
    return values, np.searchsorted(row, np.arange(len(size) + 1))


def min_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of MinHash values for each non-empty set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    short = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), len(_MULTIPLIERS)), np.uint32)
    for i, m in enumerate(_MULTIPLIERS):
        out[:, i] = np.minimum.reduceat(short * m, starts)
    return out


def _set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit value for each set, 0 for an empty one."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values + np.uint64(1)), out=sums[1:])
    size = np.diff(bounds)
    return np.where(size > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + size.astype(np.uint64)), 0).astype(np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            values, bounds = shingle_sets(block)
            full = np.diff(bounds) > 0
            bands = np.zeros((len(full), BANDS), np.uint64)
            if full.any():
                rows = min_hashes(values, bounds).reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
                bands[full] = mix((rows * base).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            offsets = pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS)
            part = batch.slice(block.rows.start, len(full))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"), part.column("text_key"),
                    pa.array(_set_keys(values, bounds).view(np.int64)), pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
                ],
                ["id", "text_key", "set_key", "shingles", "bands"],
            )


def similar_pairs(
    values: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray | None, threshold: float, tolerance: float
) -> Iterator[tuple[int, np.ndarray]]:
    """For sets in ``left``, the linked ones in ``right``, or in the rest of ``left``."""
    signs = min_hashes(values, bounds)
    ids = np.unique(values, return_inverse=True)[1]
    size = np.diff(bounds)
    mark = np.zeros(len(values) + 1, bool)
    for i, a in enumerate(left):
        others = left[i + 1 :] if right is None else right
        matches = np.zeros(len(others), np.int32)
        for done in range(0, signs.shape[1], STEP):
            if not len(others):
                break
            step = slice(done, done + STEP)
            matches += (signs[others, step] == signs[a, step]).sum(axis=1)
            alive = matches >= least_matches(min(done + STEP, signs.shape[1]), threshold, tolerance)
            others, matches = others[alive], matches[alive]
        if len(others):
            own = ids[bounds[a] : bounds[a + 1]]
            mark[own] = True
            starts = np.concatenate(([0], np.cumsum(size[others])))
            every = np.repeat(bounds[others] - starts[:-1], size[others]) + np.arange(starts[-1])
            common = np.add.reduceat(mark[ids[every]].astype(np.int64), starts[:-1])
            mark[own] = False
            others = others[common * (1 + threshold) >= threshold * (size[a] + size[others]) - 1e-9]
            if len(others):
                yield int(a), others


def _links_of_group(threshold: float, tolerance: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys, first = np.unique(table.column("set_key").to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        copies, side = table.column("copies").to_numpy(), table.column("side").to_numpy()
        i, j = (table.column(c)[0].as_py() for c in ("i", "j"))
        sets = [shingle_sets(b) for b in word_blocks(table.column("text"))]
        size = np.concatenate([np.diff(b) for _, b in sets])
        values, bounds = np.concatenate([v for v, _ in sets]), np.concatenate(([0], np.cumsum(size)))
        left, right = np.flatnonzero(side == i), None if i == j else np.flatnonzero(side == j)
        links, root = np.zeros(len(keys), np.int64), np.arange(len(keys))

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for a, others in similar_pairs(values, bounds, left, right, threshold, tolerance):
            links[a] += copies[others].sum()
            links[others] += copies[a]
            for b in others:
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
        linked = np.flatnonzero(links)
        towards = np.array([top(x) for x in linked], np.int64)
        return pa.table({"set_key": keys[linked], "links": links[linked], "towards": keys[towards]})

    return compare


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    threshold: float = THRESHOLD, tolerance: float = TOLERANCE,
) -> DataFrame:
    """Each document's class of near duplicates and its number of links.

    One row for each row of ``docs``: ``id``, ``text_key`` (xxhash64 of the
    text), ``class_id`` (the smallest id among the documents that links connect
    it to), ``first`` (whether it is that document) and ``n_links`` (other
    documents at the threshold or above, copies included).

    A text without words has no links, and neither does a null one. A null id
    counts as larger than all others.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
        F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"),
    )
    sketches = finished(
        texts.mapInArrow(_sketch, "id long, text_key long, set_key long, shingles long, bands array<long>")
    )
    full = sketches.where("shingles > 0")
    sets = full.groupBy("set_key").agg(
        F.min(F.struct("id", "text_key")).alias("first"), F.count(F.lit(1)).alias("copies"),
        F.max("shingles").alias("shingles"),
    )
    filed = full.select("set_key", F.explode("bands").alias("band"))
    shared = filed.groupBy("band").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high")
    near = filed.join(shared, "band").where("set_key > low").select(F.col("set_key").alias("src"), F.col("low").alias("dst"))
    groups = connected_components(near.distinct()).withColumnRenamed("node", "set_key")

    members = finished(groups.join(sets, "set_key"))
    blocks = members.groupBy("component_id").agg(
        F.ceil(F.sum("shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    meeting = (
        members.join(blocks, "component_id")
        .withColumn("side", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component_id", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side",
            "set_key", "copies", F.col("first.id").alias("id"), F.col("first.text_key").alias("text_key"),
        )
    )
    links = finished(
        meeting.join(texts, ["id", "text_key"])
        .groupBy("component_id", "i", "j")
        .applyInArrow(_links_of_group(threshold, tolerance), "set_key long, links long, towards long")
    )
    joined = connected_components(links.select(F.col("set_key").alias("src"), F.col("towards").alias("dst")))
    connected = (
        joined.join(members, joined.node == members.set_key)
        .select("set_key", joined.component_id.alias("class"), "first")
        .join(links.groupBy("set_key").agg(F.sum("links").alias("links")), "set_key")
    )
    classes = connected.groupBy("class").agg(F.min("first").alias("first"))
    linked = connected.drop("first").join(classes, "class").select("set_key", F.col("first").alias("_first"), "links")
    per_set = sets.join(linked, "set_key", "left").select(
        "set_key", F.coalesce("_first", "first").alias("stays"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    alone = F.struct("id", "text_key")
    return (
        sketches.join(per_set, "set_key", "left")
        .withColumn("stays", F.coalesce("stays", alone))
        .select(
            "id", "text_key", F.col("stays.id").alias("class_id"), (F.col("stays") == alone).alias("first"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near duplicates, the one with the smallest id."""
    kept = near_duplicate_classes(docs, id_col, text_col).where("first").select("id", "text_key").distinct()
    others = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    named = docs.select(
        *[F.col(c).alias(n) for c, n in others.items()],
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text_col).alias("text_key"),
    )
    # Texts without words are no copies of each other; rows of one id and one text are.
    rows = named.join(kept, ["id", "text_key"]).dropDuplicates(["id", "text_key"])
    return rows.select(*[F.col(n).alias(c) for c, n in others.items()])
