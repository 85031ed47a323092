"""Quality classifier by importance resampling.

Two generative models over hashed n-grams, one of the target texts (labelled good)
and one of all texts, give each document the log ratio of its probabilities.
Documents are then drawn without replacement in proportion to that ratio: each
ratio gets Gumbel noise, and the largest k stay.

The n-grams are four bytes anywhere, which show layout and symbols, and single
words, which show vocabulary; a word equal to the one before it counts as a
repetition, whatever it is. An n-gram whose counts in the two models could
differ by chance is left out, so that rare words say nothing about a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.steps import finished
from encore.llm.words import mix, row_blocks, text_bytes, word_blocks

#: Labelled rows that the target model is learned from, at most.
TRAINING_ROWS = 100_000
#: Share of the labelled good texts that the default k leaves room for.
KEPT_TARGET = 0.98
#: Standard deviations by which an n-gram's count has to differ between the models.
LEAST_DEVIATION = 5.0

_BITS = 17
_NGRAM_BYTES = 4
_AGAIN = 1 << _BITS


def _ngrams(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Blocks of rows with the bucket of every n-gram and its row in the block."""
    data, offsets = text_bytes(texts)
    for rows, words in zip(row_blocks(offsets), word_blocks(texts, plain=True), strict=True):
        text = offsets[rows.start : rows.stop + 1]
        block = data[text[0] : text[-1]].astype(np.uint32)
        n = max(len(block) - _NGRAM_BYTES + 1, 0)
        grams = np.zeros(n, np.uint32)
        for k in range(_NGRAM_BYTES):
            grams = grams << np.uint32(8) | block[k : k + n]
        row = np.repeat(np.arange(len(text) - 1), np.diff(text))[:n]
        inside = np.arange(n) + text[0] <= text[row + 1] - _NGRAM_BYTES
        grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
        hashes, word_row = words.hashes(), words.row()
        buckets = (mix(hashes) >> np.uint64(64 - _BITS)).astype(np.int64) + (1 << _BITS)
        again = (hashes[1:] == hashes[:-1]) & (word_row[1:] == word_row[:-1])
        buckets[1:][again] = _AGAIN
        yield rows, np.concatenate([grams[inside].astype(np.int64), buckets]), np.concatenate([row[inside], word_row])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each bucket in this task's texts: all, and those labelled good."""
    every, target = np.zeros(2 << _BITS, np.int64), np.zeros(2 << _BITS, np.int64)
    for batch in batches:
        good = batch.column("good").fill_null(False).to_numpy(zero_copy_only=False)
        for rows, buckets, row in _ngrams(batch.column("text")):
            every += np.bincount(buckets, minlength=len(every))
            if good[rows].any():
                target += np.bincount(buckets[good[rows][row]], minlength=len(every))
    seen = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, every[seen], target[seen])], ["bucket", "every", "target"])


def log_ratios(every: np.ndarray, target: np.ndarray, least_deviation: float = LEAST_DEVIATION) -> np.ndarray:
    """Log of each bucket's probability in the target texts over that in all texts, 0 where chance explains it."""
    expected = np.zeros((2, len(every) // 2))
    for i, (a, t) in enumerate(zip(np.split(every, 2), np.split(target, 2), strict=True)):
        expected[i] = a * (t.sum() / max(a.sum(), 1))
    expected = expected.ravel()
    clear = np.abs(target - expected) > least_deviation * np.sqrt(expected + 1)
    return np.where(clear, np.log((target + 0.5) / (expected + 0.5)), 0.0)


def _score(ratios: np.ndarray):
    def emit(series: Iterator) -> Iterator:
        for texts in series:
            scores = np.zeros(len(texts))
            for rows, buckets, row in _ngrams(texts):
                scores[rows] = np.bincount(row, ratios[buckets], minlength=rows.stop - rows.start)
            yield pa.array(scores)

    return emit


def smallest_of_top(values: DataFrame, k: int) -> float:
    """The k-th largest of a column ``value``, from histograms that close in on it."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    above, bins = 0, 4096
    while True:
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            return low
        at = F.least(F.floor((F.col("value") - F.lit(low)) / F.lit(width)), F.lit(bins - 1))
        inside = values.where(F.col("value").between(low, high))
        counts = inside.groupBy(at.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min("value"), F.max("value"))
        for _, n, least, most in sorted(counts.collect(), reverse=True):
            if above + n >= k:
                break
            above += n
        if n == 1 or least == most or above + n == k:
            return least
        low, high = least, most


def importance_resample(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``docs`` with ``log_ratio`` and ``kept``, whether the draw of ``k`` documents took the document.

    ``labels`` has the id and a boolean ``good``; at most ``training_rows`` of
    its rows, chosen by a hash of the id, teach the target model. By default k
    is the number of documents whose ratio reaches that of 98% of the labelled
    good ones, so it follows how much of the corpus resembles the target.

    The noise is a hash of id, text and seed, so a rerun draws the same
    documents. A text without n-grams has the ratio 0, as has every text when
    no label is good; then all are kept. Rows that repeat id and text are kept
    or rejected together.
    """
    sample = labels.where(F.col(id_col).isNotNull() & F.col("good").isNotNull()).select(
        F.col(id_col).alias("labelled"), "good"
    )
    sample = F.broadcast(sample.orderBy(F.xxhash64("labelled"), "good").limit(training_rows).dropDuplicates(["labelled"]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.join(sample, F.col("id") == F.col("labelled"), "left")
    counted = marked.select("text", "good").mapInArrow(_count, "bucket long, every long, target long")
    rows = counted.groupBy("bucket").agg(F.sum("every"), F.sum("target")).toArrow()
    every, target = np.zeros(2 << _BITS, np.int64), np.zeros(2 << _BITS, np.int64)
    every[rows[0].to_numpy()], target[rows[0].to_numpy()] = rows[1].to_numpy(), rows[2].to_numpy()

    # Called non-deterministic so that a filter on the result doesn't score every text twice.
    score = F.arrow_udf(_score(log_ratios(every, target)), "double", F.ArrowUDFType.SCALAR_ITER).asNondeterministic()

    def noisy(ratio: Column, *key: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(*key, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return ratio - F.log(-F.log(uniform))

    ratios = finished(
        marked.select("good", score("text").alias("ratio"), F.xxhash64("id", "text").alias("key"))
        .withColumn("value", noisy(F.col("ratio"), F.col("key")))
    )
    if k is None:
        least = ratios.where("good").agg(F.percentile("ratio", F.lit(1 - KEPT_TARGET))).first()[0]
        k = ratios.count() if least is None else ratios.where(F.col("ratio") >= least).count()
    cut = smallest_of_top(ratios.select("value"), k) if k and ratios.count() else float("inf")
    judged = docs.drop("log_ratio", "kept").withColumn("log_ratio", score(text_col))
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    return judged.withColumn("kept", noisy(F.col("log_ratio"), key) >= F.lit(cut))


def good_labels(labels: DataFrame) -> DataFrame:
    """Labels in one column: good texts are of quality and not toxic."""
    good = (F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.select("doc_id", good.alias("good"))
