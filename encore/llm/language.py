"""Language identification with a convolutional network over bytes.

Bytes are embedded, filters of several widths slide over them, each filter's
largest answer in a window of fixed length feeds a softmax over the languages
seen in training. The network is trained in numpy on the driver, from a bounded
sample of labelled windows, and is small enough to travel with each task. A text
is cut into windows from its first to its last byte, and their probabilities,
weighted by length, are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import row_blocks, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDED = 8
#: Labelled windows that the network is trained on, at most.
TRAINING_WINDOWS = 12_000
#: What a text without letters is written in.
UNDETERMINED = "und"

_BATCH = 64
_EPOCHS = 6
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def windows_of(data: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows (zeros after a text's end), the row of each and its bytes; text i is data[text[i]:text[i + 1]]."""
    count = -(-np.diff(text) // WINDOW)
    row = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = text[row] + number * WINDOW
    size = np.minimum(text[row + 1] - start, WINDOW)
    padded = np.concatenate([_LOWER[data], np.zeros(WINDOW, np.uint8)])
    windows = sliding_window_view(padded, WINDOW)[start].copy()
    windows[np.arange(WINDOW) >= size[:, None]] = 0
    return windows, row, size


@dataclass
class ByteNetwork:
    """Weights; filters of all widths share one matrix, with zeros beyond a filter's width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        filters = normal(max(WIDTHS) * EMBEDDED, len(WIDTHS) * FILTERS, scale=0.3) * cls.mask()
        return cls(
            languages, normal(256, EMBEDDED, scale=0.5), filters, np.zeros(filters.shape[1], np.float32),
            normal(filters.shape[1], len(languages), scale=0.1), np.zeros(len(languages), np.float32),
        )

    @staticmethod
    def mask() -> np.ndarray:
        row = np.arange(max(WIDTHS) * EMBEDDED)[:, None]
        return (row < np.repeat(WIDTHS, FILTERS) * EMBEDDED).astype(np.float32)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's answers at all places, the inputs they saw, and the largest answers."""
        embedded = self.embedding[windows]
        seen = sliding_window_view(embedded, max(WIDTHS), axis=1).transpose(0, 1, 3, 2)
        seen = seen.reshape(-1, max(WIDTHS) * EMBEDDED)
        answers = (seen @ self.filters).reshape(len(windows), -1, self.filters.shape[1])
        return answers, seen, np.maximum(answers.max(axis=1) + self.offsets, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.pooled(windows[i : i + _BATCH])[2] for i in range(0, len(windows), _BATCH)]
        return _softmax(np.concatenate(parts) @ self.dense + self.bias)

    def gradients(self, windows: np.ndarray, language: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Of the weighted cross-entropy, in the order of the weights."""
        answers, seen, top = self.pooled(windows)
        error = _softmax(top @ self.dense + self.bias)
        error[np.arange(len(error)), language] -= 1
        error *= (weight / weight.sum())[:, None]
        at_top = (error @ self.dense.T) * (top > 0)
        place = answers.argmax(axis=1)
        flat = (np.arange(len(windows))[:, None] * answers.shape[1] + place).ravel()
        inputs = seen[flat].reshape(len(windows), len(self.offsets), -1)
        filters = np.einsum("nfk,nf->kf", inputs, at_top) * self.mask()
        back = (at_top[:, :, None] * self.filters.T[None]).reshape(-1, max(WIDTHS), EMBEDDED)
        embedding = np.zeros_like(self.embedding)
        touched = windows[np.arange(len(windows))[:, None, None], place[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(embedding, touched.reshape(-1, max(WIDTHS)), back)
        return [embedding, filters, at_top.sum(axis=0), top.T @ error, error.sum(axis=0)]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, languages: list[str], seed: int = 0) -> ByteNetwork:
    """A network trained with Adam; every language weighs the same, however many windows it has."""
    rng = np.random.default_rng(seed)
    names, language = np.unique(languages, return_inverse=True)
    weight = (1 / np.bincount(language))[language].astype(np.float32)
    network = ByteNetwork.untrained(names.tolist(), rng)
    weights = [network.embedding, network.filters, network.offsets, network.dense, network.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, steps = 0, _EPOCHS * -(-len(windows) // _BATCH)
    for _ in range(_EPOCHS):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), _BATCH):
            batch, step = order[i : i + _BATCH], step + 1
            rate = 0.01 * (1 - step / (steps + 1))
            for w, m, s, g in zip(weights, mean, square, network.gradients(windows[batch], language[batch], weight[batch]), strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return network


def _sampled(per_text: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows of labelled texts; which ones depends on the text's key alone."""
        for batch in batches:
            key = batch.column("key").to_numpy().view(np.uint64)
            data, offsets = text_bytes(batch.column("text"))
            for rows in row_blocks(offsets):
                text = offsets[rows.start : rows.stop + 1]
                windows, row, _ = windows_of(data[text[0] : text[-1]], text - text[0])
                first, count = np.searchsorted(row, np.arange(len(text) - 1)), np.bincount(row, minlength=len(text) - 1)
                filled = np.flatnonzero(count)
                chosen = [
                    first[filled] + (key[rows][filled] // np.uint64(7 + n) % count[filled].astype(np.uint64)).astype(np.int64)
                    for n in range(per_text)
                ]
                chosen = np.unique(np.concatenate(chosen))
                at = pa.array(rows.start + row[chosen])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(at), batch.column("key").take(at),
                     pa.array([w.tobytes() for w in windows[chosen]], pa.binary())],
                    ["lang", "key", "window"],
                )

    return emit


def _predict(network: ByteNetwork):
    def emit(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in series:
            data, offsets = text_bytes(texts)
            sums = np.zeros((len(texts), len(network.languages)))
            for rows in row_blocks(offsets):
                text = offsets[rows.start : rows.stop + 1]
                windows, row, size = windows_of(data[text[0] : text[-1]], text - text[0])
                if len(windows):
                    np.add.at(sums[rows], row, network.probabilities(windows) * size[:, None])
            best = sums.argmax(axis=1)
            score = sums[np.arange(len(sums)), best] / np.maximum(sums.sum(axis=1), 1e-9)
            names = pa.array(network.languages).take(pa.array(best))
            yield pa.StructArray.from_arrays([names, pa.array(np.minimum(score, 1.0))], ["lang", "score"])

    return emit


def _share(counts: list[int], most: int) -> float:
    """How many of ``most`` places each language gets if those with fewer texts leave theirs to the others."""
    for i, n in enumerate(sorted(counts)):
        if n * (len(counts) - i) > most:
            return most / (len(counts) - i)
        most -= n
    return max(counts)


def _evenly(languages: list[str], most: int) -> np.ndarray:
    """Places of the first rows of each language, ``most`` in all."""
    _, language, count = np.unique(languages, return_inverse=True, return_counts=True)
    rank = np.empty(len(language), np.int64)
    rank[np.argsort(language, kind="stable")] = np.arange(len(language)) - np.repeat(np.cumsum(count) - count, count)
    return np.sort(np.argsort(rank, kind="stable")[:most])


def train_on(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = TRAINING_WINDOWS) -> ByteNetwork | None:
    """A network for the languages in ``labelled``, or None without any labelled text.

    It is trained on up to two windows from each text, at most ``most`` in all,
    shared evenly among the languages and chosen by a hash of the text.
    """
    texts = labelled.where(F.col(lang_col).isNotNull() & (F.octet_length(text_col) > 0)).select(
        F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text")
    )
    counts = {r.lang: r.n for r in texts.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}
    if not counts:
        return None
    # Twice the share and some more, as counts are estimates and windows may repeat; each text gives one at least.
    wanted = 2 * _share(list(counts.values()), most) + 20
    last = [(lang, int(wanted / n * 2**64) - 2**63 if wanted < n else 2**63 - 1) for lang, n in counts.items()]
    lasts = F.broadcast(labelled.sparkSession.createDataFrame(last, "lang string, last long"))
    texts = texts.join(lasts, "lang").where(F.col("key") <= F.col("last")).select("lang", "key", "text")
    windows = texts.mapInArrow(_sampled(2), "lang string, key long, window binary")
    # Of equal windows the same one is taken in every run.
    once = windows.groupBy("window").agg(F.min(F.struct("key", "lang")).alias("first")).select("window", "first.*")
    rows = once.toArrow().sort_by([(c, "ascending") for c in ("key", "window", "lang")])
    rows = rows.take(_evenly(rows["lang"].to_pylist(), most))
    return train(np.frombuffer(b"".join(rows["window"].to_pylist()), np.uint8).reshape(-1, WINDOW), rows["lang"].to_pylist())


def identify_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, one of the network's languages, and ``score``, its probability.

    A null text and one without any letter are ``und`` with score 0, as is every
    text if there is no network.
    """
    docs = docs.drop("lang_pred", "score")
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    predict = F.arrow_udf(_predict(network), "lang string, score double", F.ArrowUDFType.SCALAR_ITER).asNondeterministic()
    lettered = F.coalesce(F.regexp_like(text_col, F.lit(r"\p{L}")), F.lit(False))
    # Held in one struct, the given columns can't be taken for the ones added here.
    given = F.struct(*docs.columns).alias("given")
    found = docs.select(given, predict(text_col).alias("found"), lettered.alias("lettered"))
    return found.select(
        "given.*", F.when(F.col("lettered"), F.col("found.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
    )
