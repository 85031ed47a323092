"""Benchmark decontamination: which documents hold which test items.

Test items form a BM25 inverted index, small enough to travel with each task.
Every passage of every document is a query against it. Postings carry the share
of the item's own best score that a word gives, so one threshold fits items of
any length. Block-max WAND skips blocks of items whose bounds can't reach the
threshold, then items, and returns all that do reach it. Each of those is verified by the word sequences of its
question and of its answer that the passage holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import Words, window_hashes, word_blocks

#: Share of an item's own score that a passage has to reach.
LEAST_SCORE = 0.6
#: Share of the question's, and of the answer's, word sequences that a passage has to hold.
LEAST_OVERLAP = 0.5
GRAM_WORDS = 5
#: Text of the items that one index holds; more items take further indexes, each with a pass of its own.
#: All indexes share the statistics of all items, so an item scores the same in any of them.
INDEX_BYTES = 32 << 20

_K1, _B = 1.2, 0.75
#: Neighbouring items that share one bound for each term.
ITEM_BLOCK = 4


def _grams(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all five-word sequences, or of the whole if it is shorter."""
    n = min(GRAM_WORDS, len(hashes))
    return np.unique(window_hashes(hashes, np.arange(len(hashes) - n + 1), n)) if n else np.zeros(0, np.uint64)


def _hashes_of(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for block in word_blocks(texts, plain=True):
        hashes = block.hashes()
        out += [hashes[a:b] for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
    return out


@dataclass
class ItemStatistics:
    """What scores need to know about all items, with the counts of some words."""

    items: int
    mean_words: float  #: of an item
    words: np.ndarray  #: hashes, ascending
    held: np.ndarray  #: number of items that hold each word

    @staticmethod
    def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each item's distinct words, and one without a word for its length."""
        for batch in batches:
            texts = [_hashes_of(batch.column(name)) for name in ("question", "answer")]
            words = [np.concatenate(pair) for pair in zip(*texts, strict=True)]
            distinct = [np.unique(w).view(np.int64) for w in words]
            item = np.repeat(np.arange(len(words)), [len(d) for d in distinct])
            part = batch.column("part").to_numpy()
            hashes = pa.array(np.concatenate([*distinct, np.zeros(0, np.int64)]))
            columns = [
                pa.array(np.concatenate([part, part[item]])), pa.concat_arrays([pa.nulls(len(words), pa.int64()), hashes]),
                pa.array([len(w) for w in words] + [0] * len(item), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "word", "size"])

    @classmethod
    def measure(cls, items: DataFrame, parts: int) -> Iterator[ItemStatistics]:
        """For each part of (part, question, answer), the statistics of all items with the counts of the part's words."""
        words = items.select("part", "question", "answer").mapInArrow(cls._words, "part long, word long, size long")
        count, total = words.where("word is null").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        held = words.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("held"))
        for part in range(parts):
            rows = held.join(words.where(F.col("part") == part).select("word").distinct(), "word").collect()
            hashes, counts = (np.array([row[i] for row in rows], np.int64) for i in (0, 1))
            order = np.argsort(hashes.view(np.uint64))
            yield cls(count, total / max(count, 1), hashes.view(np.uint64)[order], counts[order])


@dataclass
class ItemIndex:
    """Inverted index of test items, with scores as shares of each item's own."""

    ids: list[int]
    terms: np.ndarray  #: hashes of all words, ascending
    first: np.ndarray  #: postings of term i are first[i]:first[i + 1]
    items: np.ndarray  #: the item of each posting, ascending within a term
    share: np.ndarray  #: the part of the item's own score that the word gives
    most: np.ndarray  #: each term's largest share
    block_first: np.ndarray  #: block postings of term i are block_first[i]:block_first[i + 1]
    blocks: np.ndarray  #: blocks of neighbouring items that hold the term
    bounds: np.ndarray  #: the term's largest share in the block
    least: float
    longest: int  #: words of the longest item
    questions: list[np.ndarray]
    answers: list[np.ndarray]

    @classmethod
    def build(
        cls, ids: list[int], questions: list[str | None], answers: list[str | None], least: float, known: ItemStatistics
    ) -> ItemIndex:
        question, answer = (_hashes_of(pa.array(texts, pa.string())) for texts in (questions, answers))
        words = [np.concatenate(pair) for pair in zip(question, answer, strict=True)]
        size = np.array([len(w) for w in words])
        item = np.repeat(np.arange(len(words)), size)
        terms, term = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]), return_inverse=True)
        pair, count = np.unique(term.astype(np.int64) * len(words) + item, return_counts=True)
        term, item = np.divmod(pair, max(len(words), 1))
        held = known.held[np.searchsorted(known.words, terms)]
        rarity = np.log(1 + (known.items - held + 0.5) / (held + 0.5))
        norm = _K1 * (1 - _B + _B * size / max(known.mean_words, 1))
        share = rarity[term] * count * (_K1 + 1) / (count + norm[item])
        share = share / np.bincount(item, share, minlength=len(words))[item]
        first = np.searchsorted(term, np.arange(len(terms) + 1))
        most = np.maximum.reduceat(share, first[:-1]) if len(terms) else np.zeros(0)
        at, of = np.unique(term * (len(words) // ITEM_BLOCK + 1) + item // ITEM_BLOCK, return_inverse=True)
        bound = np.zeros(len(at))
        np.maximum.at(bound, of, share)
        block_term, block = np.divmod(at, len(words) // ITEM_BLOCK + 1)
        return cls(
            ids, terms, first, item, share, most, np.searchsorted(block_term, np.arange(len(terms) + 1)), block, bound,
            least, int(size.max(initial=0)),
            [_grams(h) for h in question], [_grams(h) for h in answer],
        )

    def live_blocks(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage, block of items) wherever the sum of the terms' bounds reaches the threshold.

        ``passage`` and ``term`` list each passage's distinct terms.
        """
        count = self.block_first[term + 1] - self.block_first[term]
        posting = np.arange(count.sum()) + np.repeat(self.block_first[term] - (np.cumsum(count) - count), count)
        pairs, of = np.unique(np.repeat(passage, count) * (len(self.ids) + 1) + self.blocks[posting], return_inverse=True)
        live = pairs[np.bincount(of, self.bounds[posting], minlength=len(pairs)) >= self.least - 1e-9]
        return np.divmod(live, len(self.ids) + 1)

    def search(self, terms: np.ndarray, block: int) -> list[tuple[int, float]]:
        """The block's items whose score for a passage of these distinct terms reaches the threshold (WAND)."""
        found, cursors = [], []
        for t in terms.tolist():
            a, b = self.first[t], self.first[t + 1]
            a, b = a + np.searchsorted(self.items[a:b], (block * ITEM_BLOCK, (block + 1) * ITEM_BLOCK))
            if a < b:
                cursors.append([int(self.items[a]), int(a), int(b), float(self.most[t])])
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for item, _, _, most in cursors:
                bound += most
                if bound >= self.least - 1e-9:
                    pivot = item
                    break
            if pivot is None:  # what is left can't reach the threshold
                break
            if cursors[0][0] == pivot:
                score = sum(float(self.share[at]) for item, at, _, _ in cursors if item == pivot)
                if score >= self.least:
                    found.append((pivot, score))
                pivot += 1
            for cursor in cursors:
                while cursor[1] < cursor[2] and self.items[cursor[1]] < pivot:
                    cursor[1] += 1
            cursors = [[int(self.items[at]), at, end, most] for _, at, end, most in cursors if at < end]
        return found


def _leaks_in(block: Words, index: ItemIndex, least_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """(row, item, score, question overlap, answer overlap) of each passage and item that match."""
    hashes = block.hashes()
    place = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = index.terms[place] == hashes
    # Passages of twice the longest item begin at each multiple of its length, so that one holds any item whole.
    word = np.flatnonzero(known)
    row = block.row()[word]
    number = (word - block.bounds[row]) // index.longest
    before = np.concatenate(([0], np.cumsum(np.diff(block.bounds) // index.longest + 1)))
    passage = np.concatenate([before[row] + number, (before[row] + number - 1)[number > 0]])
    term = np.concatenate([place[word], place[word][number > 0]])
    passage, term = np.divmod(np.unique(passage * len(index.terms) + term), len(index.terms))
    for p, items in zip(*index.live_blocks(passage, term), strict=True):
        r = int(np.searchsorted(before, p, "right")) - 1
        begin = block.bounds[r] + (p - before[r]) * index.longest
        own = hashes[begin : min(begin + 2 * index.longest, block.bounds[r + 1])]
        for item, score in index.search(term[slice(*np.searchsorted(passage, (p, p + 1)))], int(items)):
            shares = []
            for part in (index.questions[item], index.answers[item]):
                shares.append(_held(own, part) if len(part) else 1.0)
            if min(shares) >= least_overlap:
                yield r, item, score, *shares


def _held(own: np.ndarray, grams: np.ndarray) -> float:
    """Share of an item's sequences that stand in the passage; a lone one may be shorter than five words."""
    sizes = range(1, GRAM_WORDS + 1) if len(grams) == 1 else (GRAM_WORDS,)
    return max(
        float(np.isin(grams, window_hashes(own, np.arange(max(len(own) - k + 1, 0)), k)).mean()) for k in sizes
    )


def _find(index: ItemIndex, least_overlap: float):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for block in word_blocks(batch.column("text"), plain=True):
                for r, item, *scores in _leaks_in(block, index, least_overlap):
                    at = (block.rows.start + r, item)
                    best[at] = max(best.get(at, (0.0, 0.0, 0.0)), tuple(scores))
            rows = pa.array([r for r, _ in best], pa.int64())
            scores = list(zip(*best.values(), strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("text_key").take(rows)]
                + [pa.array([index.ids[i] for _, i in best], pa.int64()), *(pa.array(s, pa.float64()) for s in scores)],
                ["id", "text_key", "item_id", "score", "question_overlap", "answer_overlap"],
            )

    return emit


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    least_score: float = LEAST_SCORE, least_overlap: float = LEAST_OVERLAP,
) -> DataFrame:
    """Documents that hold a test item: one row per document and item.

    ``items`` has ``item_id``, ``question`` and ``answer``; an item without an
    answer is judged by its question, one without any word is never found.
    Columns: ``id`` (of the document), ``text_key`` (xxhash64 of its text),
    ``item_id``, ``score`` (share of the item's own BM25 score in the best
    passage) and the overlaps of question and answer there. Letters' case and
    punctuation don't count. Null and empty texts hold nothing.
    """
    size = F.octet_length(F.concat_ws(" ", "question", "answer"))
    total = items.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    parts = -(-total // INDEX_BYTES)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    schema = "id long, text_key long, item_id long, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    items = items.select(F.col("item_id").cast("long"), "question", "answer").distinct()
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "question"), F.lit(max(parts, 1))))
    for part, known in enumerate(ItemStatistics.measure(items, parts)):
        rows = items.where(F.col("part") == part).drop("part").sort("item_id", "question", "answer").collect()
        index = ItemIndex.build(*([row[i] for row in rows] for i in range(3)), least_score, known)
        if index.longest:
            leaks = texts.mapInArrow(_find(index, least_overlap), schema)
            found = leaks if part == 0 else found.unionByName(leaks)
    return found


def split_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Items whose last sentence is the answer and the rest the question; a lone sentence is a question."""
    text = F.coalesce(F.trim(F.col(text_col)), F.lit(""))
    answer = F.regexp_extract(text, r"(?s)^.*[.!?\n]\s*([^.!?\n]+[.!?\s]*)$", 1)
    return benchmark.select(
        F.col(id_col).alias("item_id"), text.alias("_text"), answer.alias("answer")
    ).select("item_id", F.expr("left(_text, length(_text) - length(answer))").alias("question"), "answer")


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    leaks = find_leaks(docs, items, id_col, text_col).select("id", "text_key").distinct()
    same = docs[id_col].cast("long").eqNullSafe(leaks["id"]) & (F.xxhash64(docs[text_col]) == leaks["text_key"])
    return docs.join(leaks, same, "left_anti")
