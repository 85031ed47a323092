"""Ranked lexical search: the best documents of a whole corpus for each query text.

Documents form segments, one per batch that a task reads. A segment's postings lie
in order of impact, and each query reads its terms' lists step by step from the top
(the NRA algorithm). What was read gives every document a score it has at least, and
the last impacts read bound what it can still gain. Reading ends once no open
document can enter the first places, no tie is open and the scores there are final.
The segments' best documents are then ranked against each other.

Scores follow BM25 in 64-bit integers, with counts taken over all documents, so they
don't depend on how the corpus is cut into segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import word_blocks
from encore.operators.ranking import top_per_group

#: Query text searched for in one pass over the corpus; more queries take further passes.
PASS_BYTES = 16 << 20
#: Postings that a query reads of each list before it first compares scores; each later step reads twice as many.
FIRST_READ = 64


@dataclass
class Queries:
    """Query texts as lists of terms, which are hashes of words."""

    ids: list[int]
    terms: np.ndarray  #: hashes of all queries' terms, ascending
    of: list[tuple[np.ndarray, np.ndarray]]  #: each query's terms, as places in ``terms``, and how often it holds them

    @classmethod
    def parse(cls, rows: list[tuple[int, str | None]]) -> Queries:
        hashes, query = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        ids = sorted({i for i, _ in rows})
        place = {item: at for at, item in enumerate(ids)}
        number = np.array([place[i] for i, _ in rows], np.int64)
        for block in word_blocks(pa.array([text for _, text in rows], pa.string()), plain=True):
            hashes.append(block.hashes())
            query.append(number[block.rows][block.row()])
        terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, times = np.unique(np.concatenate(query) * max(len(terms), 1) + term, return_counts=True)
        query, term = np.divmod(pairs, max(len(terms), 1))
        cut = np.searchsorted(query, np.arange(len(ids) + 1))
        return cls(ids, terms, [(term[a:b], times[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)])


def _term_counts(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then row, term and count wherever a text holds one of ``terms``."""
    size, found = np.zeros(len(texts), np.int64), []
    for block in word_blocks(texts, plain=True):
        size[block.rows] = np.diff(block.bounds)
        hashes = block.hashes()
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = np.flatnonzero(terms[place] == hashes)
        row = block.row()[known] + block.rows.start
        found.append(np.unique(row * len(terms) + place[known], return_counts=True))
    pairs = np.concatenate([p for p, _ in found] or [np.zeros(0, np.int64)])
    times = np.concatenate([c for _, c in found] or [np.zeros(0, np.int64)])
    row, term = np.divmod(pairs, len(terms))
    return size, row, term, times


@dataclass
class Corpus:
    """Counts over all documents that scores need."""

    documents: int  #: documents with a term
    length: int  #: terms of all documents
    weights: np.ndarray  #: weight of each of the queries' terms

    @classmethod
    def measure(cls, docs: DataFrame, terms: np.ndarray) -> Corpus:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            documents, length, holders = 0, 0, np.zeros(len(terms), np.int64)
            for batch in batches:
                size, _, term, _ = _term_counts(batch.column("text"), terms)
                documents += int(np.count_nonzero(size))
                length += int(size.sum())
                holders += np.bincount(term, minlength=len(terms))
            held = np.flatnonzero(holders)
            # Term -1 stands for all terms.
            rows = {"term": [-1, *held], "documents": [documents, *holders[held]], "length": [length] + [0] * len(held)}
            yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in rows.items()})

        counts = docs.select("text").mapInArrow(count, "term long, documents long, length long")
        # One row per term of this pass's queries.
        rows = counts.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")).collect()
        held = {row.term: row.documents for row in rows}
        documents = held.pop(-1, 0)
        weights = np.zeros(len(terms), np.int64)
        for term, df in held.items():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        return cls(documents, sum(row.length for row in rows), weights)


@dataclass
class Segment:
    """Impact-sorted postings of some documents."""

    first: np.ndarray  #: postings of term i are first[i]:first[i + 1]
    rows: np.ndarray  #: the document of each posting
    impacts: np.ndarray  #: what the term adds to its score, largest first within a term
    size: int  #: number of documents

    @classmethod
    def build(cls, texts: pa.Array, terms: np.ndarray, corpus: Corpus) -> Segment:
        size, row, term, times = _term_counts(texts, terms)
        norm = 25 + (75 * size * corpus.documents) // max(corpus.length, 1)
        impact = corpus.weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * norm[row]))
        order = np.lexsort((row, -impact, term))
        first = np.searchsorted(term[order], np.arange(len(terms) + 1))
        return cls(first, row[order], impact[order], len(texts))

    def best(self, terms: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that can be among the query's first ``k``, ties included, and their scores."""
        lists = [
            (self.rows[a:b], self.impacts[a:b] * n)
            for a, b, n in zip(self.first[terms], self.first[terms + 1], times, strict=True)
            if a < b
        ]
        least = np.zeros(self.size, np.int64)
        read, depth = 0, FIRST_READ
        while True:
            gain = np.zeros(self.size, np.int64)  # the most that lists not yet read to the end can add
            for rows, impacts in lists:
                least[rows[read:depth]] += impacts[read:depth]
                if depth < len(rows):
                    gain += impacts[depth - 1]
                    gain[rows[:depth]] -= impacts[depth - 1]
            enough = np.partition(least, -k)[-k] if k <= self.size else 0
            open_ = np.flatnonzero(least + gain >= max(enough, 1))
            if not gain[open_].any():
                return open_, least[open_]
            read, depth = depth, 2 * depth


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10,
    id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring documents of each query, best first: ``query_id``, ``rank``, ``id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z are
    lower-cased. Documents score above 0 or are not listed, so a query may have fewer
    than ``k``; equal scores go by ascending id, missing ids last. A null or empty text has no terms.
    Every row of ``docs`` is a document, so repeated rows are listed each. Equal
    queries count once; different texts under one query id are searched as one.
    Terms are compared by 64-bit hashes. Other columns don't matter.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id).cast("long").alias("query_id"), F.col(query_text).alias("text")).distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // PASS_BYTES + 1
    schema = "query_id long, id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        rows = asked.where(F.col("query_id").isNotNull() & (F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number)).collect()
        parsed = Queries.parse([(row.query_id, row.text) for row in rows])
        if len(parsed.terms):
            found = found.unionByName(texts.mapInArrow(_search(parsed, Corpus.measure(texts, parsed.terms), k), schema))
    ranked = top_per_group(found, ["query_id"], [F.desc("score"), F.asc_nulls_last("id")], k, name="rank", method="row_number")
    return ranked.select("query_id", "rank", "id", "score")


def _search(queries: Queries, corpus: Corpus, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = Segment.build(batch.column("text"), queries.terms, corpus)
            ids = batch.column("id").fill_null(np.iinfo(np.int64).max).to_numpy()
            query, row, score = ([np.zeros(0, np.int64)] for _ in range(3))
            for query_id, (terms, times) in zip(queries.ids, queries.of, strict=True):
                rows, scores = segment.best(terms, times, k)
                first = np.lexsort((ids[rows], -scores))[:k]
                query.append(np.full(len(first), query_id))
                row.append(rows[first])
                score.append(scores[first])
            doc = batch.column("id").take(pa.array(np.concatenate(row)))
            columns = [pa.array(np.concatenate(query)), doc, pa.array(np.concatenate(score))]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "id", "score"])

    return search
