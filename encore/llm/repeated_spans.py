"""Removal of word sequences that an earlier document already holds.

The corpus is read as a De Bruijn graph: every window of k consecutive words is
an edge from its first k - 1 words to its last k - 1. Only edges that two
documents share matter, and few do, so they are found in a few steps:

0. A text that an earlier document holds word for word needs no graph: all of its
   windows are repeated. Only the first of such copies goes on.
1. Each window is filed under the smallest hash among its shorter word
   sequences. Neighbouring windows mostly share that sequence, and equal
   windows always do, so a table a few times smaller than the corpus tells
   which windows can occur in two documents at all.
2. Those windows become the graph's edges, each with the smallest document and
   the position where it occurs. An edge that always follows one and the same
   edge, and always comes after it, lies on a path without branches; such a
   path is contiguous in its source document, and compacts to its first edge, its
   last edge and its length.
3. Paths are joined to the documents that hold their first edge. The span is
   removed only where its last edge stands at the distance that the source's
   coordinates give.

The last three are one plan, in which texts are shuffled once.

Every shuffle is an aggregation with a map-side part or a join that adaptive
execution can split, so no passage, however common, has to fit in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.steps import finished
from encore.llm.words import Words, window_hashes, word_blocks

#: Words of the shorter sequences that windows are filed under.
KEY_WORDS = 5
_NO_ID = (1 << 63) - 1
_SHORT = (1 << 31) - 1


def _window_keys(block: Words, hashes: np.ndarray, at: np.ndarray, k: int, g: int) -> np.ndarray:
    """The smallest hash among the g-word sequences of each window of k words."""
    grams = window_hashes(hashes, np.arange(max(len(hashes) - g + 1, 0)), g)
    keys = np.full(len(at), np.iinfo(np.uint64).max, np.uint64)
    for shift in range(k - g + 1):
        np.minimum(keys, grams[at + shift], out=keys)
    return keys


def _keys_of_documents(k: int, g: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for block in word_blocks(batch.column("text")):
                at = block.windows(k)
                row = block.row()[at]
                keys = _window_keys(block, block.hashes(), at, k, g)
                new = np.ones(len(at), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[new].view(np.int64)), pa.array(ids[block.rows][row[new]])], ["key", "id"]
                )

    return emit


def _copied(batch: pa.RecordBatch) -> np.ndarray:
    """Which rows have a text that an earlier document holds word for word."""
    lists = batch.column("copies")
    filled = np.flatnonzero(pc.fill_null(pc.greater(pc.list_value_length(lists), 0), False))
    out = np.zeros(len(batch), bool)
    for i in filled.tolist():
        out[i] = batch.column("text_key")[i].as_py() in lists[i].as_py()
    return out


def _edges_of_documents(k: int, g: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            lists = batch.column("keys")
            copied = pa.array(_copied(batch))
            # A text that is a copy counts as empty here.
            for block in word_blocks(pc.if_else(copied, "", batch.column("text"))):
                at = block.windows(k)
                hashes = block.hashes()
                shared = lists.slice(block.rows.start, block.rows.stop - block.rows.start).flatten()
                found = np.isin(_window_keys(block, hashes, at, k, g), shared.to_numpy().view(np.uint64))
                row = block.row()[at]
                edges = window_hashes(hashes, at, k).view(np.int64)
                # Neighbours only have to be told apart, so half of their bits do.
                short, same = (edges & _SHORT).astype(np.int32), row[1:] == row[:-1]
                before = np.zeros_like(short)
                before[1:][same] = short[:-1][same]
                where = (at - block.bounds[row]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[found]) for x in (edges, before, ids[block.rows][row], where)],
                    ["edge", "before", "id", "at"],
                )

    return emit


def _covered(block: Words, k: int, paths: pa.Array) -> np.ndarray:
    """Which words of the block lie in a path that was listed for their document."""
    at, hashes = block.windows(k), None
    marks = np.zeros(len(block.start) + 1, np.int32)
    spans = paths.slice(block.rows.start, block.rows.stop - block.rows.start)
    listed = np.flatnonzero(pc.fill_null(pc.greater(pc.list_value_length(spans), 0), False))
    if len(at) and len(listed):
        hashes = window_hashes(block.hashes(), at, k).view(np.int64)
        first_window = np.searchsorted(at, block.bounds)
        for i in listed:
            own = hashes[first_window[i] : first_window[i + 1]]
            path = spans[int(i)].values
            head, tail, size = (path.field(x).to_numpy() for x in ("head", "tail", "windows"))
            order = np.argsort(head)
            place = np.minimum(np.searchsorted(head[order], own), len(head) - 1)
            begin = np.flatnonzero(head[order][place] == own)
            path_of = order[place[begin]]
            end = begin + size[path_of] - 1
            inside = end < len(own)
            begin, path_of, end = begin[inside], path_of[inside], end[inside]
            right = own[end] == tail[path_of]
            np.add.at(marks, block.bounds[i] + begin[right], 1)
            np.add.at(marks, block.bounds[i] + end[right] + k, -1)
    return np.cumsum(marks[:-1]) > 0


def _without_spans(text: bytes, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> str:
    """The text with the words in ``gone`` cut out, each with the white space that follows it."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.astype(np.int8), [0]))))
    kept, done = [], 0
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        kept.append(text[done : start[a]])
        done = start[b] if b < len(start) else end[b - 1]
    return b"".join([*kept, text[done:]]).decode("utf-8", "replace")


def _cut(k: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, texts, copied = batch.column("paths"), batch.column("text"), _copied(batch)
            own = batch.drop_columns(["paths", "copies", "text_key", "id"])
            for block in word_blocks(texts):
                whole = copied[block.rows] & (np.diff(block.bounds) >= k)
                gone = _covered(block, k, paths) | whole[block.row()]
                rows = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
                for i in range(len(block.bounds) - 1):
                    a, b = block.bounds[i], block.bounds[i + 1]
                    raw = block.data[block.text[i] : block.text[i + 1]].tobytes()
                    removed = int(gone[a:b].sum())
                    words = raw.split()
                    if removed:
                        words = [words[j] for j in np.flatnonzero(~gone[a:b])]
                    rows["n_words"].append(int(b - a))
                    rows["n_removed"].append(removed)
                    rows["kept_sha256"].append(hashlib.sha256(b" ".join(words)).hexdigest())
                    if removed:
                        at = block.text[i]
                        text = _without_spans(raw, block.start[a:b] - at, block.end[a:b] - at, gone[a:b])
                    else:
                        text = texts[block.rows.start + i].as_py()
                    rows["kept_text"].append(text)
                part = own.slice(block.rows.start, block.rows.stop - block.rows.start)
                kinds = {"n_words": pa.int64(), "n_removed": pa.int64()}
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(v, kinds.get(n, pa.string())) for n, v in rows.items())],
                    [*part.schema.names, *rows],
                )

    return emit


def compacted_paths(edges: DataFrame) -> DataFrame:
    """Unbranched paths (head, tail, windows, source) of edges that occur several times.

    ``edges`` has one row per edge: ``source`` is the smallest id that has it, ``at``
    a position there, ``n`` its number of occurrences, ``before`` the edge before it, null where that differs between
    occurrences. Where one edge comes before all occurrences of another and both
    occur equally often, the other also comes after all of its own.
    """
    in_source = Window.partitionBy("source").orderBy("at", "edge")
    follows = (
        (F.lag("at").over(in_source) + 1 == F.col("at"))
        & (F.lag("n").over(in_source) == F.col("n"))
        & (F.lag("edge").over(in_source).bitwiseAND(F.lit(_SHORT)) == F.col("before"))
    )
    linked = edges.withColumn("begins", F.when(follows, 0).otherwise(1))
    numbered = linked.withColumn("path", F.sum("begins").over(in_source))
    return numbered.groupBy("source", "path").agg(
        F.min_by("edge", "at").alias("head"),
        F.max_by("edge", "at").alias("tail"),
        F.count(F.lit(1)).alias("windows"),
    )


def remove_repeated_spans(docs: DataFrame, k: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of any k-word window that a document with a smaller id also holds.

    Adds ``n_words``, ``n_removed``, ``kept_sha256`` (SHA-256 of the kept words
    joined by single spaces) and ``kept_text`` (the text with only the repeated
    words cut out; line breaks elsewhere stay).

    Windows are judged on the texts as given, not on what is left of them. Null
    and empty texts have no words; a null text stays null. A null id counts as
    larger than all others. Rows that share an id don't count as earlier than
    each other. Columns of ``docs`` with the names of added ones are replaced.
    """
    added = ["n_words", "n_removed", "kept_sha256", "kept_text"]
    docs = docs.drop(*added)
    # Numbered names, so that no column of the input can clash with those used here.
    others = {c: f"_{i}" for i, c in enumerate(docs.columns) if c != text_col}
    own = list(others.values())
    rows = docs.select(
        *[F.col(c).alias(n) for c, n in others.items()],
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
        F.xxhash64(text_col, F.octet_length(text_col)).alias("text_key"), F.col(text_col).alias("text"),
    )
    keyed = rows.select("id", "text_key").where("text_key is not null")
    copied = (
        keyed.join(keyed.groupBy("text_key").agg(F.min("id").alias("low")), "text_key").where("id > low")
        .select("id", F.col("text_key").alias("copy"))
    )
    keys = rows.select("id", "text").mapInArrow(_keys_of_documents(k, KEY_WORDS), "key long, id long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = keys.join(shared.select("key"), "key", "left_semi").unionByName(copied, allowMissingColumns=True)
    listed = finished(
        listed.groupBy("id").agg(F.collect_set("key").alias("keys"), F.collect_set("copy").alias("copies"))
    )
    # Both joins of the texts take the same columns, so that Spark shuffles them once.
    found = rows.join(listed, "id").mapInArrow(
        _edges_of_documents(k, KEY_WORDS), "edge long, before int, id long, at int"
    )
    # Only what paths need is aggregated: this shuffle has a row for each repeated window of the corpus.
    before = F.when(F.min("before") == F.max("before"), F.min("before"))
    edges = (
        found.groupBy("edge")
        .agg(F.min("id").alias("source"), F.min_by("at", "id").alias("at"), before.alias("before"), F.count("id").alias("n"))
        .where("n > 1")
    )
    held = found.select(F.col("edge").alias("head"), "id").join(compacted_paths(edges), "head").where("source < id")
    held = held.select("id", F.struct("head", "tail", "windows").alias("path")).unionByName(copied, allowMissingColumns=True)
    per_document = held.groupBy("id").agg(F.collect_set("path").alias("paths"), F.collect_set("copy").alias("copies"))
    joined = rows.join(per_document, "id", "left")
    schema = ", ".join(f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in others.items())
    schema += ", text string, n_words long, n_removed long, kept_sha256 string, kept_text string"
    cut = joined.select(*own, "text", "id", "text_key", "paths", "copies").mapInArrow(_cut(k), schema)
    back = [F.col(others.get(c, "text")).alias(c) for c in docs.columns]
    return cut.select(*back, *added)
