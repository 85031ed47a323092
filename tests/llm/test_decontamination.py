"""Test items in documents, and the index search against a full scan."""

from __future__ import annotations

import numpy as np

from encore.llm import decontamination
from encore.llm.decontamination import ItemIndex, ItemStatistics, find_leaks, split_items, without_leaks


def test_finds_items_and_nothing_else(spark, corpus, corpus_rows):
    rare = "Which quick zebra jumped over nine lazy walruses today? The striped one from Kenya did."
    items = spark.createDataFrame([(1, rare), (2, None), (3, ""), (4, rare.split("?")[0])], "item_id long, text string")
    leak = (50, f"{corpus_rows[14][1]} {rare.upper()} {corpus_rows[15][1]}", "en", "s1", 7, "x")
    question_only = (51, f"{corpus_rows[14][1]} {rare.split('?')[0]} {corpus_rows[15][1]}", "en", "s1", 7, "x")
    docs = corpus.unionByName(spark.createDataFrame([leak, question_only, leak], corpus.schema))
    found = {(r.id, r.item_id) for r in find_leaks(docs, split_items(items)).collect()}
    assert found == {(50, 1), (50, 4), (51, 4)}
    left = without_leaks(docs, split_items(items))
    assert left.columns == docs.columns
    assert left.count() == len(corpus_rows)
    assert find_leaks(docs, split_items(items.limit(0))).count() == 0


def test_leaks_and_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    """Made-up items, some of which differ in a few words; documents hold some of them whole or in part."""
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.4, 30) % 300) + f". answer {i} is w{i % 7}" for i in range(60)]
    texts += [text.replace("w2 ", "w3 ") for text in texts[:20]]
    items = split_items(spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"))
    docs = [(i, f"before {text[: 60 + 9 * i]} after") for i, text in enumerate(texts)] + [(99, "clean")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    size = sum(len(text.encode()) for text in texts)
    found = []
    for parts in (1, 2, 4):
        monkeypatch.setattr(decontamination, "INDEX_BYTES", size // parts + 99)
        found.append(sorted(map(tuple, find_leaks(docs, items).collect())))
    assert len(found[0]) > 20 and found[0] == found[1] == found[2]


def test_search_returns_all_above_the_threshold(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.3, 40) % 500) for _ in range(150)]
    items = spark.createDataFrame([(0, text, None) for text in texts], "part long, question string, answer string")
    (known,) = ItemStatistics.measure(items, 1)
    index = ItemIndex.build(list(range(150)), texts, [None] * 150, 0.3, known)
    found = 0
    for _ in range(200):
        terms = np.unique(rng.integers(0, len(index.terms), rng.integers(1, 250)))
        scores = np.zeros(150)
        for t in terms:
            postings = slice(index.first[t], index.first[t + 1])
            scores[index.items[postings]] += index.share[postings]
        _, blocks = index.live_blocks(np.zeros(len(terms), int), terms)
        assert [i for b in blocks for i, _ in index.search(terms, int(b))] == np.flatnonzero(scores >= 0.3).tolist()
        found += (scores >= 0.3).sum()
    assert found
