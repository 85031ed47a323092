"""Repeated spans and near duplicates against brute force over small corpora."""

from __future__ import annotations

import hashlib

from encore.llm.near_duplicates import keep_one_per_class, least_matches, near_duplicate_classes
from encore.llm.repeated_spans import remove_repeated_spans

NO_ID = (1 << 63) - 1


def ident(row) -> int:
    return NO_ID if row[0] is None else row[0]


def test_spans_match_brute_force(corpus, corpus_rows):
    docs = [(ident(r), (r[1] or "").encode().split()) for r in corpus_rows]
    first: dict[tuple, int] = {}
    for i, w in docs:
        for j in range(len(w) - 12):
            first[tuple(w[j : j + 13])] = min(first.get(tuple(w[j : j + 13]), i), i)
    want = []
    for i, w in docs:
        gone = [False] * len(w)
        for j in range(len(w) - 12):
            if first[tuple(w[j : j + 13])] < i:
                gone[j : j + 13] = [True] * 13
        kept = b" ".join(x for x, g in zip(w, gone, strict=True) if not g)
        want.append((i, len(w), sum(gone), hashlib.sha256(kept).hexdigest()))
    cut = remove_repeated_spans(corpus)
    assert cut.columns == [*corpus.columns, "n_words", "n_removed", "kept_sha256", "kept_text"]
    rows = cut.collect()
    assert sorted((ident(r), r.n_words, r.n_removed, r.kept_sha256) for r in rows) == sorted(want)
    for r in rows:
        assert hashlib.sha256(b" ".join((r.kept_text or "").encode().split())).hexdigest() == r.kept_sha256
        assert r.n_removed or r.kept_text == r.text


def shingles(text: str | None) -> set:
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def test_classes_match_brute_force(corpus, corpus_rows):
    sets = [shingles(r[1]) for r in corpus_rows]
    links, group = [0] * len(sets), list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                group = [group[b] if g == group[a] else g for g in group]
    low: dict[int, int] = {}
    for g, r in zip(group, corpus_rows, strict=True):
        low[g] = min(low.get(g, NO_ID), ident(r))
    want = sorted((ident(r), low[g], n) for r, g, n in zip(corpus_rows, group, links, strict=True))
    assert sorted((r.id, r.class_id, r.n_links) for r in near_duplicate_classes(corpus).collect()) == want
    kept = keep_one_per_class(corpus)
    assert kept.columns == corpus.columns
    # Texts without words are alone, but their repeated rows aren't kept twice.
    assert kept.count() == len(set(group))


def test_pruning_never_drops_what_can_still_reach_the_threshold():
    assert least_matches(12, 0.8, 1e-6) <= 4
    assert least_matches(120, 0.8, 1e-6) < 0.8 * 120
    assert least_matches(120, 0.8, 1e-6) > 0.5 * 120


def test_no_documents(no_documents):
    assert remove_repeated_spans(no_documents).count() == 0
    assert near_duplicate_classes(no_documents).count() == 0
    assert keep_one_per_class(no_documents).count() == 0
