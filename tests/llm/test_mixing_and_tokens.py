"""Source mixes and token counts against plain Python."""

from __future__ import annotations

import random
import time
from collections import defaultdict

from encore.llm.mixing import mixed_documents, plan_mix
from encore.llm import token_counts
from encore.llm.token_counts import BYTE_SCORE, UnigramModel, count_tokens, with_token_counts


def test_every_source_meets_its_target(corpus, corpus_rows, no_documents):
    sizes: dict = defaultdict(int)
    for r in corpus_rows:
        sizes[r[3]] += len((r[1] or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        level = left / sum(w for s, w in weight.items() if s not in capped)
        over = {s for s in names if s not in capped and level * weight[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    plan = plan_mix(corpus).collect()
    assert len(plan) == len(corpus_rows)
    taken: dict = defaultdict(int)
    for r in plan:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
        assert abs(r.target - (3 * sizes[r.source] if r.source in capped else level * weight[r.source])) < 1e-6
    assert all(abs(taken[r.source] - r.target) <= 0.5 for r in plan)
    assert sorted(map(str, plan_mix(corpus).collect())) == sorted(map(str, plan))
    assert mixed_documents(corpus).columns == [*(c for c in corpus.columns if c != "taken"), "taken"]
    assert plan_mix(no_documents).count() == 0


def test_token_counts_match_plain_dynamic_programming(corpus, corpus_rows):
    pieces = {"▁": -4.0, "▁a": -2.0, "ab": -3.0, "abc": -3.5, "c": -5.0, "de": -3.0, "d": -6.0, "e": -6.0, "fgh": -4.0, "b": -5.0}

    def tokens(word: str) -> int:
        best = [(0.0, 0)]
        for j in range(1, len(word) + 1):
            size = len(word[j - 1].encode())
            ways = [(best[j - 1][0] + size * BYTE_SCORE, best[j - 1][1] + size)]
            ways += [(best[i][0] + pieces[word[i:j]], best[i][1] + 1) for i in range(j) if word[i:j] in pieces]
            top = max(w[0] for w in ways)
            best.append(min((w for w in ways if w[0] > top - 1e-9), key=lambda w: w[1]))
        return best[-1][1]

    got = with_token_counts(corpus, UnigramModel.of(pieces)).select("text", "n_tokens").collect()
    assert len(got) == len(corpus_rows)
    assert all(r.n_tokens == sum(tokens("▁" + w) for w in (r.text or "").split()) for r in got)


def test_long_words_count_the_same_alone_and_in_a_trie(monkeypatch):
    """Made-up words without spaces, with letters of one to three bytes, cut in the midst of look-up steps."""
    rng = random.Random(6)
    pieces = {"".join(rng.choices("abé語", k=rng.randint(1, 5))): -rng.uniform(1, 9) for _ in range(120)}
    model = UnigramModel.of(pieces)
    words = ["".join(rng.choices("abé語z", [5, 5, 3, 3, 1], k=n)).encode() for n in (1, 70, 150, 400, 999)]
    monkeypatch.setattr(token_counts, "LONG_STEP", 97)
    monkeypatch.setattr(token_counts, "LONG_WORD", 0)
    alone = count_tokens(words, model).tolist()
    monkeypatch.setattr(token_counts, "LONG_WORD", 10**9)
    assert alone == count_tokens(words, model).tolist()


def test_a_megabyte_without_a_space_takes_seconds():
    model = UnigramModel.of({"a": -3.0, "ab": -4.0, "ba": -4.5, "b": -3.5})
    began = time.monotonic()
    assert count_tokens([b"ab" * 500_000], model).tolist() == [500_000]
    assert time.monotonic() - began < 30
