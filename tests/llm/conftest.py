"""Small made-up corpora for the training-data operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, id long, taken string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def corpus_rows() -> list[tuple]:
    """Invented texts: copies, near copies, a shared passage, nulls, repeated rows and ids, one long text."""
    rng = random.Random(3)
    passage, base = words(rng, 60), words(rng, 120)
    texts = [base, base, base.replace(" ", "\n", 3) + " tail", passage, words(rng, 30) + "\n" + passage + " " + words(rng, 9)]
    texts += [words(rng, 40) + " " + passage, None, "", " \t\n", "one", "one", "two words", words(rng, 30_000)]
    texts += [words(rng, rng.randint(5, 80)) for _ in range(12)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 7, "x") for i, t in enumerate(texts)]
    return [*rows, rows[4], rows[0], (None, base, None, None, None, None), (3, words(rng, 25) + " " + base, "de", "", 1, None)]


@pytest.fixture()
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, SCHEMA)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
