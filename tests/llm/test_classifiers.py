"""Learned operators: accuracy on texts they were not trained on, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from encore.llm.language import identify_language, train_on
from encore.llm.quality_rules import judge_quality, learn_rules, with_statistics
from encore.llm.resampling import importance_resample, smallest_of_top
from encore.llm.url_templates import Rule, filter_urls


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"xa": ["tion", "the", "ing"], "xb": ["sch", "ung", "ü"], "xc": ["ción", "que", "os"]}  # invented languages
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang := "xa xb xc".split()[i % 3], rng.randint(5, 300)), lang) for i in range(240)]
    odd = [(900, None, "xa"), (901, "", "xa"), (902, "12 34 !", "xa"), (903, text("xb", 20), None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    judged = {r.doc_id: r for r in identify_language(docs, train_on(docs.where("doc_id < 160"))).collect()}
    assert np.mean([judged[i].lang_pred == lang for i, _, lang in rows[160:]]) > 0.95
    assert [judged[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in judged.values())
    assert {r.lang_pred for r in identify_language(docs, train_on(docs.limit(0))).collect()} == {"und"}


def test_given_columns_keep_their_names_and_values(spark):
    docs = spark.createDataFrame([("ein Text", 1, 2, 3, 4)], "text string, found int, lettered int, given int, measured int")
    for judged in (identify_language(docs, train_on(docs.selectExpr("text", "'de' as lang"))), with_statistics(docs)):
        row = judged.first()
        assert (row.text, row.found, row.lettered, row.given, row.measured) == ("ein Text", 1, 2, 3, 4)


def test_rare_languages_are_learned(spark):
    rows = [(f"text {i} " * 9, "xa") for i in range(3000)] + [(f"wort {i} " * 9, "xb") for i in range(2)] + [("mot", "xc")]
    network = train_on(spark.createDataFrame(rows, "text string, lang string"), most=20)
    assert network.languages == ["xa", "xb", "xc"]


def test_resampling_prefers_target_like_texts(spark):
    rng = random.Random(6)
    text = lambda bad: " ".join("".join(rng.choices("xyz!" if bad else "aeiou", k=4)) for _ in range(60))
    rows = [(i, text(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(200)], "doc_id long, good boolean")
    drawn = importance_resample(docs, labels).collect()
    kept = {r.doc_id: r.kept for r in drawn}
    assert len(drawn) == 402
    assert np.mean([kept[i] == (i % 4 != 0) for i in range(200, 400)]) > 0.95
    assert importance_resample(docs, labels, k=25).where("kept").count() == 25
    assert importance_resample(docs, labels.limit(0)).where("kept").count() == 402


def test_smallest_of_top(spark):
    values = [random.Random(7).gauss(0, 1) ** 3 for _ in range(5000)] + [1.5] * 20
    table = spark.createDataFrame([(v,) for v in values], "value double")
    for k in (1, 17, 900, 5020):
        assert smallest_of_top(table, k) == sorted(values, reverse=True)[k - 1]


def test_text_statistics(spark):
    text = "a b c d e f g h\nx\n\n \nx\na b c d e f g h i\nÉé #|"
    row = with_statistics(spark.createDataFrame([(text,), (None,), ("",)], "text string")).collect()
    assert (row[0].n_words, row[0].word_chars, row[0].n_symbols) == (21, 23, 2)
    assert (row[0].n_dup_lines, row[0].n_repeat_words, row[0].n_lines) == (1, 16, 5)
    assert all(v == 0 for r in row[1:] for v in r[1:])


def test_rules_find_the_planted_threshold(spark):
    rng = np.random.default_rng(8)
    table = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = (table["a"] > 0.7) & (table["b"] < 0.5)
    rules = learn_rules(table, bad)
    covered = np.zeros(3000, bool)
    for rule in rules:
        covered |= np.all([c.holds(table) for c in rule], axis=0)
    assert (covered == bad).mean() > 0.97
    docs = spark.createDataFrame([(1, "word " * 50), (2, None), (2, " ".join(map(str, range(40))))], "doc_id long, text string")
    judged = judge_quality(docs, spark.createDataFrame([], "doc_id long, bad boolean")).collect()
    assert [r.kept for r in judged] == [False, False, True]


def test_url_verdicts(spark):
    rules = [Rule("allow", "com"), Rule("block", "a.com", "/en/"), Rule("allow", "www.a.com", "/en/"), Rule("block", "b.org", "/x/")]
    urls = [
        ("http://A.com/en/1?q", "a.com", "/en/1", "a.com/en/", "block"), ("s://www.a.com/en/", "www.a.com", "/en/", "www.a.com/en/", "allow"),
        ("http://xa.com/en/1", "xa.com", "/en/1", "com/", "allow"), ("http://a.com", "a.com", "", None, "allow"),
        (None, "", "", None, "allow"), ("a.com/en/", "", "", None, "allow"), ("http://c.net#/x", "c.net", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(u[0], "old") for u in urls], "url string, host string")
    got = filter_urls(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == sorted(urls, key=str)
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_templates_learn_from_rules(spark):
    # One host's numbered pages under /x/ are blocked; pages that differ only in a double slash share the template.
    rows = [(f"http://b.org/x/{i}",) for i in range(40)] + [(f"http://b.org//x/{i}",) for i in range(100, 105)]
    rows += [(f"http://b.org/y/{i}",) for i in range(40)]
    got = filter_urls(spark.createDataFrame(rows, "url string"), [Rule("block", "b.org", "/x/")])
    counts = {(r["template"], r["verdict"]): r["count"] for r in got.groupBy("template", "verdict").count().collect()}
    assert counts == {("/x/*", "block"): 45, ("/y/*", "allow"): 40}
    assert got.where(F.col("rule").isNull() & (F.col("verdict") == "block")).count() == 5


def test_sections_beside_a_blocked_one_are_allowed(spark):
    # Sections of equal size, none of which stands out among the 30 of its host; c.org has few pages at all.
    rows = [(f"http://b.org/s{k}/{i}",) for k in range(30) for i in range(4)] + [(f"http://c.org/s{k}/1",) for k in (1, 1, 2, 3)]
    rows += [(f"http://b.org/tag-{i % 2}/{i}",) for i in range(6)] + [("http://b.org//tag-c/7",)]
    rules = [Rule("block", "org", "/s1/"), Rule("block", "org", "/s2/"), Rule("block", "b.org", "/tag-")]
    got = filter_urls(spark.createDataFrame(rows, "url string"), rules).where("verdict = 'block'")
    counts = {(r["host"], r["template"]): r["count"] for r in got.groupBy("host", "template").count().collect()}
    assert counts == {("b.org", "/s1/*"): 4, ("b.org", "/s2/*"): 4, ("b.org", "/tag-*/*"): 7, ("c.org", "/s1/*"): 2, ("c.org", "/s2/*"): 1}


def test_templates_reach_to_the_end_of_paths(spark):
    rows = [(f"http://b.org/a/b/c/{end}/{i}",) for end in ("d", "e") for i in range(20)] + [("http://c.org/a/b/c/d/e/f",)]
    got = filter_urls(spark.createDataFrame(rows, "url string"), [Rule("block", "org", "/a/b/c/d/")])
    counts = {(r["template"], r["verdict"]): r["count"] for r in got.groupBy("template", "verdict").count().collect()}
    assert counts == {("/a/b/c/d/*", "block"): 20, ("/a/b/c/e/*", "allow"): 20, ("/a/b/c/d/*/*", "block"): 1}
