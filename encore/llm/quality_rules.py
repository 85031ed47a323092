"""Quality rules learned as a decision list over text statistics.

Sequential covering finds the rules: one rule at a time grows by the threshold
that separates rejected from accepted labelled texts best, loses again what does
not hold up on texts it was not grown on, and takes the texts it covers out of
the search for the next. The list becomes one ordered conditional expression, so
it judges a corpus of any size inside Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import Words, mix, span_hashes, window_hashes, word_blocks

#: Labelled texts that the rules are learned from, at most.
TRAINING_ROWS = 50_000
#: Share of the texts under a rule that have to be labelled for rejection.
LEAST_PRECISION = 0.9
MOST_CONDITIONS = 4
#: Words of the sequences whose repetition counts.
REPEAT_WORDS = 8

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines")
#: What rules compare with thresholds, by name.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def _among(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _UPPER = _among("#*$%&|<>"), _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(marks)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeats(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its row has it more than once, and whether it has it earlier."""
    _, first, group, count = np.unique(
        mix(keys + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_inverse=True, return_counts=True
    )
    return count[group] > 1, first[group] != np.arange(len(keys))


def text_statistics(block: Words) -> list[np.ndarray]:
    """The columns of ``STATISTICS`` for each text of the block."""
    data, row = block.data, block.row()
    in_word = np.zeros(len(data) + 1, np.int8)
    np.add.at(in_word, block.start, 1)
    np.add.at(in_word, block.end, -1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0
    chars = in_word & ((data & 0xC0) != 0x80)

    # Lines end at line feeds and at the end of their text.
    feeds = np.flatnonzero(data == 10)
    start = np.union1d(block.text[:-1], feeds + 1)
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))[: len(start)]
    end = end - (data[end - 1] == 10)
    words_before = np.searchsorted(block.start, np.stack([start, end]))
    full = words_before[1] > words_before[0]
    start, end = start[full], end[full]
    line_row = np.searchsorted(block.text, start, "right") - 1
    _, again = _repeats(span_hashes(data, start, end), line_row)

    at = block.windows(REPEAT_WORDS)
    twice, _ = _repeats(window_hashes(block.hashes(), at, REPEAT_WORDS), row[at])
    marks = np.zeros(len(row) + REPEAT_WORDS + 1, np.int64)
    np.add.at(marks, at[twice], 1)
    np.add.at(marks, at[twice] + REPEAT_WORDS, -1)
    repeated = np.cumsum(marks)[: len(row)] > 0

    texts = len(block.text) - 1
    return [
        np.diff(block.bounds), _per_text(chars, block.text), _per_text(_SYMBOLS[data], block.text),
        np.bincount(line_row[again], minlength=texts), _per_text(repeated, block.bounds),
        _per_text(_UPPER[data], block.text), np.bincount(line_row, minlength=texts),
    ]


def _measure(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in series:
        blocks = [text_statistics(block) for block in word_blocks(texts)]
        columns = [np.concatenate([b[i] for b in blocks] or [[]]).astype(np.int64) for i in range(len(STATISTICS))]
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], STATISTICS)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of ``STATISTICS``, all 0 for a null or empty text."""
    docs = docs.drop(*STATISTICS)
    kind = ", ".join(f"{name} long" for name in STATISTICS)
    measure = F.arrow_udf(_measure, kind, F.ArrowUDFType.SCALAR_ITER).asNondeterministic()
    return docs.select(F.struct(*docs.columns).alias("given"), measure(text_col).alias("measured")).select("given.*", "measured.*")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature]).cast("double")
        return value >= self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<='} {self.threshold:g}"


def _covered(rule: list[Condition], table: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for condition in rule:
        among = among & condition.holds(table)
    return among


def _precision(rule: list[Condition], table: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray) -> float:
    covered = _covered(rule, table, among)
    return (bad[covered].sum() + 1) / (covered.sum() + 2)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray) -> list[Condition]:
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS and among.any() and not bad[among].all():
        hits, rate = bad[among].sum(), bad[among].mean()
        best, chosen = 1e-9, None
        for feature, values in table.items():
            for threshold in np.unique(np.quantile(values[among], np.linspace(0, 1, 65))):
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    covered = among & condition.holds(table)
                    found = bad[covered].sum()
                    if found and hits:
                        gain = found * (np.log2(found / covered.sum()) - np.log2(rate))
                        if gain > best:
                            best, chosen = gain, condition
        if chosen is None:
            break
        rule.append(chosen)
        among = among & chosen.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, seed: int = 0) -> list[list[Condition]]:
    """An ordered list of conjunctions that reject texts, from features and labels."""
    grown_on = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    while bad[left & grown_on].any():
        rule = _grow(table, bad, left & grown_on)
        held_out = left & ~grown_on
        while len(rule) > 1 and _precision(rule[:-1], table, bad, held_out) >= _precision(rule, table, bad, held_out):
            rule = rule[:-1]
        if not rule or _precision(rule, table, bad, held_out) < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~_covered(rule, table, left)
    return rules


def learn_from(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", most: int = TRAINING_ROWS) -> list[list[Condition]]:
    """Rules from texts with statistics and ``labels`` (id, boolean ``bad``), at most ``most``, chosen by a hash of the id."""
    sample = labels.where(F.col(id_col).isNotNull() & F.col("bad").isNotNull()).select(F.col(id_col).alias("_labelled"), "bad")
    sample = F.broadcast(sample.orderBy(F.xxhash64("_labelled"), "bad").limit(most).dropDuplicates(["_labelled"]))
    rows = measured.join(sample, F.col(id_col) == F.col("_labelled")).select(
        "bad", *[F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()], F.col("_labelled")
    )
    table = rows.orderBy("_labelled", *FEATURES).limit(2 * most).toArrow()
    return learn_rules({n: table[n].to_numpy() for n in FEATURES}, table["bad"].to_numpy().astype(bool))


def rejected_by(rules: list[list[Condition]]) -> Column:
    """The first rule that a text meets, as text, null if it meets none."""
    found = None
    for rule in rules:
        meets = F.lit(True)
        for condition in rule:
            meets = meets & condition.column()
        name = " and ".join(map(str, rule))
        found = F.when(meets, name) if found is None else found.when(meets, name)
    return F.lit(None).cast("string") if found is None else found


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with its statistics, ``base_failed``, ``rejected_by`` and ``kept``.

    A text fails outright with fewer than 20 words, or with over 30% of its words
    in repeated eight-word sequences. Others are kept unless a learned rule
    rejects them; without labels there is no rule.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = with_statistics(docs.drop("base_failed", "rejected_by", "kept"), text_col)
    rules = learn_from(with_statistics(docs.select(id_col, text_col), text_col).where(~failed), labels, id_col)
    judged = measured.withColumn("base_failed", failed).withColumn("rejected_by", rejected_by(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
