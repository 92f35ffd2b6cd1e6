"""Quality rules for documents, learned as an ordered decision list.

Text statistics are plain column expressions. From documents labelled good or bad,
sequential covering learns conjunctions of thresholds on them: each rule grows
until it covers bad documents only, loses the conditions that other documents do not
confirm, and takes its documents away before the next one starts. The list is
a single conditional expression, so judging documents needs no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.arrays import ASCII_SPACE, let, window_hashes, words
from meterflow.operators.joins import broadcast_if_small

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# Labelled documents that the rules are learned from, at most.
FIT_DOCUMENTS = 20_000
CUTS = 12
# A rule must be right about so many of the documents kept for checking it.
PRECISION = 0.95
MIN_COVERED = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _removed(text: Column, pattern: str) -> Column:
    """How many characters of a text match."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def repeated_words(tokens: Column) -> Column:
    """Words that lie in an eight-word window found at least twice in the text."""

    def covered(ranked: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(ranked, i)["hash"] == F.get(ranked, j)["hash"], F.lit(False))

        twice = F.filter(F.sequence(F.lit(0), F.size(ranked) - 1), lambda i: same(i, i - 1) | same(i, i + 1))
        starts = F.sort_array(F.transform(twice, lambda i: F.get(ranked, i)["place"]))
        nothing = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            nothing,
            lambda seen, start: F.struct(
                (seen["total"] + start + REPEAT_WINDOW - F.greatest(start, seen["end"])).alias("total"),
                (start + REPEAT_WINDOW).alias("end"),
            ),
            lambda seen: seen["total"],
        )

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(ranked, covered)).otherwise(0)

    return let(window_hashes(tokens, REPEAT_WINDOW), count)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``_stats`` of text statistics.

    A NULL text counts as an empty one. Counts follow the whole text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, ASCII_SPACE, "")) > 0)

    def measure(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w, i: w == F.get(tokens, i - 1))).cast("long").alias("n_stutters"),
        )

    split = docs.withColumn("_words", let(words("text"), measure))
    split = split.withColumn("_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))))
    stats = [F.col("_words")[c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "n_stutters")]
    stats += [
        F.col("_lines").cast("long").alias("n_dup_lines"),
        _removed(text, r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        _removed(text, r"\p{Lu}+").cast("long").alias("n_capitals"),
        _removed(text, r"[!?]+").cast("long").alias("n_exclaims"),
    ]
    # Exploding a single value keeps Spark from computing it again in every filter.
    return split.select("*", F.explode(F.array(F.struct(*stats))).alias("_stats")).drop("_words", "_lines")


def features() -> dict[str, Column]:
    """What the rules look at, from ``_stats``; sizes do not matter, shares do."""
    s = F.col("_stats")
    per_word = F.greatest(s["n_words"], F.lit(1))
    return {
        "symbols": s["n_symbols"] / per_word,
        "capitals": s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1)),
        "exclaims": s["n_exclaims"] / per_word,
        "stutters": s["n_stutters"] / per_word,
        "repeated": s["n_repeat_words"] / per_word,
        "duplicate_lines": s["n_dup_lines"] / per_word,
    }


def fails_base() -> Column:
    """Too short, or too much of the text said twice."""
    s = F.col("_stats")
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])


@dataclass(frozen=True)
class Condition:
    """A threshold on a feature: at least ``cut``, or less."""

    feature: str
    at_least: bool
    cut: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value >= self.cut if self.at_least else value < self.cut


def _gain(bad: np.ndarray, good: np.ndarray, bad_before: float, good_before: float) -> np.ndarray:
    """Information gained about the bad documents that stay covered."""
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = bad * (np.log2(bad / (bad + good)) - np.log2(bad_before / (bad_before + good_before)))
    return np.where(bad > 0, gain, -1.0)


def _tests(values: np.ndarray, bad: np.ndarray, among: np.ndarray, names: list[str]) -> list[tuple[Condition, np.ndarray]]:
    """Thresholds at even ranks of the rows in play, with the rows they cover."""
    tests = []
    for k, name in enumerate(names):
        column = values[:, k]
        groups = [column[among & side] for side in (bad, ~bad)]
        for cut in np.unique(np.concatenate([np.quantile(g, np.linspace(0, 1, CUTS)) for g in groups if len(g)])):
            tests.append((Condition(name, True, float(cut)), column >= cut))
            tests.append((Condition(name, False, float(cut)), column < cut))
    return tests


def learn_rules(values: np.ndarray, bad: np.ndarray, names: list[str]) -> list[list[Condition]]:
    """Ordered conjunctions that cover bad rows of ``values``.

    Every third row is kept for pruning. Deterministic for rows in a fixed order;
    rows of a single class give no rules.
    """
    checking = np.arange(len(bad)) % 3 == 2
    open_rows, rules = np.ones(len(bad), bool), []
    while (open_rows & bad & ~checking).sum() >= MIN_COVERED:
        tests = _tests(values, bad, open_rows, names)
        covers = np.array([t[1] for t in tests])
        covered, chosen = open_rows.copy(), []
        while (covered & ~bad & ~checking).any():
            now = covered & ~checking
            hit_bad, hit_good = (covers & (now & bad)).sum(1), (covers & (now & ~bad)).sum(1)
            gain = _gain(hit_bad, hit_good, (now & bad).sum(), (now & ~bad).sum())
            best = int(gain.argmax())
            if gain[best] <= 0:
                break
            chosen.append(best)
            covered &= covers[best]
        worth = []
        for n in range(1, len(chosen) + 1):
            seen = open_rows & checking & covers[chosen[:n]].all(0)
            right, wrong = (seen & bad).sum(), (seen & ~bad).sum()
            worth.append(((right - wrong) / max(right + wrong, 1), right / max(right + wrong, 1), n))
        # The best score wins, with the fewest conditions among equals.
        if not worth or (top := max(worth, key=lambda w: (w[0], -w[2])))[1] < PRECISION:
            break
        chosen = chosen[: top[2]]
        covered = open_rows & covers[chosen].all(0)
        if (covered & ~bad).sum() > (1 - PRECISION) * covered.sum():
            break
        rules.append([tests[i][0] for i in chosen])
        open_rows &= ~covered
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> list[list[Condition]]:
    """Learns from the documents that ``labels`` gives a ``quality`` of 0 or 1.

    At most ``documents`` of them are used, chosen by a hash of their id. An id
    with several labels counts as bad if any says so. Documents that already fail
    the base rules teach nothing.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id")
    known = known.agg(F.min("quality").alias("_quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    chosen = docs.select("doc_id", "text").join(broadcast_if_small(known), "doc_id")
    measured = with_statistics(chosen).where(~fails_base())
    names = list(features())
    rows = measured.select("doc_id", "_quality", *[c.alias(n) for n, c in features().items()])
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", *names).limit(documents).collect()
    values = np.array([[r[n] for n in names] for r in rows], float).reshape(len(rows), len(names))
    return learn_rules(values, np.array([r["_quality"] == 0 for r in rows], bool), names)


def rejects(rules: list[list[Condition]]) -> Column:
    """The decision list as one conditional expression over ``_stats``."""
    verdict = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        verdict = verdict.when(test, F.lit(True))
    return verdict.otherwise(F.lit(False))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's counts, whether it fails the base rules, and the verdict.

    One row per input row. A NULL text has no words and fails. Without usable
    labels only the base rules decide.
    """
    judged = with_statistics(docs.select("doc_id", "text"))
    counts = [F.col("_stats")[c].alias(c) for c in COUNTS]
    kept = ~fails_base() & ~rejects(fit_rules(docs, labels))
    return judged.select("doc_id", *counts, fails_base().alias("base_failed"), kept.alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rules and the learned ones, unchanged."""
    verdict = ~fails_base() & ~rejects(fit_rules(docs, labels))
    return with_statistics(docs).where(verdict).select(docs.columns)
