"""Language identification by cross-parsing.

A text is parsed against sample text of each language: every phrase is the
longest stretch that also occurs in the sample. The language that needs the
fewest phrases, relative to what its own texts need, wins. Longest matches come from
a suffix automaton per language, stored as a dense table of states by symbols, so
that numpy parses many stretches of text in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.batches import in_small_batches
from meterflow.operators.joins import broadcast_if_small

UNDETERMINED = "und"
# The classifier is fitted on this many documents per language at most, and on
# this many characters of their text.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARACTERS = 30_000
# Labels learned at most, about 15 MB each.
MOST_LANGUAGES = 50
# Parts in which a language's texts are ranked.
SLICES = 64
# Texts are parsed in stretches of this length, side by side; together they
# cover the whole text.
STRETCH = 256
# A blank, the letters a to z, and the other letters dealt over the rest.
_SYMBOLS = 64
_RESTART = np.int32(1 << 30)


def _symbol_table() -> np.ndarray:
    """The symbol of every code point, upper case like lower case."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % (_SYMBOLS - 27)
    return table


_TABLE: np.ndarray | None = None


def symbols(text: str) -> np.ndarray:
    """The text as symbols; anything but letters is a blank, runs of it are one."""
    global _TABLE
    if _TABLE is None:
        _TABLE = _symbol_table()
    codes = _TABLE[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    return codes[keep]


def parse_table(sample: np.ndarray) -> np.ndarray:
    """The dense suffix automaton of a sample: next state by state and symbol.

    Where no match goes on, the entry restarts from the empty match and carries
    the flag that counts a phrase.
    """
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sample.tolist():
        state, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    table = np.full((len(steps), _SYMBOLS), -1, np.int32)
    for state, following in enumerate(steps):
        if following:
            table[state, list(following)] = list(following.values())
    first = np.where(table[0] < 0, 0, table[0])
    return np.where(table < 0, first | _RESTART, table)


def phrases(table: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """The number of phrases in each row of symbols; 255 stands for the end."""
    flat, state = table.ravel(), np.zeros(len(stretches), np.int32)
    count = np.ones(len(stretches), np.int32)
    for symbol in np.ascontiguousarray(stretches.T):
        inside = symbol < 255
        if not inside.all():
            # Rows are sorted by falling length, so those that go on come first.
            n = int(inside.sum())
            if not n:
                break
            state, symbol = state[:n], symbol[:n]
        following = flat[state * _SYMBOLS + symbol]
        count[: len(state)] += following >= _RESTART
        state = following & (_RESTART - 1)
    return count


def count_phrases(tables: list[np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Phrases of each text (rows) against each language (columns)."""
    parts = [-(-len(t) // STRETCH) for t in texts]
    owner = np.repeat(np.arange(len(texts)), parts)
    rows = np.full((len(owner), STRETCH), 255, np.uint8)
    lengths, at = np.empty(len(owner), np.int64), 0
    for text, n in zip(texts, parts, strict=True):
        if n:
            rows[at : at + n].reshape(-1)[: len(text)] = text
            lengths[at : at + n] = STRETCH
            lengths[at + n - 1] = len(text) - STRETCH * (n - 1)
            at += n
    order = np.argsort(-lengths, kind="stable")
    out = np.zeros((len(texts), len(tables)))
    for k, table in enumerate(tables):
        out[:, k] = np.bincount(owner[order], phrases(table, rows[order]), len(texts))
    return out


class LanguageModel:
    """Parse tables per language, with the phrases per symbol that texts of the
    language need on average."""

    def __init__(self, samples: dict[str, list[str]], characters: int = SAMPLE_CHARACTERS):
        self.languages, self.tables, usual = [], [], []
        for language, texts in sorted(samples.items()):
            coded = [symbols(t) for t in texts]
            learn, held = coded[::2], coded[1::2] or coded
            table = parse_table(_spread(learn, characters))
            held = [_spread(held, characters)]
            if len(held[0]):
                self.languages.append(language)
                self.tables.append(table)
                usual.append(count_phrases([table], held)[0, 0] / len(held[0]))
        self.usual = np.array(usual)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and the confidence in it from 0 to 1."""
        coded = [symbols(t or "") for t in texts]
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        size = np.array([max(len(c), 1) for c in coded])[:, None]
        need = count_phrases(self.tables, coded) / size / self.usual
        best = need.argmin(axis=1)
        # Phrases cost code length, so languages weigh in by the power of two.
        odds = np.exp2(-np.clip((need - need.min(axis=1, keepdims=True)) * np.minimum(size, 200) / 8, 0, 60))
        score = 1 / odds.sum(axis=1)
        known = [bool(c.any()) for c in coded]
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        return names, np.where(known, score, 0.0).tolist()


def _spread(texts: list[np.ndarray], characters: int) -> np.ndarray:
    """The same share of every text, ``characters`` in all at most."""
    share = max(characters // max(len(texts), 1), 1)
    parts = [t[:share] for t in texts]
    return np.concatenate(parts)[:characters] if parts else np.zeros(0, np.uint8)


def is_held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_language_model(
    labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS, languages: int = MOST_LANGUAGES
) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of a bounded sample per language.

    Rows without a language or text teach nothing. The sample is the same for
    the same rows, whatever their order or partitioning. Of more than ``languages``
    labels, those with the most rows are learned, which bounds the model.
    """
    rows = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    rows = rows.where(F.col("lang").isin([r.lang for r in counts.collect()]))
    rows = rows.select("lang", F.xxhash64("text").alias("rank"), "text")
    # Texts are chosen by their hash alone, then read; copies count once. The first of
    # every slice are ranked before the first of all, so no task ranks a whole language.
    chosen = rows.select("lang", "rank").distinct().withColumn("slice", F.pmod("rank", F.lit(SLICES)))
    for group in (["lang", "slice"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("rank"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= documents)
    chosen = broadcast_if_small(chosen.select("lang", "rank"))
    sample = rows.join(chosen, ["lang", "rank"], "left_semi")
    sample = sample.groupBy("lang", "rank").agg(F.min(F.substring("text", 1, characters)).alias("text"))
    sample = sample.orderBy("lang", "rank").collect()
    texts: dict[str, list[str]] = {}
    for row in sample:
        texts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel(texts, characters)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score`` added.

    A text that is NULL or has no letter gets 'und' and a score of 0. Whole texts
    are parsed. Input columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            parts = [own.predict(texts.iloc[i : i + 500].tolist()) for i in range(0, len(texts), 500)]
            yield pd.DataFrame({"lang": [x for p in parts for x in p[0]], "score": [x for p in parts for x in p[1]]})

    kept = in_small_batches(docs).drop("lang_pred", "score").withColumn("_language", predict("text"))
    return kept.select("*", F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score")).drop("_language")
