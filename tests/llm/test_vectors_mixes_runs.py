"""Whitening, source mixes and periodic runs against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import jobs, mixing, repetition, whitening
from meterflow.llm.bidiagonal import right_singular

# ------------------------------------------------------------------ whitening

DICE = np.random.default_rng(1)
MATRICES = {
    "one entry": np.ones((1, 1)),
    "random": DICE.normal(size=(40, 40)),
    "equal values": np.linalg.qr(DICE.normal(size=(8, 8)))[0] * [3, 3, 3, 2, 2, 1, 0, 0],
    "identity": np.eye(6),
    "falling steeply": np.linalg.qr(DICE.normal(size=(100, 20)) * 10.0 ** -np.arange(20), mode="r"),
    "nearly equal pairs": np.diag(np.abs(np.arange(-10.0, 11)) + 1) + np.diag(np.ones(20), 1),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_vectors(name):
    matrix = MATRICES[name]
    count = np.linalg.matrix_rank(matrix)
    values, vectors = right_singular(matrix, count)
    assert np.allclose(values, np.linalg.svd(matrix, compute_uv=False)[:count] ** 2, rtol=1e-9, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-12 * values[0])


def test_whitened_embeddings_equal_a_plain_fit(spark):
    rows = [(i, v) for i, v in enumerate((DICE.normal(size=(300, 7)) * [5, 4, 3, 2, 1, 1, 1]).tolist())]
    odd = [(300, None), (301, [None] + [0.0] * 6), (302, [math.nan] * 7), (303, [-math.inf] * 7), (None, rows[0][1])]
    rows += rows[:1] * 50
    table = spark.createDataFrame([(*r, "x", 0) for r in rows + odd], "vec_id long, embedding array<float>, x string, n int").repartition(5)
    got = whitening.whiten_embeddings(table).collect()
    assert Counter(r.vec_id for r in got) == Counter([r[0] for r in rows] + [None])
    grid = np.floor(np.array([v for _, v in rows[:300]], np.float32).astype(float) * 256)
    variance, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    white = ((grid - grid.mean(0)) @ directions / np.sqrt(variance))[:, :-5:-1]
    found = np.array([next(r.whitened for r in got if r.vec_id == i) for i in range(300)])
    assert np.allclose(np.abs((found * white).mean(0)), 1) and np.allclose(np.abs(found), np.abs(white))
    assert {r.n for r in got} == {300} and got[0].identity_error < 1e-12
    assert np.allclose(got[0].explained, variance[:-5:-1] / variance.sum())


def test_whitening_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whitening.whiten_embeddings(table).collect()] == [[], []]
    assert whitening.whiten_embeddings(table.limit(0)).count() == 0


# ------------------------------------------------------------------ mixes


def test_sources_get_their_targets(spark):
    dice = random.Random(2)
    sizes = {"a": 40, "b": 3000, "c": 500, "d": 2000, None: 900, "e": 0}
    docs, number = [], 0
    for source, total in sizes.items():
        while total > 0:
            size = min(dice.randint(1, 30), total)
            docs.append((number, " ".join("w" * size), source))
            number, total = number + 1, total - size
    docs += [(-1, None, "e"), (-2, "", "a"), (None, "x", "b")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    plan = mixing.plan_mix(table).collect()
    assert len(plan) == len(docs)
    # Weights 5, 2, 1, 5, 2, 1 by name; a, c and d can't take their shares.
    sizes["b"] += 1
    weights, targets, left, free = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1] * 2)), {}, sum(sizes.values()), set(sizes)
    while full := [s for s in free if left * weights[s] / sum(weights[f] for f in free) > 3 * sizes[s]]:
        targets |= {s: 3 * sizes[s] for s in full}
        free -= set(full)
        left = sum(sizes.values()) - sum(targets.values())
    targets |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    taken = Counter()
    for row in plan:
        assert row.target == pytest.approx(targets[row.source]) and row.source_size == sizes[row.source] and 0 <= row.copies <= 3
        taken[row.source] += row.copies * row.size
    assert all(abs(taken[s] - targets[s]) <= 15 for s in sizes)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(table.repartition(7)).collect()))
    order = mixing.mixed_order(mixing.plan_mix(table)).collect()
    assert len(order) == sum(r.copies for r in plan) and [r.finish for r in order] == sorted(r.finish for r in order)


def test_mix_of_odd_rows(odd_documents):
    rows = mixing.plan_mix(odd_documents).collect()
    assert len(rows) == 9 and {r.copies for r in rows if r.doc_id in (2, 3, 4)} == {0}
    assert mixing.plan_mix(odd_documents.limit(0)).count() == 0


# ------------------------------------------------------------------ periodic runs


def _plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + (end == start)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    dice = random.Random(3)
    for _ in range(400):
        n, letters = dice.randint(0, 300), dice.choice([1, 2, 3, 50])
        words = [dice.randint(1, letters) for _ in range(n)]
        for _ in range(dice.randint(0, 4) if n else 0):
            start = dice.randrange(n)
            period = dice.randint(1, (n - start) // 3 + 1)
            for i in range(start + period, dice.randint(start, n)):
                words[i] = words[i - period]
        assert list(map(tuple, repetition.find_runs(np.array(words, int)).tolist())) == _plain_runs(words)


def test_large_grids_are_searched_in_portions(monkeypatch):
    words = np.array([1, 2, 3] * 60 + list(range(4, 100)))
    whole = repetition.find_runs(words).tolist()
    monkeypatch.setattr(repetition, "_PAIRS", 50)
    assert repetition.find_runs(words).tolist() == whole == [[0, 180, 3]]


def test_texts_without_a_repeated_passage_need_no_index(monkeypatch):
    monkeypatch.setattr(repetition, "Extensions", None)
    phrases = [word for i in range(100) for word in (*range(1, 8), 8 + i)]
    assert repetition.find_runs(np.array(phrases)).tolist() == []


def test_only_ascii_white_space_separates_words(spark):
    text = "\t".join(["a\u00a0b\x1cc", "\u2003", "d\x85"] * 10) + "\v\f e"
    docs = spark.createDataFrame([(1, text), (None, text), (2, None)], "doc_id long, text string")
    found = repetition.find_repetition(docs).collect()
    run = (0, 30, 3)
    assert [(r.doc_id, [tuple(x) for x in r.runs]) for r in found] == [(1, [run]), (None, [run]), (2, [])]
    assert [r.collapsed for r in found] == ["a\u00a0b\x1cc \u2003 d\x85 e"] * 2 + [""]


def test_repeated_passages_of_odd_rows(odd_documents, spark):
    rows = {r.doc_id: r for r in jobs.repeated_passages(odd_documents).collect()}
    assert (rows[5].n_runs, rows[5].start, rows[5].length, rows[5].period, rows[5].exponent_milli) == (1, 0, 60_000, 1, 60_000_000)
    assert rows[5].collapsed_sha256 == hashlib.sha256(b"wort").hexdigest()
    assert rows[5].runs_sha256 == hashlib.sha256(b"0,60000,1\n").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert rows[2][1:] == (0, None, None, None, None, nothing, nothing)
    assert jobs.repeated_passages(odd_documents.limit(0)).count() == 0
