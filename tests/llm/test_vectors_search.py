"""Whitening, near-duplicate vectors and ranked search against plain calculations on made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from pixelrail.llm import ranked_search, vector_dedup, whitening


def test_whitening_agrees_with_a_full_decomposition(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(700, 40)) @ rng.normal(size=(40, 40)) * 9).astype(int) + 1_000_000
    x[200:450] = x[3]  # a third of all rows are one vector, which counts once
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [(900, None, "a"), (901, [1] * 39 + [None], "a"), (902, [5], "a"), (None, x[0].tolist(), "a")]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, n string"), k=16).toPandas()
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(found) == 701 * 16 and set(found["n"]) == {n} and found["vec_id"].isna().sum() == 16
    own = found.dropna().sort_values(["vec_id", "component"])
    got = own["whitened"].to_numpy().reshape(700, 16)
    want = (x - sums / n) @ axes / np.sqrt(values)
    np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-10)
    np.testing.assert_allclose(own["explained"].to_numpy().reshape(700, 16)[0], values / (centred**2).sum() * n, rtol=1e-12)
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-10
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums, strict=True)) for v in x]
    assert [int(d) for d in own["deviation"].to_numpy().reshape(700, 16)[:, 0]] == exact


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, []), (2, [])], [(1, [7, 7]), (2, [7, 7])]])
def test_whitening_without_variance_gives_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).count() == 0


def test_whitening_drops_components_without_variance(spark):
    rows = [(i, [i, 2 * i, 5]) for i in range(9)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).toPandas()
    assert len(found) == 9 and np.allclose(found["explained"], 1) and math.isclose(found["whitened"].std(ddof=0), 1)


def test_eigenpairs_survive_restarts_of_the_subspace():
    rng = np.random.default_rng(3)
    c = rng.normal(size=(900, 150)) * np.linspace(2, 0.5, 150)
    matrix = c.T @ c / 900
    values, vectors = whitening.leading_eigenpairs(lambda m: matrix @ m, 150, 6)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:6], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13


def brute_links(x, cosine):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    while True:
        new = np.minimum(group, np.where(linked, group, len(x)).min(axis=1))
        if (new == group).all():
            return linked.sum(axis=1), group
        group = new


@pytest.mark.parametrize("cell_rows,block_rows", [(16_384, 8_192), (40, 30)])
def test_near_duplicate_vectors_are_those_of_all_pairs(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 6))
    x[100:400] = x[5] + rng.normal(size=(300, 6)) * 0.08  # a dense group
    x[400:440] = x[6] * 3
    x[440:480] = x[7] + np.linspace(0, 1.5, 40)[:, None] * x[8]  # a chain
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1001, [0.0] * 6, 1), (1002, [float("nan")] * 6, 1), (1003, [None] * 6, 1), (1004, [], 1), (1005, [1.0], 1), (None, None, 1)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, key int").repartition(5)).collect()
    links, group = brute_links(x, 0.95)
    got = {r.vec_id: tuple(r)[1:] for r in found}
    assert len(found) == len(got) == 907
    assert all(got[i] == (links[i], group[i], group[i] == i) for i in range(900))
    assert all(got[i] == (0, i, True) for i in [*range(1000, 1006), None])


def test_of_repeated_rows_one_vector_stays(spark):
    rows = spark.createDataFrame([(4, [1.0, 2.0])] * 3 + [(None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = vector_dedup.near_duplicate_vectors(rows).collect()
    assert [(r.n_links, r.component_id) for r in found] == [(3, 4)] * 4 and sum(r.kept for r in found) == 1
    assert vector_dedup.near_duplicate_vectors(rows.where("false")).count() == 0


def brute_ranks(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(terms(t))) for i, t in docs]
    filled = [c for _, c in counts if c]
    n, total = len(filled), sum(c.total() for c in filled)
    df = Counter(t for c in filled for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 25 + (75 * c.total() * n) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("index_bytes", [16 << 20, 300])
def test_ranked_search_is_that_of_every_pair(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(ranked_search, "INDEX_BYTES", index_bytes)
    rng = np.random.default_rng(5)
    words = ["Abc", "abc", "x1", "ÄB", "äb", "日本", "fox", "the", "quick", "Z_y", "a-b", "don't", " ", "\x7f", *map(str, range(60))]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 60)))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(40)] + [(400, None), (401, ""), (402, " ,.; "), (None, "fox"), (403, "word " * 20_000 + "fox")]
    items = [(i, " ".join(rng.choice(words, 9))) for i in range(12)] + [(20, None), (21, ""), (22, "unseen"), (23, "fox fox the"), (24, docs[7][1])]
    found = ranked_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(brute_ranks(docs, items, 10))


def test_ranked_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.where("false"), items).count() == 0
    assert ranked_search.best_documents(docs, items.where("false")).count() == 0
