"""Vocabularies, whitening and fingerprints against plain versions on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import divergence
from fleetlens.llm.exact_spectrum import combined, polynomial_modulo, primes_for, top_components
from fleetlens.llm.fingerprints import as_text, likeness, with_fingerprint
from fleetlens.llm.whitening import whiten

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def differences(rows, least):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang, having in documents.items():
        kept = [t for t, n in having.items() if n >= least]
        sources = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            own = shares(count)
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), s.encode()) for s, c in sources.items() if s != source for other in [shares(c)]]
            terms = [(whole[t] - own[t], t.encode()) for t in kept if count[t] and own[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                found |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


@pytest.fixture(scope="module")
def sourced():
    """Made-up texts with terms of all lengths, in groups of very unlike sizes."""
    choose = np.random.default_rng(4)
    terms = ["car", "Car", "é", "Éa", "eightlet", "ninechars", "sixteenletterswo", "seventeenlettersx", "y" * 40, "z" * 300, "漢字", "a\x00b"]
    terms += [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(8) for j in range(26)]
    rows = []
    for i in range(900):
        lang, source = ("en", "hub") if i % 3 == 0 else (["en", "de", None, ""][i % 4], [None, "", "a", "b", "é"][i % 5])
        weights = np.arange(1, len(terms) + 1) ** (-1.0 if source == "hub" else -0.4)
        rows.append((" ".join(choose.choice(terms, choose.integers(0, 60), p=weights / weights.sum())), lang, source))
    return [*rows, (None, "en", "mute"), ("", "xx", "lone"), ("1 2 3", "xx", "other")]


def test_source_vocabularies_match_plain_counts(spark, sourced, monkeypatch):
    docs = spark.createDataFrame([(*row, "clash", 1) for row in sourced], "text string, lang string, source string, term string, n int").repartition(5)
    want = differences(sourced, divergence.LEAST_DOCUMENTS)
    assert any(part == "term" for _, _, part, *_ in want)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == want
    # Sources and terms dealt to many tasks.
    monkeypatch.setattr(divergence, "_TILE", 2)
    monkeypatch.setattr(divergence, "_TERMS", 20)
    monkeypatch.setattr(divergence, "_SLICE", 3000)
    rows = divergence.source_divergence(docs).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_polynomial_is_exact():
    matrix = np.array([[4, 1, 0, 2], [1, 3, 5, 0], [0, 5, 9, 1], [2, 0, 1, 7]])
    primes = primes_for(10**9)
    coefficients = combined({p: polynomial_modulo(matrix, p).tolist() for p in primes})
    assert coefficients == [round(x) for x in np.poly(matrix)[::-1]]
    # A reducible matrix with a double root and one that is 0.
    values, vectors = top_components(np.array([[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]], object), 4)
    assert values == [3, 3, 1]
    assert np.abs(vectors.T @ vectors - np.eye(3)).max() < 1e-12


def test_whitened_vectors_have_unit_covariance(spark):
    choose = np.random.default_rng(9)
    made = choose.normal(size=(400, 20)) * np.linspace(3, 0.2, 20)
    rows = [(i, v.tolist(), "x") for i, v in enumerate([*made, *made[:150], *[made[0]] * 200])]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0] * 19]
    schema = "vec_id long, embedding array<double>, steps string"
    vectors = spark.createDataFrame([*rows, *[(-1 - i, v, None) for i, v in enumerate(odd)]], schema).repartition(4)
    got = whiten(vectors).toPandas().sort_values(["vec_id", "component"])
    assert got.vec_id.unique().tolist() == [r[0] for r in rows] and len(got) == 16 * len(rows)

    steps = np.floor(64 * np.array([r[1] for r in rows])).astype(int)
    fit = np.unique(steps, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (steps - fit.mean(0)) @ axes[:, :16] / np.sqrt(values[:16])
    white = got.whitened.to_numpy().reshape(-1, 16)
    assert np.abs(white * np.sign((white * want).sum(0)) - want).max() < 1e-8
    assert got.n.unique().tolist() == [400]
    assert got.deviation.tolist() == np.repeat(((400 * steps - fit.sum(0)) ** 2).sum(1), 16).tolist()
    assert np.allclose(got.explained[:16], values[:16] / values.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-9


def test_vectors_without_spread_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema)).collect() == []


def test_fingerprints_estimate_common_shingles(spark):
    """Made-up texts from short to very long, each beside an edited copy."""
    choose = np.random.default_rng(2)
    rows = []
    for i, size in enumerate([5, 9, 30, 100, 300, 1000, 3000, 50_000] * 6):
        words = [f"w{x}" for x in choose.integers(0, 10**6, size)]
        cut = size * (i % 5) // 5
        rows.append((i, " ".join(words), " ".join(words[cut:]) or "w"))
    odd = [(None, ""), ("One two", "one\t TWO "), ("a " * 90, "a " * 50), (" \n", None), ("é", "ü")]
    pairs = spark.createDataFrame([*rows, *[(-1 - i, a, b) for i, (a, b) in enumerate(odd)]], "id long, a string, b string")
    prints = with_fingerprint(with_fingerprint(pairs, "a", "pa"), "b", "pb")
    got = {r.id: r for r in prints.select("id", "pa", "pb", as_text(F.col("pa")).alias("hex"), likeness(F.col("pa"), F.col("pb")).alias("near")).collect()}
    assert all(len(r.hex) == 256 for r in got.values())

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    errors = []
    for i, a, b in rows:
        x, y = shingles(a), shingles(b)
        errors.append(got[i].near - len(x & y) / len(x | y))
        assert (got[i].pa == got[i].pb) == (a == b)
    assert max(map(abs, errors)) < 0.2 and abs(mean(errors)) < 0.02
    assert [got[-1 - i].near == 1 for i in range(len(odd))] == [True, True, True, True, False]
    assert with_fingerprint(pairs.limit(0), "a", "pa").collect() == []
