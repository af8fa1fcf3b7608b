"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import (
    contamination,
    near_duplicates,
    packing,
    quality,
    repeats,
    secrets,
    sharding,
    token_counts,
    url_lists,
    vectors,
)
from fleetlens.llm.scratch import Scratch
from fleetlens.llm.tokens import rank_encoding, token_count, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, spans string, node string, label string, size int"


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(5)
    words = ["the", "Car", "car", "rent", "é", "x1", "a-b", "of", "%%"]
    made = [" ".join(choose.choice(words) for _ in range(choose.randint(0, 70))) for _ in range(60)]
    long = " ".join(f"w{i % 977}" for i in range(30_000))
    edited = long.replace("w5 ", "W5 ").replace("w976", "w3", 1)
    return [*made, made[7], made[7], None, "", " \n", "one", "One", "a " * 90, long, edited]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", None, "n", "l", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def smallest_reachable(count, links):
    label = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_shards_are_even_and_gapless(spark, docs, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 8 for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    even = sharding.shard_by_size(
        spark.range(3000).select(F.lit(1).cast("long").alias("key"), F.xxhash64("id").alias("tie"), F.lit(10).cast("long").alias("size")),
        6,
        Scratch(spark, "test"),
    )
    sizes = [r["count"] for r in even.groupBy("shard").count().collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 1


def test_repeated_passages_go(docs, texts):
    for window in (12, 35):
        split = [(t or "").encode().split() for t in texts]
        seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
        for row in repeats.remove_repeats(docs, window).collect():
            words = split[row.doc_id]
            hit = {j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for j in range(i, i + window)}
            kept = b" ".join(w for i, w in enumerate(words) if i not in hit).decode()
            assert (row.n_words, row.n_removed, row.kept) == (len(words), len(hit), kept)


def test_passage_in_many_texts_is_not_searched_in_one_task(spark, monkeypatch):
    """Made-up texts that share a passage, some of them also a word before or after it."""
    passage = [f"p{i}" for i in range(20)]
    split = [[f"a{i}", f"b{i % 40}", *passage, f"c{i % 50}", *(f"d{i}-{j}" for j in range(12))] for i in range(300)]
    split += [split[0], passage * 3]
    search = repeats._search

    def bounded(group, window):
        if sum(len(words) // 4 for words in group.column("words").to_pylist()) > 2500:
            raise MemoryError("too many words in one task")
        return search(group, window)

    monkeypatch.setattr(repeats, "_search", bounded)
    monkeypatch.setattr(repeats, "SHARD_WORDS", 1000)
    df = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(split)], "doc_id long, text string")
    seen = Counter(tuple(w[i : i + 12]) for w in split for i in range(len(w) - 11))
    for row in repeats.remove_repeats(df, 12).collect():
        words = split[row.doc_id]
        hit = {j for i in range(len(words) - 11) if seen[tuple(words[i : i + 12])] > 1 for j in range(i, i + 12)}
        assert (row.n_removed, row.kept) == (len(hit), " ".join(w for i, w in enumerate(words) if i not in hit))


def test_near_duplicates_match_all_pairs(docs, texts):
    for size in (2, 5):
        sets = []
        for text in texts:
            words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
            sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
        links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        rows = near_duplicates.near_duplicate_groups(docs, size).collect()
        assert {r.doc_id: r.n_shingles for r in rows} == dict(enumerate(map(len, sets)))
        assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(smallest_reachable(len(sets), links)))


def test_large_buckets_are_compared_in_blocks(spark):
    """Many texts share most words, and only some pairs of them are close enough."""
    shared = " ".join(f"c{i}" for i in range(60))
    made = [f"{shared} " + " ".join(f"u{i // 2}x{j}" for j in range(12)) + f" z{i}" for i in range(80)]
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), 1).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i // 2 * 2 for i in range(80)}


def test_vector_links_match_all_pairs(spark):
    noise = np.random.default_rng(3)
    centres = noise.normal(size=(30, 16))
    rows = np.concatenate([centres[i % 30] + noise.normal(size=(1, 16)) * 0.25 for i in range(1500)]).tolist()
    rows[1] = rows[0]
    rows += [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3, []]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(df).collect()}
    unit = np.array(rows[:1500]) / np.linalg.norm(np.array(rows[:1500]), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9) & ~np.eye(1500, dtype=bool)
    counts = np.array([found[i][0] for i in range(1500)])
    assert (counts == close.sum(axis=1)).all()
    assert all(found[i] == (0, i) for i in range(1500, len(rows)))


def test_vector_group_over_many_lists_keeps_all_links(spark):
    noise = np.random.default_rng(4).normal(size=(12_000, 16))
    noise[:, 0] = 0
    rows = 0.2 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    rows[:, 0] = 1  # at most 23 degrees between any two
    df = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = vectors.near_duplicate_vectors(df).groupBy("n_links", "component_id").count().collect()
    assert [tuple(r) for r in found] == [(11_999, 0, 12_000)]


def test_benchmark_words_match_brute_force(spark, docs, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(1, " ".join(words(texts[3])[2:30])), (2, "ONE"), (3, None), (4, "..."), (5, "rent of")]
    found = contamination.find_passages(docs, spark.createDataFrame(items, "item_id int, text string"))
    for row in found.select("doc_id", "passages", contamination.covered_words(F.col("passages")).alias("hit")).collect():
        own, hit, ids = words(texts[row.doc_id]), set(), set()
        for name, text in items:
            item = words(text)
            size = min(13, len(item))
            for pattern in {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else ():
                for i in range(len(own) - size + 1):
                    if tuple(own[i : i + size]) == pattern:
                        hit |= set(range(i, i + size))
                        ids.add(str(name))
        assert (row.passages.n_words, row.hit, row.passages["items"]) == (len(own), len(hit), sorted(ids))


def test_secrets_match_expressions(spark):
    """The credentials are made up for the test."""
    choose = random.Random(3)
    parts = ["password", "TOKEN", "api_key", "=", " ", ":", "'", '"', "AKIA", "ABC123XYZ", "0af", "deadbeef", "é", "\n", ",", "x"]
    made = ["".join(choose.choice(parts) for _ in range(choose.randint(0, 40))) for _ in range(3000)]
    scanner = secrets.Scanner(secrets.RULES[:3])
    for text, spans in zip(made, scanner.scan([t.encode() for t in made]), strict=True):
        expected = []
        for number, rule in enumerate(secrets.RULES[:3]):
            for match in re.finditer(rule.pattern, text, re.I | re.A if rule.any_case else re.A):
                if not rule.least or len(match[2]) >= rule.least:
                    expected.append((match.start(), match.end(), number))
        assert spans == sorted(expected)
    df = spark.createDataFrame([(1, "é token=abcdef12, ok"), (2, None), (3, "")], "doc_id int, text string")
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(secrets.find_secrets(df)).collect()}
    assert clean == {1: "é [assign], ok", 2: None, 3: ""}


def test_breeding_beats_best_fit():
    """Ten sequences fill exactly, which longest-first best fit misses."""
    lengths = [44, 31, 25] * 6 + [50, 26, 24] * 4
    packing_found, _ = packing.breed(lengths, 100, generations=300)
    assert sorted(p for s in packing_found.sequences for p in s) == list(range(len(lengths)))
    assert all(sum(lengths[p] for p in s) <= 100 for s in packing_found.sequences)
    first = packing.Packing(100).place(sorted(range(len(lengths)), key=lambda i: -lengths[i]), lengths)
    assert len(packing_found.sequences) <= len(first.sequences)


def test_well_packed_islands_send_guests(spark, monkeypatch):
    packed = packing._packed

    def noted(group, capacity, guests, seed):
        assert sorted(map(sorted, guests)) == [[3, 7], [4, 6]]
        return packed(group, capacity, guests, seed)

    monkeypatch.setattr(packing, "_packed", noted)
    rows = [(0, 6, 0, 0, 0, 0, True), (1, 4, 0, 0, 6, 0, True), (2, 7, 0, 1, 0, 0, True), (3, 3, 0, 1, 7, 0, True)]
    rows += [(4, 6, 1, 0, 0, 4, False), (5, 4, 1, 1, 0, 6, False)]
    again = packing._migrate(spark.createDataFrame(rows, packing._PACKED), 2, 10, 1).collect()
    assert sorted((r.piece_no, r.island, r.sequence) for r in again) == [(4, 1, 0), (5, 1, 0)]


def test_packed_pieces_cover_all_ids(spark, docs):
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), capacity=256)
    rows = packing.pack_documents(pieces, Scratch(spark, "test"), 256).toPandas()
    assert (rows.ids.map(len) == 4 * rows.length).all()
    ordered = rows.sort_values(["sequence_id", "offset"])
    before = ordered.groupby("sequence_id").length.cumsum() - ordered.length
    assert (before == ordered.offset).all() and ordered.groupby("sequence_id").length.sum().max() <= 256
    assert rows.sequence_id.nunique() <= math.ceil(rows.length.sum() / 256) + 1


def test_token_counts_at_every_limit(docs, texts):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    lengths = [len(rank_encoding(path).encode_ordinary(t or "")) for t in texts]
    rows = token_counts.counts_by_limit(token_counts.length_histogram(docs, path)).collect()
    assert {r.length: r.n_docs for r in rows} == Counter(lengths)
    for r in rows:
        assert r.tokens_kept == sum(min(n, r.length) for n in lengths)
        assert r.docs_over == sum(n > r.length for n in lengths)


def test_long_blank_runs_are_counted(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding = rank_encoding(path)
    for blank in (" " * 20_000, "\n" * 20_001, " \t\u3000\r\n" * 5_000):
        for text in (f"a{blank}b", f"{blank}'s", f"x {blank}", f"{blank}", f"!{blank}7{blank}é{blank}"):
            assert token_count(encoding, text) == len(encoding.encode_ordinary(text))
    rows = [("a" + " " * 2_000_000 + "b",), ("a b",)]
    found = token_counts.length_histogram(spark.createDataFrame(rows, "text string"), path).collect()
    pieces = len(encoding._encode_single_piece(" " * 1_999_999))
    assert {(r.length, r.n_docs) for r in found} == {(pieces + 2, 1), (2, 1)}


def test_lists_hold_from_their_date(spark):
    entries = spark.sql(
        "SELECT * FROM VALUES ('bad.example', timestamp'2024-01-10', 'block'), ('BAD.example.', timestamp'2024-02-10', 'allow'),"
        " ('www.bad.example', timestamp'2024-03-01', 'review'), (NULL, timestamp'2024-01-01', 'block') AS t(domain, listed_at, action)"
    )
    captures = spark.sql(
        "SELECT * FROM VALUES (1, 'http://www.bad.example:80/x', timestamp'2024-01-09'), (2, 'HTTPS://u:p@WWW.bad.example/x', timestamp'2024-01-10'),"
        " (3, '//a.bad.example', timestamp'2024-02-10'), (4, 'http://www.bad.example', timestamp'2024-04-01'), (5, NULL, timestamp'2024-04-01'),"
        " (6, 'http://bad.example', NULL), (7, 'http://notbad.example', timestamp'2024-02-01') AS t(capture_id, url, fetched_at)"
    )
    found = {r.capture_id: r.action for r in url_lists.judge_captures(captures, entries).collect()}
    assert found == {1: None, 2: "block", 3: "allow", 4: "review", 5: None, 6: None, 7: None}


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    labels = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    scores = quality.score_documents(documents, labels.where("doc_id % 2 = 0"))
    held = {(r.good, r.accepted): r.n for r in scores.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("good", "accepted").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert held[True, True] >= 0.98 * (held[True, True] + held.get((True, False), 0))
    assert held.get((False, False), 0) > held.get((False, True), 0)


def test_one_insult_tells_in_long_texts():
    """The texts are made up for the test; a single word sets the bad ones apart."""
    choose = random.Random(11)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "en", "ir", "ost")]
    made = [[choose.choice(words) for _ in range(choose.randint(20, 900))] for _ in range(400)]
    good = [i % 4 > 0 for i in range(len(made))]
    for text, fine in zip(made, good, strict=True):
        if not fine:
            text[choose.randrange(len(text))] = choose.choice(["Scoundrel", "scoundrel,", "VILLAIN!"])
    texts = [" ".join(text) for text in made]
    evidence = quality.fit(texts[:200], good[:200]).evidence(pa.array([*texts[200:], None, ""]))
    assert ((evidence[:200] > 0) == np.array(good[200:])).mean() >= 0.98
    assert np.isfinite(evidence).all() and len(evidence) == 202


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    results = [
        sharding.shard_documents(none, 3),
        repeats.remove_repeats(none),
        near_duplicates.near_duplicate_groups(none),
        secrets.find_secrets(none),
        quality.score_documents(none, labels),
        packing.pack_documents(packing.token_pieces(none, tokenizer_file("word_bpe_49k.json")), Scratch(spark, "test")),
        vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
