"""Corpus stages on rows without an id and on repeated rows; all texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_rows_are_judged_themselves(spark, tmp_path):
    choose = random.Random(1)
    good = [" ".join(choose.choices(["river", "stone", "bridge", "water", "valley", "road"], k=40)) for _ in range(40)]
    bad = [" ".join(choose.choices(["WIN", "$$$", "click", "free", "cash", "!!!"], k=40)) for _ in range(40)]
    labels = [(i, int(i < 40), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [*enumerate(good + bad), (None, good[0]), (None, bad[0]), (3, good[3])]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], SCHEMA)
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted([*good, good[0], good[3]])
    single = corpus_pipeline.keep_one_of_each(spark, kept, str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in single.collect()) == list(enumerate(good))


def test_all_stages_take_effect(spark, tmp_path):
    """Made-up texts: one copies a test question, one holds an invented credential; columns clash with working ones."""
    choose = random.Random(2)
    words = ["".join(choose.choices("abcdefghij", k=6)) for _ in range(400)]
    plain = [" ".join(choose.choices(words, k=60)) for _ in range(6)]
    question = " ".join(choose.choices(words, k=20))
    secret = "AKIA" + "Q7" * 8
    texts = [*plain, f"{plain[0]} more", f"{question} {plain[1][:60]}", f"{plain[2][::-1]} {secret}", None, ""]
    docs = spark.createDataFrame(
        [(i, t, "en", "web", len(t or ""), 7, 8, 9, 10) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long, passages int, secrets int, row_no int, digest int",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == docs.columns
    kept = {r.doc_id: r for r in rows.collect()}
    assert sorted(kept) == [0, 1, 2, 3, 4, 5, 8, 9, 10]
    assert all((r.passages, r.secrets, r.row_no, r.digest) == (7, 8, 9, 10) for r in kept.values())
    assert secret not in kept[8].text and kept[8].n_chars == len(kept[8].text)
    assert all(kept[i].text == texts[i] for i in (0, 1, 2, 3, 4, 5, 9, 10))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(kept)
    assert len({p.sequence_id for p in pieces}) == 1
