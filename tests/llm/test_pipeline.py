"""Every stage of the corpus pipeline over small made-up documents with odd rows."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, score string, stats string, label string"


def documents():
    """Invented texts: good ones of words, bad ones of noise, copies, near copies and odd rows."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioubdfklmnrst") for _ in range(rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(90)) + ". Write to ann@example.org now." for _ in range(60)]
    bad = [" ".join(rng.choice(["$$$", "!!!", "CLICK", "###", "77"]) for _ in range(60)) for _ in range(60)]
    texts = [*good, *bad, good[0], good[0].replace(" ", "  ", 3), good[1] + " More.", "w " * 30_000]
    rows = [(i, t, "en", "s", len(t), "r", "c", "t", "l") for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, None, None, None, None, None, None, None, None), (500, "", "en", "s", 0, "r", "c", "t", "l")]


@pytest.fixture(scope="module", params=["rows", "none"])
def tables(spark, request, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = documents() if request.param == "rows" else []
    labels = [(r[0], int(r[0] < 60 or r[0] >= 120)) for r in rows if r[0] is not None]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").distinct().write.parquet(os.path.join(path, "labels.parquet"))
    return path


def test_each_stage_does_its_part(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, empty = docs.columns, docs.count() == 0
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(tables, name.replace(" ", "_"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        if name != "packing":
            assert docs.columns == columns
        kept[name] = docs.collect()
    if empty:
        assert not any(kept.values())
        return
    ids = {name: [r.doc_id for r in rows] for name, rows in kept.items()}
    assert not set(range(60, 120)) & set(ids["quality"]) and set(range(60)) <= set(ids["quality"])
    assert sorted(i for i in ids["exact copies"] if i is not None and i <= 122) == [*range(60), 122]
    assert sorted(i for i in ids["near copies"] if i is not None and i <= 122) == [*range(60)]
    assert sorted(map(str, ids["personal data"])) == sorted(map(str, ids["near copies"]))
    assert not any("ann@example.org" in (r.text or "") for r in kept["personal data"])
    assert all(r.n_chars == len(r.text) for r in kept["personal data"] if r.text is not None)
    assert set(ids["packing"]) == set(ids["personal data"])


def test_the_whole_run_packs_what_the_stages_keep(spark, tables):
    assert "sequence_id" in corpus_pipeline.run(spark, tables).columns
