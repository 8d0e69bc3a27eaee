"""Duplicate and near-duplicate operators against brute force over small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from pixelrail.llm import exact_dedup, jaccard_join, suffix_dedup
from pixelrail.llm.components import components
from pixelrail.llm.rows import with_row_key, without_rows

SCHEMA = "doc_id long, text string, _row string, score string, n int"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "et")]


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def corpus(n=160, seed=3):
    """Invented texts: fresh ones, copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    fresh = lambda k: [rng.choice(WORDS) for _ in range(k)]
    passage = fresh(60)
    texts = [None, "", " \n ", "one", "One", "one two three", "x " * 4000, "  é"]
    for _ in range(n):
        kind, old = rng.random(), (rng.choice(texts) or "").split(" ")
        if kind < 0.15:
            texts.append(" ".join(old).replace(" ", " \t", 1))
        elif kind < 0.4 and len(old) > 3:
            for _ in range(rng.randint(1, 4)):
                old[rng.randrange(len(old))] = rng.choice(WORDS)
            texts.append(" ".join(old))
        elif kind < 0.55:
            texts.append(" ".join([*fresh(rng.randint(0, 40)), *passage, *fresh(rng.randint(0, 40))]))
        else:
            texts.append(" ".join(fresh(rng.randint(1, 200))))
    return [(i, t, "extra", "column", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id").write.parquet(path)
    return spark.read.parquet(path)


def test_exact_copies_match_grouping_by_text(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.mark_copies(docs).collect()}
    assert got == want


def test_one_group_over_many_partitions(spark):
    docs = spark.range(4000).selectExpr("4000 - id as doc_id", "'same text' as text").repartition(8)
    assert {(r.keep_id, r.group_size) for r in exact_dedup.mark_copies(docs).collect()} == {(1, 4000)}
    assert [r.doc_id for r in exact_dedup.drop_copies(docs).collect()] == [1]


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "a", "r", "s", 1), (5, "a", "r", "s", 2), (5, "a", "r", "s", 2), (None, None, None, None, None)], SCHEMA)
    for drop in (exact_dedup.drop_copies, jaccard_join.drop_near_duplicates):
        kept = drop(docs)
        assert kept.columns == docs.columns
        assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, [(5, "a", "r", "s", 2), (None,) * 5]))


def groups_of(rows, k=5, percent=80):
    sets = {}
    for i, text, *_ in rows:
        w = words_of(text)
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = {x: a if c == b else c for x, c in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("limits", [{}, {"BLOCK": 500}, {"CROWD": 3}, {"COMMON": 5, "TESTED": 2, "SENT_KEYS": 0}])
def test_near_duplicates_match_all_pairs(docs, rows, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(jaccard_join, name, value)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == groups_of(rows)
    assert len(set(c for _, c in got.values())) < len(got)


def passages_of(rows, size=50):
    seen = defaultdict(set)
    texts = {i: words_of(t) for i, t, *_ in rows}
    for i, w in texts.items():
        for j in range(len(w) - size + 1):
            seen[tuple(w[j : j + size])].add(i)
    want = Counter()
    for i, w in texts.items():
        end = -1
        for j in range(len(w) - size + 1):
            if len(seen[tuple(w[j : j + size])]) > 1:
                start = start if j <= end else j
                want.pop((i, start, end), None)
                end = j + size
                want[i, start, end] = 1
    return set(want)


def test_repeated_passages_match_all_windows(docs, rows):
    want = passages_of(rows)
    found = suffix_dedup.repeated_passages(docs).collect()
    assert {(r.doc_id, r.start_word, r.end_word) for r in found} == want
    assert want and all(r.other_id != r.doc_id and r.words == r.end_word - r.start_word for r in found)


@pytest.mark.parametrize("holder", [0, 1])
@pytest.mark.parametrize("settings", [{}, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}])
def test_every_place_of_a_passage_that_one_document_repeats(spark, holder, settings):
    """Also where its places fill whole batches and partitions of the sorted suffixes."""
    rng = random.Random(4)
    fresh = lambda k: [rng.choice(WORDS) for _ in range(k)]
    passage = fresh(300)
    texts = [[*fresh(70), *passage, *fresh(70)] for _ in range(2)]
    texts[holder] = [w for _ in range(40) for w in (*fresh(60), *passage)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = suffix_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = passages_of(rows)
    assert len(want) == 41 and {(r.doc_id, r.start_word, r.end_word) for r in found} == want


def test_passages_of_pairs_among_many_that_hold_a_part(spark):
    """Each pair shares 60 words; 45 of them also stand in 300 other texts, edited or not."""
    rng = random.Random(8)
    fresh = lambda k: [rng.choice(WORDS) for _ in range(k)]
    core, texts = fresh(45), []
    for _ in range(20):
        before = rng.randint(0, 15)
        passage = [*fresh(before), *core, *fresh(15 - before)]
        texts += [[*fresh(30), *passage, *fresh(30)] for _ in range(2)]
    texts += [[*fresh(rng.randint(5, 40)), *core, *fresh(rng.randint(5, 40))] for _ in range(300)]
    rng.shuffle(texts)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = suffix_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = passages_of(rows)
    assert len(want) >= 40 and {(r.doc_id, r.start_word, r.end_word) for r in found} == want


def test_rows_keep_their_keys_when_the_number_of_cores_changes(spark, docs):
    """Spark derives the splits of small tables from the number of cores."""
    name = "spark.sql.leafNodeDefaultParallelism"
    seen = []
    try:
        for cores in (1, 16):
            spark.conf.set(name, cores)
            again = spark.read.parquet(*docs.inputFiles())
            seen.append({(r.doc_id, r._row) for r in with_row_key(again).select("doc_id", "_row").collect()})
        marked = exact_dedup.mark_copies(docs)
        spark.conf.set(name, 1)
        kept = without_rows(docs, marked.where("not kept")).count()
    finally:
        spark.conf.unset(name)
    assert seen[0] == seen[1] and len({key for _, key in seen[0]}) == docs.count()
    assert kept == marked.where("kept").count()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_dedup.mark_copies, exact_dedup.drop_copies, jaccard_join.near_duplicates, jaccard_join.drop_near_duplicates, suffix_dedup.repeated_passages):
        assert operator(none).count() == 0
