import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, odd_dir, rows_of_spark, sf_dir
from pixelrail.operators.common import dense_index
from pixelrail.plans import digits as D
from pixelrail.plans import labelled as P


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_labelled_jobs_match_sql(spark, where):
    d = sf_dir() if where == "sf" else odd_dir()
    con = duck(d)
    assert_same(P.dataset_row_counts(spark, d), con, P.DATASET_ROW_COUNTS_SQL)
    assert_same(P.union_datasets(spark, d), con, P.UNION_ALL_DATASETS_SQL)
    assert_same(P.drop_incomplete(spark, d), con, P.DROP_INCOMPLETE_SQL)
    assert_same(P.attach_label(spark, d), con, P.ATTACH_LABEL_SQL)
    assert_same(P.unknown_labels(spark, d), con, P.UNKNOWN_LABELS_SQL)
    assert_same(P.one_hot(spark, d), con, P.ONE_HOT_SQL)
    assert_same(P.split_rows(spark, d), con, P.SPLIT_ROWS_SQL)
    assert_same(P.split_counts(spark, d), con, P.SPLIT_COUNTS_SQL)


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_digit_jobs_match_sql(spark, where):
    d = sf_dir() if where == "sf" else odd_dir()
    con = duck(d)
    assert_same(D.self_label(spark, d), con, D.SELF_LABEL_SQL)
    assert_same(D.fit_width(spark, d), con, D.FIT_WIDTH_SQL)
    assert_same(D.digit_pair_split(spark, d), con, D.DIGIT_PAIR_SPLIT_SQL)
    assert_same(D.split_digit_counts(spark, d), con, D.SPLIT_DIGIT_COUNTS_SQL)
    assert_same(D.row_index(spark, d), con, D.ROW_INDEX_SQL)
    assert_same(D.cosine_rows(spark, d), con, D.COSINE_ROWS_SQL)
    assert_same(D.cosine_sum(spark, d), con, D.COSINE_SUM_SQL)
    assert_same(D.cosine_batch_mean(spark, d), con, D.COSINE_BATCH_MEAN_SQL)
    assert_same(D.evaluate_nearest_mean(spark, d), con, D.NEAREST_MEAN_SQL)
    assert_same(D.class_stats(spark, d), con, D.CLASS_STATS_SQL)
    assert_same(D.accuracy_summary(spark, d), con, D.ACCURACY_SUMMARY_SQL)


def test_ingest_writes_valid_pairs(spark, tmp_path):
    d = sf_dir()
    con = duck(d)
    assert_same(D.ingest_digit_pairs(spark, d, str(tmp_path / "pairs")), con, D.VALID_PAIRS_SQL)


@pytest.mark.parametrize("size", [1, 7, 100])
def test_make_batches_lose_no_row(spark, size):
    d = sf_dir()
    batches = D.make_batches(spark, d, size).collect()
    valid = D.valid_pairs(D.digit_pairs(spark, d)).orderBy("pair_id").collect()
    flat = [f for b in sorted(batches, key=lambda b: b["batch_id"]) for f in b["features"][: b["n_real"]]]
    assert [list(r["features"]) for r in valid] == [list(f) for f in flat]
    for b in batches:
        assert b["n_real"] + b["n_pad"] == size == len(b["features"]) == len(b["labels"])
        assert all(sum(v) == 0 for v in b["features"][b["n_real"]:])
    assert sum(b["n_pad"] > 0 for b in batches) <= 1


def test_images_become_vectors_before_a_large_dictionary_is_joined(spark, monkeypatch):
    d = sf_dir()
    small = rows_of_spark(P.reject_counts(spark, d))
    monkeypatch.setattr(P, "SENT_LABEL_BYTES", 0)
    assert rows_of_spark(P.reject_counts(spark, d)) == small
    plan = P.classification_examples(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "image#" not in plan[: plan.index("ArrowEvalPython")]


def test_index_of_words_over_partitions(spark):
    """Also of words that begin alike."""
    words = sorted(f"label{i:04}" for i in range(500))
    got = dense_index(spark.createDataFrame([(w,) for w in reversed(words)], "k string"), "k", 7).collect()
    assert {r.k: r.idx for r in got} == {w: i for i, w in enumerate(words)}


def test_row_index_small_cases(spark):
    for n in (0, 1, 5, 37):
        df = spark.createDataFrame([(i * 3 + 1,) for i in range(n)], "k long")
        got = sorted(rows_of_spark(dense_index(df, "k", 4)))
        assert got == [(i * 3 + 1, i) for i in range(n)]
