import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, odd_dir, rows_of_spark, sf_dir
from pixelrail.functions.text import java_hash, thumb_b
from pixelrail.operators import overlap
from pixelrail.operators.images import decode_image, fit_image, grey_vector
from pixelrail.plans import urls as P


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_url_jobs_match_sql(spark, where):
    d = sf_dir() if where == "sf" else odd_dir()
    con = duck(d)
    assert_same(P.url_line_filter(spark, d), con, P.URL_LINE_FILTER_SQL)
    assert_same(P.thumb_b_urls(spark, d), con, P.THUMB_B_URLS_SQL)
    assert_same(P.first_valid_urls(spark, d), con, P.FIRST_VALID_URLS_SQL)
    assert_same(P.distinct_url_count(spark, d), con, P.DISTINCT_URL_COUNT_SQL)
    assert_same(P.pending_urls(spark, d), con, P.PENDING_URLS_SQL)
    assert_same(P.url_list_quality(spark, d), con, P.URL_LIST_QUALITY_SQL)
    assert_same(P.top_url_lines(spark, d), con, P.TOP_URL_LINES_SQL)
    assert_same(P.cross_list_urls(spark, d), con, P.CROSS_LIST_URLS_SQL)
    assert_same(P.url_name_hash(spark, d), con, P.URL_HASH_SQL)
    assert_same(P.saved_file_audit(spark, d), con, P.SAVED_FILE_AUDIT_SQL)


def test_merge_and_listing_round_trip(spark, tmp_path):
    d = sf_dir()
    con = duck(d)
    assert_same(P.merge_url_files(spark, d, str(tmp_path / "merged")), con, P.DISTINCT_URL_LINES_SQL)
    assert_same(P.list_saved_files(spark, d, str(tmp_path / "paths")), con, P.SAVED_PATHS_SQL)


def test_approx_count_within_bound(spark):
    d = sf_dir()
    exact = P.distinct_url_count(spark, d).first()["distinct_values"]
    est = P.approx_distinct_url_count(spark, d).first()["estimate"]
    assert abs(est - exact) <= 0.05 * exact
    assert est == P.approx_distinct_url_count(spark, d).first()["estimate"]


def test_java_hash_cases(spark):
    cases = [("", 0), ("polygenelubricants", -2147483648), ("a", 97), ("ab", 97 * 31 + 98), ("é", 233), ("\U0001F600", 0xD83D * 31 + 0xDE00)]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r[0] for r in df.select(java_hash(F.col("s"))).collect()]
    assert got == [h for _, h in cases]


def test_thumb_b_cases(spark):
    cases = [
        ("see http://farm1.staticsnap.test/1/2_ab.jpg", "http://farm1.staticsnap.test/1/2_ab_s.jpg"),
        ("http://farm1.staticsnap.test/1/2_ab_s.jpg", "http://farm1.staticsnap.test/1/2_ab_s_s.jpg"),
    ]
    df = spark.createDataFrame([(v,) for v, _ in cases], "value string")
    assert [r[0] for r in df.select(thumb_b(F.col("value"))).collect()] == [u for _, u in cases]


def test_save_new_images_is_restartable(spark, tmp_path):
    d = sf_dir()
    store = str(tmp_path / "store")
    first = rows_of_spark(P.save_new_images(spark, d, store).select("url"))
    again = rows_of_spark(P.save_new_images(spark, d, store).select("url"))
    assert first == again and len(first) == len(set(first))
    m = P.progress_metrics(spark, d).first()
    assert m["saved"] == len(first)
    assert m["lines"] >= m["distinct_urls"] >= m["already_saved"] + m["saved"]


def test_save_starts_over_in_a_folder_without_files(spark, tmp_path):
    (tmp_path / "store").mkdir()  # what a run leaves that stops before its first commit
    d = sf_dir()
    got = {r["url"]: (r["name"], bytes(r["image"])) for r in P.save_new_images(spark, d, str(tmp_path / "store")).collect()}
    con = duck(d)
    names = dict(con.execute(f"SELECT url, name FROM ({P.URL_HASH_SQL})").fetchall())
    rows = con.execute(
        "SELECT url, image FROM image_blobs WHERE url IN (SELECT value FROM url_lines) "
        "AND url NOT IN (SELECT source_url FROM saved_files WHERE source_url IS NOT NULL)"
    ).fetchall()
    assert got == {url: (names[url], bytes(image)) for url, image in rows if decode_image(image) is not None}


def test_merged_lines_keep_carriage_returns(spark, tmp_path):
    values = ["a\rb", "a", "b", "a\rb", " c "]  # lines made up for the test
    spark.createDataFrame([(v,) for v in values], "value string").write.parquet(str(tmp_path / "url_lines.parquet"))
    merged = P.merge_url_files(spark, str(tmp_path), str(tmp_path / "merged"))
    assert sorted(r["value"] for r in merged.collect()) == sorted(set(values))


@pytest.mark.parametrize("where,n", [("sf", 1000), ("odd", 1000), ("sf", 7)])
def test_url_list_examples_match_local_decode(spark, where, n):
    d = sf_dir() if where == "sf" else odd_dir()
    con = duck(d)
    lines = con.execute(
        f"SELECT c.url, b.image FROM ({P.THUMB_B_URLS_SQL}) c JOIN url_lines l USING (line_id) "
        "JOIN image_blobs b ON b.url = c.url ORDER BY l.list_name, l.line_no"
    ).fetchall()
    want = []
    for url, image in lines:
        px = decode_image(image)
        if px is not None:
            want.append((url, grey_vector(fit_image(px, 40), 1600)))
        if len(want) == n:
            break
    got = sorted(P.url_list_examples(spark, d, n=n).collect(), key=lambda r: r["idx"])
    assert [r["idx"] for r in got] == list(range(len(want)))
    assert [r["url"] for r in got] == [u for u, _ in want]
    for r, (_, v) in zip(got, want):
        np.testing.assert_allclose(r["features"], v, rtol=1e-6)
        assert list(r["labels"]) == list(r["features"])


def test_overlap_of_lists_from_their_summaries(spark, tmp_path):
    """Against exact counts, with the lines added in two parts."""
    rows = [("a", f"u{i}") for i in range(60_000)] + [("b", f"u{i % 50_000 + 40_000}") for i in range(70_000)]
    rows += [("c", "only here"), ("c", "only here"), ("c", None), ("empty", None), ("b", " u1")]
    lines = spark.createDataFrame(rows, "list_name string, value string")
    store = str(tmp_path / "summaries")
    part = F.pmod(F.xxhash64("value"), F.lit(2)) == 0
    for some in (lines.where(part), lines.where(~part | F.col("value").isNull())):
        overlap.add_to_summaries(some, store)
    got = {(r.list_a, r.list_b): r for r in overlap.list_overlap(overlap.list_summaries(spark, store)).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("a", "empty"), ("b", "c"), ("b", "empty"), ("c", "empty")}
    ab = got["a", "b"]
    assert abs(ab.distinct_a - 60_000) < 3_000 and abs(ab.distinct_b - 50_001) < 2_500 and abs(ab.common - 20_000) < 3_000
    assert (got["c", "empty"].distinct_a, got["c", "empty"].distinct_b, got["b", "c"].common) == (1, 0, 0)


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_overlap_of_the_url_lists(spark, where):
    d = sf_dir() if where == "sf" else odd_dir()
    values = {}
    for r in spark.read.parquet(f"{d}/url_lines.parquet").where("list_name is not null").collect():
        values.setdefault(r.list_name, set()).update({r.value} - {None})
    rows = P.list_overlap(spark, d).collect()
    assert len(rows) == len(values) * (len(values) - 1) // 2
    for r in rows:
        a, b = values[r.list_a], values[r.list_b]
        room = 0.05 * max(len(a), len(b))
        assert r.list_a < r.list_b and abs(r.common - len(a & b)) <= room
        assert abs(r.distinct_a - len(a)) <= 0.05 * len(a) and abs(r.distinct_b - len(b)) <= 0.05 * len(b)
