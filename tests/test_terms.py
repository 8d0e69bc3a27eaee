import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, odd_dir, sf_dir
from pixelrail.functions.text import normalize_term
from pixelrail.plans import terms as P


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_terms_match_sql(spark, where):
    d = sf_dir() if where == "sf" else odd_dir()
    con = duck(d)
    assert_same(P.normalize_terms(spark, d), con, P.NORMALIZED_PHRASE_TERMS_SQL)
    assert_same(P.distinct_terms(spark, d), con, P.DISTINCT_PHRASE_TERMS_SQL)
    assert_same(P.label_dictionary(spark, d), con, P.LABEL_DICTIONARY_SQL)
    assert_same(P.search_urls(spark, d), con, P.SEARCH_URLS_SQL)


CASES = [
    ("New York[6]", "new york"),
    ("a & b", "a  b"),
    ("foo_bar^x", "foo_bar^x"),
    (",x", ""),
    (",", ""),
    ("", ""),
    ("Zürich, CH", "zrich"),
    ("tab\there", "tab here"),
    ("a\\b`c", "a\\b`c"),
    ("  Lead  (x)", "lead"),
    ("emoji \U0001F600 x", "emoji  x"),
    ("東京 abc", "abc"),
    ("x\r\n\x0b\x0cy", "x y"),
    ("()", ""),
    ("[]", ""),
]


def test_term_rule_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "value string")
    got = [r[0] for r in df.select(normalize_term(F.col("value"))).collect()]
    assert got == [t for _, t in CASES]
