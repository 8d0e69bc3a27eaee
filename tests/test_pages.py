"""Page jobs against a brute-force model written independently in plain Python
(regex tokenizer and explicit tree walk over the whole table)."""

import html as htmllib
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pixelrail.functions.text import style_url, thumb_a
from pixelrail.operators.images import decode_image
from pixelrail.plans.terms import distinct_terms
from pixelrail.plans.urls import THUMB_B_URLS_SQL

TAG = re.compile(r"<(/?)([A-Za-z][A-Za-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>")
ATTR = re.compile(r"([A-Za-z_:][-A-Za-z0-9_:.]*)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def model_walk(doc):
    tiles, hrefs, stack = [], [], []
    for m in TAG.finditer(doc):
        closing, tag, rest = m.group(1), m.group(2).lower(), m.group(3)
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        attrs = {}
        for a in ATTR.finditer(rest):
            name = a.group(1).lower()
            if name in attrs:
                continue
            v = a.group(2)
            if v is None:
                v = ""
            elif v[0] in "\"'":
                v = v[1:-1]
            attrs[name] = htmllib.unescape(v)
        classes = attrs.get("class", "").split()
        in_main = any(is_main for _, is_main in stack)
        if "photo-list-photo-view" in classes:
            tiles.append((attrs.get("style"), in_main))
        if tag == "a" and "href" in attrs:
            hrefs.append(attrs["href"])
        if tag not in VOID:
            stack.append((tag, "main" in classes))
    return tiles, hrefs


def model_style(style):
    at = style.find("background-image:")
    if at < 0:
        return None
    rest = style[at:]
    o, c = rest.find("("), rest.find(")")
    if o < 0 or c <= o + 1:
        return None
    return rest[o + 1 : c]


def model_thumb(u):
    if not u.startswith("http"):
        u = "http:" + u
    if u.endswith("_s.jpg"):
        return u
    return u[:-6] + "_s.jpg" if len(u) > 10 else u


def model_urls(doc):
    if doc is None:
        return []
    out = []
    for style, in_main in model_walk(doc)[0]:
        if in_main and style is not None:
            u = model_style(style)
            if u is not None:
                out.append(model_thumb(u))
    return out


def load(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def model_current(rows):
    best = {}
    for r in rows:
        k = (r["term"], r["page"])
        if k not in best or (r["fetched_at"], r["fetch_id"]) > (best[k]["fetched_at"], best[k]["fetch_id"]):
            best[k] = r
    return best


def model_take_while(rows):
    cur = model_current(rows)
    by_term = defaultdict(dict)
    for (t, p), r in cur.items():
        by_term[t][p] = r
    out = []
    for t, pages in by_term.items():
        p = 1
        while p in pages and len(model_urls(pages[p]["html"])) > 0:
            out.append((t, p, pages[p]["fetch_id"], len(model_urls(pages[p]["html"]))))
            p += 1
    return out


STYLE_CASES = [
    ("background-image: url(//h/abc_m.jpg)", "http://h/abc_s.jpg"),
    ("background-image: url(http://h/abc_s.jpg)", "http://h/abc_s.jpg"),
    ("background-image: none", None),
    ("background-image: url)(", None),
    ("background-image: url()", None),
    ("background-image: url(a)", "http:a"),
    ("width: 1px", None),
    ("x (y) background-image: url(https://h/x_m.jpg)", "https://h/x_s.jpg"),
    (None, None),
]


def test_style_rule_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in STYLE_CASES], "style string")
    got = [r[0] for r in df.select(thumb_a(style_url(F.col("style")))).collect()]
    assert got == [u for _, u in STYLE_CASES]
