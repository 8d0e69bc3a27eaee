"""Tokenizing, packing, search, scoring, personal data and sharding over small made-up rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from pixelrail.llm import nearest, packing, pii, quality, sentencepiece_fst, sharding, toxicity

SCHEMA = "doc_id long, text string, score string, ids string, stats string"
#: Invented texts with null, empty, blank, very long and unusual ones.
TEXTS = [None, "", "  ", "a", "The quick  brown fox\tjumps.\n", "日本語 🎉 ﬁ", "   x = y ** 2", "<|endoftext|> <s>", "z" * 9000, "word " * 6000, "a"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_are_those_of_the_library_and_decode_to_the_text(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    rows = sentencepiece_fst.decode_ids(sentencepiece_fst.encode_texts(docs)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.ids == model.encode(TEXTS[r.doc_id] or "")
        assert r.text == (TEXTS[r.doc_id] or "")


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, size=2048).collect()
    sequences, pieces = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert all(r.length == 2048 for r in own[1:]) and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048


def test_short_pieces_leave_no_part_filled_sequences(spark):
    pieces = spark.range(8000).selectExpr("id as doc_id", "0 as piece", "0L as start", "20L as length", "0L as ids_crc32")
    placed = packing.pack_pieces(pieces, size=400)
    assert placed.count() == 8000 and placed.select("sequence_id").distinct().count() == 400


def test_evolution_keeps_packings_valid_and_no_worse():
    rng = random.Random(1)
    lengths = [rng.randint(200, 900) for _ in range(300)]
    first = packing.evolve(lengths, [], 1000, seed=1, generations=0)
    last = packing.evolve(lengths, first, 1000, seed=2, generations=40)
    assert max(packing.fill_of(last[0], lengths)) <= 1000
    assert max(last[0]) <= max(first[0])


def test_search_finds_the_true_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 12)).round(3)
    x[100:400] = x[5]  # a third of all rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1050, [0.0] * 12), (1100, [float("nan")] * 12), (1150, [None] * 12), (1200, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5, shard_rows=300).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert set(got) == set(range(0, 900, 50))
    for q, ids in got.items():
        cosine = (unit @ unit[q]).round(12)
        assert ids == [i for _, i in sorted((-c, i) for i, c in enumerate(cosine) if i != q)[:5]]


@pytest.mark.parametrize("shard_rows", [1000, 20])
def test_multiples_of_a_vector_tie_to_the_smaller_id(spark, shard_rows):
    v = np.array([0.3, -1.7, 0.9, 2.1])
    rows = [(i, ((600 - i) * v).tolist()) for i in range(600)] + [(-1, [1.0, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, vectors.where("vec_id in (-1, 1, 300)"), k=4, shard_rows=shard_rows).collect()
    got = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (-1, 1, 300)}
    assert got == {-1: [0, 1, 2, 3], 1: [0, 2, 3, 4], 300: [0, 1, 2, 3]}


def test_vectors_at_right_angles_and_on_one_sphere(spark):
    """All are equally far apart, so no sphere separates them."""
    points = np.vstack([np.eye(3000), np.ones((1, 3000))])
    tree = nearest.build_tree(points, np.arange(3000), np.random.default_rng(1))
    rows, near = nearest.search_tree(tree, points, points[[5, 2999]], 3, 1.0)
    assert [set(r) for r in rows.tolist()] == [{5, 0, 1}, {2999, 0, 1}]
    assert np.allclose(np.sort(near), [0, 2**0.5, 2**0.5])


def test_long_words_are_not_kept():
    model = sentencepiece_fst.Transducer(tokenizer("piece_bpe_32k.model"))
    text = "漢字仮名" * 50
    for n in range(20):
        assert model.decode(model.encode(text + str(n))) == text + str(n)
    assert not model._known


def labelled(n=400):
    """Invented clean prose, shouted junk, and prose with insults in a made-up language."""
    rng = random.Random(5)
    words = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "")]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(30, 120))]
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            for _ in range(4):
                text.insert(rng.randrange(len(text)), rng.choice(["vrokzi", "glumpf", "idiot"]))
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in text), int(not bad), int(toxic)))
    return rows


def accuracy(scores, truth):
    return np.mean([(s >= 0.3) == bool(truth[i]) for i, s in scores.items()])


def test_quality_and_toxicity_of_texts_not_learned_from(spark):
    rows = labelled()
    docs = spark.createDataFrame([r[:2] for r in rows] + [(-1, None), (-2, "")], "doc_id long, text string")
    for score, at in ((quality.score_quality, 2), (toxicity.score_toxicity, 3)):
        labels = spark.createDataFrame([(r[0], r[at]) for r in rows if r[0] % 3], "doc_id long, label int")
        scores = {r.doc_id: r.score for r in score(docs, labels).collect()}
        assert len(scores) == len(rows) + 2 and all(0 <= s <= 1 for s in scores.values())
        held = {r[0]: scores[r[0]] for r in rows if r[0] % 3 == 0}
        assert accuracy(held, {r[0]: r[at] for r in rows}) > 0.95
        none = labels.where("false")
        assert score(docs, none).count() == len(scores)


#: Made-up personal data: reserved domains, test card numbers and documentation addresses.
PERSONAL = "Mail a.b@mail.example.com or @x y@z, host 192.0.2.7 and 300.1.1.1, card 4111 1111 1111 1111 or 4111111111111112, call +1 (555) 010-0199. IBAN GB82 WEST 1234 5698 7654 32, token = 0123456789abcdef0123456789abcdef"


def test_personal_data_is_found_and_masked(spark):
    found = [(s.kind, PERSONAL[s.start : s.end]) for s in pii.find_spans(PERSONAL)]
    assert found == [
        ("email", "a.b@mail.example.com"), ("ip", "192.0.2.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("secret", "0123456789abcdef0123456789abcdef"),
    ]
    docs = spark.createDataFrame([(1, PERSONAL, "k"), (2, None, "k"), (3, "", None)], "doc_id long, text string, spans string")
    masked = {r.doc_id: r.text for r in pii.mask_pii(docs).collect()}
    assert masked[2] is None and masked[3] == "" and "<CARD>" in masked[1]
    assert not [s for s in pii.find_spans(masked[1]) if s.kind in pii.BASE_KINDS]


def test_scans_match_the_plain_patterns():
    """Random runs of the characters that matter, against one plain search per kind."""
    rng = random.Random(9)
    for _ in range(3000):
        text = "".join(rng.choice("12059.@-+ ()aé") for _ in range(60))
        got = [(s.kind, s.start, s.end) for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS]
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        want += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and pii.luhn(d)]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert got == want, text


def test_shards_leave_other_columns_as_they_are(spark):
    rows = spark.createDataFrame([(i, "p", "l") for i in range(50)], "doc_id long, part string, local string")
    dealt = sharding.assign_shards(rows, "doc_id", [1.0, 2.0]).collect()
    assert {(r.part, r.local) for r in dealt} == {("p", "l")} and len(dealt) == 50


def test_a_new_shard_only_takes_rows(spark):
    rows = spark.range(6000).selectExpr("if(id < 2000, null, id) as key", "id as part").repartition(7)
    dealt = sharding.assign_shards(rows.drop("part"), "key", [1.0, 1.0, 2.0], grown=[1.0, 1.0, 2.0, 1.0]).collect()
    assert len(dealt) == 6000 and all(r.grown_shard in (r.shard, 3) for r in dealt)
    for shard in range(3):
        slots = sorted(r.slot for r in dealt if r.shard == shard)
        assert slots == list(range(len(slots)))
    keyed = [r.shard for r in dealt if r.key is not None]
    assert abs(keyed.count(2) / len(keyed) - 0.5) < 0.05


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert packing.pack_documents(none).count() == 0
    assert sentencepiece_fst.encode_texts(none).count() == 0
    assert pii.pii_spans(none).count() == 0 and pii.mask_pii(none).count() == 0
    assert quality.score_quality(none, labels).count() == 0 and toxicity.score_toxicity(none, labels).count() == 0
    assert sharding.assign_shards(none.select("doc_id"), "doc_id", [1.0]).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest.nearest(vectors, vectors).count() == 0
