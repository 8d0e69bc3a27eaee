import struct
import zlib
from collections import Counter
from urllib.parse import unquote

import numpy as np
import pytest

from conftest import duck, odd_dir, sf_dir
from pixelrail.operators import images as I
from pixelrail.plans import labelled as P


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode_png(px: np.ndarray, colour_type: int, palette: np.ndarray | None = None) -> bytes:
    """A PNG of ``px`` (h, w, samples) uint8 whose rows cycle through all five filters."""
    h, w, samples = px.shape
    bpp = samples
    raw = bytearray()
    prior = [0] * (w * bpp)
    for y in range(h):
        line = [int(v) for v in px[y].reshape(-1)]
        f = y % 5
        out = []
        for i, v in enumerate(line):
            a = line[i - bpp] if i >= bpp else 0
            b = prior[i]
            c = prior[i - bpp] if i >= bpp else 0
            pred = [0, a, b, (a + b) >> 1, _paeth(a, b, c)][f]
            out.append((v - pred) & 0xFF)
        raw.append(f)
        raw.extend(out)
        prior = line
    parts = [I.PNG_SIGNATURE, _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, colour_type, 0, 0, 0))]
    if palette is not None:
        parts.append(_chunk(b"PLTE", palette.astype(np.uint8).tobytes()))
    parts.append(_chunk(b"IDAT", zlib.compress(bytes(raw))))
    parts.append(_chunk(b"IEND", b""))
    return b"".join(parts)


@pytest.mark.parametrize("colour_type,samples", [(0, 1), (2, 3), (4, 2), (6, 4)])
def test_png_round_trip(colour_type, samples):
    rng = np.random.default_rng(colour_type)
    px = rng.integers(0, 256, (7, 9, samples), dtype=np.uint8)
    want = px[:, :, [0, 0, 0, 1]] if samples == 2 else px  # grey with alpha has four channels too
    np.testing.assert_array_equal(I.decode_png(encode_png(px, colour_type)), want)


def test_broken_palette_is_no_image():
    px = np.zeros((2, 2, 1), np.uint8)
    assert I.decode_png(encode_png(px, 3, palette=np.zeros(4, np.uint8))) is None


def test_palette_png_expands_to_rgb():
    rng = np.random.default_rng(9)
    palette = rng.integers(0, 256, (5, 3), dtype=np.uint8)
    idx = rng.integers(0, 5, (4, 6, 1), dtype=np.uint8)
    np.testing.assert_array_equal(I.decode_png(encode_png(idx, 3, palette)), palette[idx[:, :, 0]])


def test_broken_bytes_do_not_decode():
    good = encode_png(np.zeros((3, 3, 3), dtype=np.uint8), 2)
    # deliberately damaged copies of a valid image, made up for the test
    flipped = bytearray(good)
    flipped[40] ^= 0xFF
    for data in (None, b"", good[:8], good[: len(good) - 12], bytes(flipped), b"GIF89a" + good[6:]):
        assert I.decode_png(data) is None


def test_small_depths_and_interlaced_png():
    header = lambda w, h, depth, interlace: _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, 0, 0, 0, interlace))
    png = lambda head, raw: I.PNG_SIGNATURE + head + _chunk(b"IDAT", zlib.compress(bytes(raw))) + _chunk(b"IEND", b"")
    one_bit = png(header(10, 2, 1, 0), [0, 0b10110011, 0b01000000, 0, 0, 0b11000000])
    want = [[1, 0, 1, 1, 0, 0, 1, 1, 0, 1], [0] * 8 + [1, 1]]
    np.testing.assert_array_equal(I.decode_png(one_bit)[:, :, 0], 255 * np.array(want))
    # 3x3 pixels in passes: (0,0); none; none; (2,0); (0,2) (2,2); (1,0) (1,2); row 1
    passes = [0, 10, 0, 20, 0, 30, 40, 0, 50, 0, 60, 0, 70, 80, 90]
    np.testing.assert_array_equal(I.decode_png(png(header(3, 3, 8, 1), passes))[:, :, 0], [[10, 50, 20], [70, 80, 90], [30, 60, 40]])


def _jvm_image(spark, data: bytes) -> np.ndarray:
    """Pixels by the Java runtime's own decoder."""
    jvm = spark._jvm
    img = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(data))
    w, h, n = img.getWidth(), img.getHeight(), img.getRaster().getNumBands()
    raster = img.getRaster()
    if n == 1:
        return np.array(list(raster.getPixels(0, 0, w, h, None)), dtype=int).reshape(h, w, 1)
    rgb = np.array(list(img.getRGB(0, 0, w, h, None, 0, w)), dtype=np.int64).reshape(h, w)
    return np.stack([rgb >> 16 & 255, rgb >> 8 & 255, rgb & 255], axis=2)


def _stored_jpegs(count: int = 150) -> list[bytes]:
    rows = duck(sf_dir()).execute("SELECT image FROM photo_sets WHERE image IS NOT NULL ORDER BY photo_id").fetchall()
    # files without an end marker were cut short
    return [bytes(r[0]) for r in rows if r[0][:2] == b"\xff\xd8" and r[0][-2:] == b"\xff\xd9"][:count]


def test_jpeg_matches_the_java_decoder(spark):
    seen = set()
    for data in _stored_jpegs():
        px, want = I.decode_image(data), _jvm_image(spark, data)
        assert px.shape == want.shape
        seen.add((b"\xff\xc2" in data, px.shape[2]))
        diff = np.abs(px.astype(int) - want)
        assert diff.mean() < 4  # enlarging of halved colour planes differs
        if px.shape[2] == 1:
            assert diff.max() <= 1
    assert seen == {(False, 1), (False, 3), (True, 1), (True, 3)}


def test_damaged_jpeg_never_raises():
    rng = np.random.default_rng(3)
    for data in _stored_jpegs(20):
        for cut in rng.integers(0, len(data) - 1, 20):  # copies cut short, made up for the test
            assert I.decode_image(data[:cut]) is None
        for _ in range(20):  # copies with random bytes, made up for the test
            bad = bytearray(data)
            bad[int(rng.integers(2, len(bad)))] = int(rng.integers(0, 256))
            px = I.decode_image(bytes(bad))
            assert px is None or px.ndim == 3


def test_fit_size_keeps_aspect_and_square_images():
    assert I.fit_size(22, 22, 22) == (22, 22)
    assert I.fit_size(10, 10, 22) == (22, 22)
    assert I.fit_size(30, 60, 22) == (11, 22)
    assert I.fit_size(60, 30, 22) == (22, 11)
    assert I.fit_size(1, 500, 22) == (1, 22)


def test_resize_keeps_constant_images_and_vectors_are_column_major():
    flat = np.full((13, 31, 3), 77, dtype=np.uint8)
    assert (I.fit_image(flat, 22) == 77).all()
    px = np.arange(2 * 3 * 3, dtype=np.uint8).reshape(2, 3, 3)
    grey = I.grey_vector(px, 8)
    want = [px[y, x].sum() / 255.0 for x in range(3) for y in range(2)] + [0.0, 0.0]
    np.testing.assert_allclose(grey, want, rtol=1e-6)
    colour = I.colour_vector(px, 18)
    np.testing.assert_allclose(colour, [px[y, x, c] / 255.0 for x in range(3) for y in range(2) for c in range(3)], rtol=1e-6)


def _local_images(tables_dir):
    con = duck(tables_dir)
    return con.execute("SELECT image_id, dataset, category, image FROM image_sets").fetchall(), con


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_decode_and_vectors_match_local_decode(spark, where):
    d = sf_dir() if where == "sf" else odd_dir()
    rows, _ = _local_images(d)
    local = {r[0]: I.decode_image(r[3]) for r in rows}
    ok = {k: px for k, px in local.items() if px is not None}
    assert ok, "no decodable image"

    got = {r["image_id"]: (r["height"], r["width"], r["channels"]) for r in P.decode_images(spark, d).collect()}
    assert got == {k: px.shape for k, px in ok.items()}

    resized = {r["image_id"]: (r["height"], r["width"], r["channels"]) for r in P.resize_images(spark, d).collect()}
    assert resized == {k: I.fit_image(px, 22).shape for k, px in ok.items()}

    grey = {r["image_id"]: r["features"] for r in P.grey_vectors(spark, d).collect()}
    fitting = {k: I.grey_vector(I.fit_image(px, 22), 484) for k, px in ok.items()}
    assert set(grey) == {k for k, v in fitting.items() if v is not None}
    for k, v in grey.items():
        np.testing.assert_allclose(v, fitting[k], rtol=1e-6)

    colour = {r["image_id"]: r["features"] for r in P.colour_vectors(spark, d).collect()}
    assert set(colour) == set(ok)
    for k, v in colour.items():
        np.testing.assert_allclose(v, I.colour_vector(I.fit_image(ok[k], 22), 3 * 484), rtol=1e-6)

    auto = P.autoencoder_examples(spark, d).collect()
    assert {r["image_id"] for r in auto} == {k for k, px in ok.items() if I.grey_vector(I.fit_image(px, 28), 784) is not None}
    assert all(list(r["features"]) == list(r["labels"]) and len(r["features"]) == 784 for r in auto)


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_reject_counts_and_label_distribution(spark, where):
    d = sf_dir() if where == "sf" else odd_dir()
    rows, con = _local_images(d)
    known = {r[0]: (r[1], r[2]) for r in con.execute(P.ATTACH_LABEL_SQL).fetchall()}
    reasons = Counter()
    accepted = Counter()
    for image_id, dataset, category, image in rows:
        if category is None or image is None:
            reasons["null_input"] += 1
        elif image_id not in known:
            reasons["unknown_label"] += 1
        elif len(image) == 0:
            reasons["empty_image"] += 1
        elif I.decode_image(image) is None:
            reasons["undecodable"] += 1
        else:
            reasons["accepted"] += 1
            accepted[(dataset,) + known[image_id]] += 1
    got = {r["reason"]: r["rows"] for r in P.reject_counts(spark, d).collect()}
    assert got == dict(reasons)
    dist = {(r["dataset"], r["label"], r["label_idx"]): r["rows"] for r in P.label_distribution(spark, d).collect()}
    assert dist == dict(accepted)
    examples = P.classification_examples(spark, d).collect()
    assert len(examples) == reasons["accepted"]
    width = con.execute(f"SELECT count(*) FROM ({P.LABEL_DICTIONARY_SQL})").fetchone()[0]
    for r in examples:
        assert len(r["labels"]) == width and r["labels"][r["label_idx"]] == 1.0 and sum(r["labels"]) == 1.0


def _folder(origin: str) -> str:
    parts = origin.split("/")
    segment = parts[-2] if len(parts) > 1 else ""
    try:
        return unquote(segment, errors="strict")
    except UnicodeDecodeError:
        return segment


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_folder_labels_use_the_folder_name(spark, where):
    d = sf_dir() if where == "sf" else odd_dir()
    rows = duck(d).execute("SELECT image_id, origin FROM image_sets WHERE image IS NOT NULL").fetchall()
    got = {r["image_id"]: r["folder"] for r in P.folder_labels(spark, d).collect()}
    assert got == {image_id: _folder(origin) for image_id, origin in rows}


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_image_shape_profile_counts_every_blob(spark, where):
    d = sf_dir() if where == "sf" else odd_dir()
    blobs = duck(d).execute("SELECT image FROM image_blobs").fetchall()
    want = Counter()
    for (image,) in blobs:
        if image is None:
            want[("null", None, None, None)] += 1
        elif len(image) == 0:
            want[("empty", None, None, None)] += 1
        else:
            px = I.decode_image(image)
            want[("undecodable", None, None, None) if px is None else ("ok",) + px.shape] += 1
    got = {(r["status"], r["height"], r["width"], r["channels"]): r["rows"] for r in P.image_shape_profile(spark, d).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("job", ["decode_images", "resize_images", "grey_vectors", "colour_vectors", "classification_examples", "autoencoder_examples", "image_shape_profile"])
def test_each_image_is_decoded_once_per_plan(spark, job):
    df = getattr(P, job)(spark, sf_dir())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1, plan


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_channel_stats_match_all_pixels(spark, where):
    d = sf_dir() if where == "sf" else odd_dir()
    pixels = {}
    for dataset, image in duck(d).execute("SELECT dataset, image FROM photo_sets").fetchall():
        px = I.decode_image(image)
        found = pixels.setdefault(dataset, [])
        if px is not None:
            found.append((px[:, :, :3] if px.shape[2] >= 3 else np.repeat(px, 3, axis=2)).reshape(-1, 3) / 255)
    got = {r["dataset"]: r for r in P.channel_stats(spark, d).collect()}
    assert set(got) == set(pixels)
    for dataset, parts in pixels.items():
        r = got[dataset]
        assert (r["images"], r["pixels"]) == (len(parts), sum(map(len, parts)))
        if parts:
            every = np.concatenate(parts)
            np.testing.assert_allclose([r["red_mean"], r["green_mean"], r["blue_mean"]], every.mean(axis=0), rtol=1e-9)
            np.testing.assert_allclose([r["red_std"], r["green_std"], r["blue_std"]], every.std(axis=0), rtol=1e-6)
        else:
            assert r["red_mean"] is None and r["red_std"] is None
