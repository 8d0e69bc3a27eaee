"""Images held as bytes in a column: decode, fit-resize and flatten to vectors.

Decoding runs inside Arrow-batched pandas UDFs with numpy and the standard
library (``zlib``), one Python pass per row that decodes, resizes and
flattens at once. PNG (every colour type, depth and row filter, interlaced or
not) and JPEG (baseline and progressive) are decoded; files that are cut short
or damaged, and other formats, count as undecodable.

Pixel order of vectors is column-major (x outer, y inner). Grey vectors hold
``(r+g+b)/255`` per pixel (``scale='mean'`` divides by 3 more); colour vectors
interleave ``r/255, g/255, b/255``. Alpha is ignored.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelrail.operators.jpeg import decode_jpeg

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel by PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PNG_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# First column and row, and steps across and down, of each pass over the pixels.
ONE_PASS = ((0, 0, 1, 1),)
INTERLACED_PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))

INFO_TYPE = T.StructType(
    [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()), T.StructField("channels", T.IntegerType())]
)
VECTOR_TYPE = T.ArrayType(T.FloatType())


def _unfilter(raw: bytes, h: int, stride: int, bpp: int) -> np.ndarray | None:
    """Undo the per-row PNG filters. None, Sub and Up are whole-row numpy
    operations (uint8 arithmetic wraps modulo 256, as the format requires);
    Average and Paeth depend on the byte just decoded, so they run as a loop."""
    rows = np.frombuffer(raw, dtype=np.uint8, count=h * (stride + 1)).reshape(h, stride + 1)
    kinds = rows[:, 0]
    if int(kinds.max()) > 4:
        return None
    data = rows[:, 1:]
    out = np.empty((h, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.uint8)
    for y in range(h):
        kind, line = int(kinds[y]), data[y]
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
        elif kind == 2:
            cur = line + prior
        else:
            vals, up = line.tolist(), prior.tolist()
            for i in range(stride):
                a = vals[i - bpp] if i >= bpp else 0
                b = up[i]
                if kind == 3:
                    pred = (a + b) >> 1
                else:
                    c = up[i - bpp] if i >= bpp else 0
                    p = a + b - c
                    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                    pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                vals[i] = (vals[i] + pred) & 0xFF
            cur = np.array(vals, dtype=np.uint8)
        out[y] = cur
        prior = out[y]
    return out


def _samples(rows: np.ndarray, width: int, depth: int) -> np.ndarray:
    """The first ``width`` samples of each row of packed bytes, 16-bit ones cut to 8."""
    if depth == 8:
        return rows
    if depth == 16:
        return rows[:, ::2]
    bits = np.unpackbits(rows, axis=1).reshape(len(rows), -1, depth)
    return (bits @ (1 << np.arange(depth - 1, -1, -1))).astype(np.uint8)[:, :width]


def decode_png(data: bytes | None) -> np.ndarray | None:
    """``(height, width, channels)`` uint8 pixels of a complete PNG, else None.

    Channels: 1 grey, 3 colour, 4 with alpha, grey or colour
    (palette images expand to 3, or 4 with a transparency chunk).
    """
    if data is None or len(data) < 8 or bytes(data[:8]) != PNG_SIGNATURE:
        return None
    data = bytes(data)
    pos, ihdr, idat, palette, trns, ended = 8, None, [], None, None, False
    while pos + 12 <= len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        ctype = data[pos + 4 : pos + 8]
        end = pos + 12 + length
        if end > len(data):
            return None
        body = data[pos + 8 : pos + 8 + length]
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != struct.unpack(">I", data[end - 4 : end])[0]:
            return None
        if ctype == b"IHDR":
            ihdr = struct.unpack(">IIBBBBB", body) if length == 13 else None
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"PLTE":
            if length % 3:
                return None
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"tRNS":
            trns = body
        elif ctype == b"IEND":
            ended = True
            break
        pos = end
    if not ended or ihdr is None or not idat:
        return None
    w, h, depth, ctype_id, comp, filt, interlace = ihdr
    if w == 0 or h == 0 or comp != 0 or filt != 0 or interlace > 1 or depth not in PNG_DEPTHS.get(ctype_id, ()):
        return None
    samples = PNG_SAMPLES[ctype_id]
    passes = []
    for x0, y0, dx, dy in INTERLACED_PASSES if interlace else ONE_PASS:
        across, down = -(-(w - x0) // dx), -(-(h - y0) // dy)
        if across > 0 and down > 0:
            passes.append((slice(y0, None, dy), slice(x0, None, dx), across, down, -(-across * samples * depth // 8)))
    need = sum(down * (stride + 1) for _, _, _, down, stride in passes)
    dec = zlib.decompressobj()
    try:
        raw = dec.decompress(b"".join(idat), need + 1)  # never more than the header promises
    except (zlib.error, OverflowError):
        return None
    if len(raw) < need or (len(raw) == need and not dec.eof):
        return None
    px = np.empty((h, w, samples), dtype=np.uint8)
    start = 0
    for ys, xs, across, down, stride in passes:
        end = start + down * (stride + 1)
        rows = _unfilter(raw[start:end], down, stride, max(1, samples * depth // 8))
        if rows is None:
            return None
        px[ys, xs] = _samples(rows, across * samples, depth).reshape(down, across, samples)
        start = end
    if ctype_id == 0 and depth < 8:
        px *= 255 // ((1 << depth) - 1)
    if ctype_id == 3:
        if palette is None or int(px.max()) >= len(palette):
            return None
        idx = px[:, :, 0]
        rgb = palette[idx]
        if trns is not None:
            alpha_table = np.full(len(palette), 255, dtype=np.uint8)
            alpha_table[: len(trns)] = np.frombuffer(trns, dtype=np.uint8)[: len(palette)]
            return np.concatenate([rgb, alpha_table[idx][:, :, None]], axis=2)
        return rgb
    if samples == 2:
        px = px[:, :, [0, 0, 0, 1]]
    return np.ascontiguousarray(px)


def decode_image(data: bytes | None) -> np.ndarray | None:
    """``(height, width, channels)`` uint8 pixels of a complete PNG or JPEG, else None."""
    if data is None:
        return None
    data = bytes(data)
    return decode_png(data) if data[:8] == PNG_SIGNATURE else decode_jpeg(data)


def fit_size(height: int, width: int, side: int) -> tuple[int, int]:
    """Target size that fits ``side x side`` keeping the aspect ratio.

    An image already ``side x side`` keeps its size; otherwise the longer side
    becomes ``side`` and the other is rounded half up, at least 1.
    """
    if height == side and width == side:
        return height, width
    if width >= height:
        return max(1, math.floor(height * side / width + 0.5)), side
    return side, max(1, math.floor(width * side / height + 0.5))


def _area_weights(n_in: int, n_out: int) -> np.ndarray:
    """``(n_out, n_in)`` matrix averaging each output cell's share of input cells."""
    edges = np.arange(n_out + 1) * (n_in / n_out)
    lo, hi = edges[:-1, None], edges[1:, None]
    j = np.arange(n_in)[None, :]
    overlap = np.clip(np.minimum(hi, j + 1) - np.maximum(lo, j), 0, None)
    return overlap / (n_in / n_out)


def resize_area(px: np.ndarray, height: int, width: int) -> np.ndarray:
    """Area-averaging resize to ``height x width``, rounded back to 8 bits."""
    h, w, c = px.shape
    if (h, w) == (height, width):
        return px
    wy = _area_weights(h, height)
    wx = _area_weights(w, width)
    rows = np.tensordot(wy, px.astype(np.float64), axes=(1, 0))  # (height, w, c)
    out = np.tensordot(rows, wx, axes=(1, 1)).transpose(0, 2, 1)  # (height, width, c)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def fit_image(px: np.ndarray, side: int) -> np.ndarray:
    return resize_area(px, *fit_size(px.shape[0], px.shape[1], side))


def grey_vector(px: np.ndarray, width: int, scale: str = "sum") -> np.ndarray:
    """Column-major grey values zero-padded to ``width``.

    ``None`` when the image has more pixels than ``width``.
    """
    c = px.shape[2]
    values = px[:, :, :3].astype(np.float64).sum(axis=2) if c >= 3 else 3.0 * px[:, :, 0].astype(np.float64)
    values = values / (255.0 if scale == "sum" else 765.0)
    flat = values.T.reshape(-1)
    if flat.size > width:
        return None
    out = np.zeros(width, dtype=np.float32)
    out[: flat.size] = flat
    return out


def colour_vector(px: np.ndarray, width: int) -> np.ndarray:
    """Interleaved column-major ``r,g,b`` over 255, padded or cut to ``width``."""
    c = px.shape[2]
    rgb = px[:, :, :3] if c >= 3 else np.repeat(px[:, :, :1], 3, axis=2)
    flat = (rgb.astype(np.float64) / 255.0).transpose(1, 0, 2).reshape(-1)
    out = np.zeros(width, dtype=np.float32)
    n = min(width, flat.size)
    out[:n] = flat[:n]
    return out


def _info_frame(images: pd.Series, side: int | None) -> pd.DataFrame:
    hs, ws, cs = [], [], []
    for data in images:
        px = decode_image(data)
        if px is not None and side is not None:
            px = fit_image(px, side)
        if px is None:
            hs.append(None), ws.append(None), cs.append(None)
        else:
            hs.append(px.shape[0]), ws.append(px.shape[1]), cs.append(px.shape[2])
    return pd.DataFrame(
        {"height": pd.array(hs, dtype="Int32"), "width": pd.array(ws, dtype="Int32"), "channels": pd.array(cs, dtype="Int32")}
    )


@F.pandas_udf(INFO_TYPE)
def _image_info(images: pd.Series) -> pd.DataFrame:
    return _info_frame(images, None)


def _once(udf):
    """The UDF marked non-deterministic so Catalyst evaluates it once per row.

    Decoding is a pure function, but a filter on a deterministic UDF's result
    is pushed below the projection (or a join) and the UDF is then planned
    twice; the mark keeps the single, expensive evaluation where it is."""
    return udf.asNondeterministic()


def image_info(image: Column) -> Column:
    """Struct ``(height, width, channels)`` of the decoded image; fields are null
    when the bytes are null, empty or not a complete image."""
    return _once(_image_info)(image)


def resized_info(image: Column, side: int) -> Column:
    """Struct ``(height, width, channels)`` after the fit-resize to ``side``."""

    @F.pandas_udf(INFO_TYPE)
    def _resized(images: pd.Series) -> pd.DataFrame:
        return _info_frame(images, side)

    return _once(_resized)(image)


#: Vectors that a task holds before it hands them on.
VECTORS_AT_ONCE = 500


def _vectors(image: Column, vector: Callable[[np.ndarray], np.ndarray | None]) -> Column:
    """``vector`` of every decodable image, else null. A vector is often far larger than its
    stored image, so a batch of images is answered in several parts."""

    @F.pandas_udf(VECTOR_TYPE)
    def _parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for images in batches:
            for start in range(0, len(images), VECTORS_AT_ONCE):
                decoded = map(decode_image, images.iloc[start : start + VECTORS_AT_ONCE])
                yield pd.Series([None if px is None else vector(px) for px in decoded], dtype=object)

    return _once(_parts)(image)


def grey_features(image: Column, side: int, scale: str = "sum") -> Column:
    """Grey vector of width ``side*side`` after the fit-resize; null if undecodable."""
    width = side * side

    return _vectors(image, lambda px: grey_vector(fit_image(px, side), width, scale))


def colour_features(image: Column, side: int) -> Column:
    """Colour vector of width ``3*side*side`` after the fit-resize; null if undecodable."""
    width = 3 * side * side

    return _vectors(image, lambda px: colour_vector(fit_image(px, side), width))


COLOUR_SUMS = ("pixels", "red", "green", "blue", "red_sq", "green_sq", "blue_sq")


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COLOUR_SUMS]))
def _colour_sums(images: pd.Series) -> pd.DataFrame:
    rows = []
    for data in images:
        px = decode_image(data)
        if px is None:
            rows.append([None] * len(COLOUR_SUMS))
            continue
        rgb = (px[:, :, :3] if px.shape[2] >= 3 else np.repeat(px, 3, axis=2)).reshape(-1, 3).astype(np.int64)
        rows.append([len(rgb), *rgb.sum(axis=0).tolist(), *(rgb * rgb).sum(axis=0).tolist()])
    return pd.DataFrame(rows, columns=list(COLOUR_SUMS), dtype="Int64")


def colour_sums(image: Column) -> Column:
    """Struct of the pixel count and, per colour channel, the sum and the sum of
    squares of its values; fields are null when the image does not decode."""
    return _once(_colour_sums)(image)


def content_status(image: Column, info: Column) -> Column:
    """``'null'``, ``'empty'``, ``'undecodable'`` or ``'ok'`` for stored bytes."""
    return (
        F.when(image.isNull(), "null")
        .when(F.length(image) == 0, "empty")
        .when(info.getField("height").isNull(), "undecodable")
        .otherwise("ok")
    )
