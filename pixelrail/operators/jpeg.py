"""JPEG bytes to pixels: baseline, extended sequential and progressive files with
Huffman coding and 8-bit samples, grey or three components.

Coefficients are read bit by bit in Python into one 16-bit array per component;
the inverse transform, upsampling and colour conversion are numpy operations over
the whole image.
"""

from __future__ import annotations

import re
import struct
from array import array
from dataclasses import dataclass, field

import numpy as np

SIGNATURE = b"\xff\xd8"
FRAMES = {0xC0: False, 0xC1: False, 0xC2: True}  # frame marker: progressive or not
END, SCAN, QUANTISERS, HUFFMAN, RESTART_INTERVAL, ADOBE = 0xD9, 0xDA, 0xDB, 0xC4, 0xDD, 0xEE
# Entropy-coded data runs up to the first marker that is neither a stuffed zero nor a restart.
SCAN_END = re.compile(rb"\xff+[^\x00\xff\xd0-\xd7]", re.DOTALL)
RESTART = re.compile(rb"\xff+[\xd0-\xd7]")

# Row-major place of each coefficient: diagonals of the 8x8 block, direction alternating.
ZIGZAG = [
    8 * y + x
    for y, x in sorted(
        ((y, x) for y in range(8) for x in range(8)),
        key=lambda p: (p[0] + p[1], p[0] if (p[0] + p[1]) % 2 else p[1]),
    )
]
# Cosine basis: row u holds frequency u at the eight sample positions.
BASIS = np.array(
    [[(0.5 if u else 8**-0.5) * np.cos((2 * x + 1) * u * np.pi / 16) for x in range(8)] for u in range(8)]
)


class BrokenJpeg(ValueError):
    """The bytes are no complete JPEG file of a supported kind."""


@dataclass
class Component:
    h: int  # samples per unit across and down
    v: int
    quantiser: int
    across: int = 0  # blocks that hold image content
    down: int = 0
    row: int = 0  # blocks stored per row, padded to whole units
    coefficients: array = field(default_factory=lambda: array("h"))


class Bits:
    """Bits of one restart interval, read from the front."""

    def __init__(self, data: bytes) -> None:
        data = data.replace(b"\xff\x00", b"\xff")
        self.size = 8 * len(data)
        padded = np.frombuffer(data + b"\xff" * 6, np.uint8).astype(np.int32)
        # The 24 bits that start at each byte hold any 16 bits starting within it.
        self.windows = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]).tolist()
        self.at = 0

    def take(self, n: int) -> int:
        value = (self.windows[self.at >> 3] >> (8 - (self.at & 7)) & 0xFFFF) >> (16 - n)
        self.at += n
        return value

    def symbol(self, table: tuple[bytes, bytes]) -> int:
        ahead = self.windows[self.at >> 3] >> (8 - (self.at & 7)) & 0xFFFF
        length = table[0][ahead]
        if not length:
            raise BrokenJpeg("unknown code")
        self.at += length
        return table[1][ahead]

    def signed(self, n: int) -> int:
        """An ``n``-bit magnitude; values with a leading zero are negative."""
        if not n:
            return 0
        value = self.take(n)
        return value if value >> (n - 1) else value - (1 << n) + 1


def _huffman_table(counts: bytes, symbols: bytes) -> tuple[bytes, bytes]:
    """Code length and symbol for every possible next 16 bits (length 0: no code)."""
    lengths = np.repeat(np.arange(1, 17), np.frombuffer(counts, np.uint8))
    spans = 1 << (16 - lengths)
    if spans.sum() > 1 << 16 or len(symbols) != len(lengths):
        raise BrokenJpeg("bad code table")
    by_length = np.repeat(lengths.astype(np.uint8), spans).tobytes()
    by_symbol = np.repeat(np.frombuffer(symbols, np.uint8), spans).tobytes()
    return by_length.ljust(1 << 16, b"\0"), by_symbol.ljust(1 << 16, b"\0")


class ScanPass:
    """One scan's pass over blocks: a range of coefficients at one bit position."""

    def __init__(self, first: int, last: int, refine: bool, shift: int) -> None:
        self.first, self.last, self.refine, self.shift = first, last, refine, shift
        self.restart()

    def restart(self) -> None:
        self.skip = 0  # blocks left whose coefficients of this scan have ended
        self.previous: dict[int, int] = {}  # last mean value per component

    def block(self, bits: Bits, part: int, values: array, base: int, dc, ac) -> None:
        low = self.first
        if low == 0:
            if self.refine:
                values[base] |= bits.take(1) << self.shift
            else:
                mean = self.previous.get(part, 0) + bits.signed(bits.symbol(dc))
                self.previous[part] = mean
                values[base] = mean << self.shift
            low = 1
        if self.last >= low:
            (self._refine if self.refine else self._read)(bits, values, base, low, ac)

    def _read(self, bits: Bits, values: array, base: int, k: int, table) -> None:
        if self.skip:
            self.skip -= 1
            return
        while k <= self.last:
            zeros, size = divmod(bits.symbol(table), 16)
            if size:
                k += zeros
                if k > self.last:
                    raise BrokenJpeg("coefficient outside its block")
                values[base + ZIGZAG[k]] = bits.signed(size) << self.shift
                k += 1
            elif zeros == 15:
                k += 16
            else:
                self.skip = (1 << zeros) - 1 + bits.take(zeros)
                return

    def _refine(self, bits: Bits, values: array, base: int, k: int, table) -> None:
        step = 1 << self.shift
        while k <= self.last:
            zeros, new = 64, 0  # a block that has ended only refines what it holds
            if not self.skip:
                zeros, size = divmod(bits.symbol(table), 16)
                if size:
                    new = step if bits.take(1) else -step
                elif zeros < 15:
                    self.skip = (1 << zeros) + bits.take(zeros)
                    zeros = 64
            while k <= self.last:
                at = base + ZIGZAG[k]
                k += 1
                if values[at]:
                    if bits.take(1):
                        values[at] += step if values[at] > 0 else -step
                elif zeros:
                    zeros -= 1
                else:
                    values[at] = new
                    break
        if self.skip:
            self.skip -= 1


def _frame(body: bytes, n_bytes: int) -> tuple[int, int, dict[int, Component]]:
    depth, height, width, n = struct.unpack(">BHHB", body[:6])
    if depth != 8 or not height or not width or n not in (1, 3) or len(body) != 6 + 3 * n:
        raise BrokenJpeg("unsupported frame")
    parts = {body[i]: Component(body[i + 1] >> 4, body[i + 1] & 15, body[i + 2]) for i in range(6, len(body), 3)}
    if len(parts) != n or not all(1 <= p.h <= 4 and 1 <= p.v <= 4 for p in parts.values()):
        raise BrokenJpeg("bad components")
    if n == 1:
        for part in parts.values():
            part.h = part.v = 1
    h, v = max(p.h for p in parts.values()), max(p.v for p in parts.values())
    units = -(-width // (8 * h)), -(-height // (8 * v))
    # Every block takes at least one bit, so a header that promises more is false.
    if units[0] * units[1] * sum(p.h * p.v for p in parts.values()) > 8 * n_bytes:
        raise BrokenJpeg("size exceeds the data")
    for p in parts.values():
        p.across, p.down = -(-width * p.h // (8 * h)), -(-height * p.v // (8 * v))
        p.row = units[0] * p.h
        p.coefficients = array("h", bytes(2 * 64 * p.row * units[1] * p.v))
    return height, width, parts


def _read_scan(body: bytes, data: bytes, parts: dict[int, Component], tables: dict, interval: int) -> None:
    n = body[0]
    chosen = [(parts[body[1 + 2 * i]], body[2 + 2 * i]) for i in range(n)]
    first, last, position = body[1 + 2 * n : 4 + 2 * n]
    if not n or first > last or last > 63:
        raise BrokenJpeg("bad scan")
    scan = ScanPass(first, last, bool(position >> 4), position & 15)
    # Per unit: every block as (component number, its values, column, row, step across, step down).
    if n == 1:
        part = chosen[0][0]
        across, down = part.across, part.down
        layout = [(0, part, 0, 0, 1, 1)]
    else:
        part = chosen[0][0]
        across = part.row // part.h
        down = len(part.coefficients) // (64 * part.row * part.v)
        layout = [(i, p, x, y, p.h, p.v) for i, (p, _) in enumerate(chosen) for y in range(p.v) for x in range(p.h)]
    codes = [(tables.get(t >> 4), tables.get(16 + (t & 15))) for _, t in chosen]
    units = across * down
    interval = interval or units
    pieces = RESTART.split(data)
    if len(pieces) < -(-units // interval):
        raise BrokenJpeg("missing restart interval")
    for start, piece in zip(range(0, units, interval), pieces):
        bits = Bits(piece)
        scan.restart()
        for unit in range(start, min(start + interval, units)):
            down_at, across_at = divmod(unit, across)
            for i, p, x, y, dx, dy in layout:
                base = 64 * ((down_at * dy + y) * p.row + across_at * dx + x)
                scan.block(bits, i, p.coefficients, base, *codes[i])
        if bits.at > bits.size:
            raise BrokenJpeg("data ends early")


def _plane(part: Component, quantiser: np.ndarray, h: int, v: int, height: int, width: int) -> np.ndarray:
    """Samples of one component at full size."""
    blocks = np.frombuffer(part.coefficients, np.int16).reshape(-1, 8, 8) * quantiser
    samples = BASIS.T @ blocks @ BASIS + 128.0
    plane = samples.reshape(-1, part.row, 8, 8).transpose(0, 2, 1, 3).reshape(-1, 8 * part.row)
    plane = np.clip(np.rint(plane), 0, 255)
    if (part.h, part.v) != (h, v):
        rows = np.arange(height) * part.v // v
        columns = np.arange(width) * part.h // h
        return plane[rows[:, None], columns]
    return plane[:height, :width]


def _pixels(data: bytes) -> np.ndarray:
    at, frame, tables, quantisers = 2, None, {}, {}
    interval, transform, scanned = 0, None, set()
    while True:
        while data[at] == 0xFF and data[at + 1] == 0xFF:
            at += 1
        if data[at] != 0xFF:
            raise BrokenJpeg("marker expected")
        kind = data[at + 1]
        if kind == END:
            break
        (length,) = struct.unpack(">H", data[at + 2 : at + 4])
        body = data[at + 4 : at + 2 + length]
        at += 2 + length
        if kind in FRAMES:
            frame = _frame(body, len(data))
        elif kind == QUANTISERS:
            while body:
                size = 128 if body[0] >> 4 else 64
                steps = np.zeros(64)
                steps[ZIGZAG] = np.frombuffer(body[1 : 1 + size], ">u2" if size == 128 else np.uint8)
                quantisers[body[0] & 15] = steps.reshape(8, 8)
                body = body[1 + size :]
        elif kind == HUFFMAN:
            while body:
                size = 17 + sum(body[1:17])
                tables[body[0]] = _huffman_table(body[1:17], body[17:size])
                body = body[size:]
        elif kind == RESTART_INTERVAL:
            (interval,) = struct.unpack(">H", body)
        elif kind == ADOBE and body[:5] == b"Adobe":
            transform = body[11]
        elif kind == SCAN:
            end = SCAN_END.search(data, at)
            if frame is None or end is None:
                raise BrokenJpeg("scan without frame or end")
            _read_scan(body, data[at : end.start()], frame[2], tables, interval)
            scanned.update(body[1 : 1 + 2 * body[0] : 2])
            at = end.start()
        elif 0xC0 <= kind <= 0xCF:
            raise BrokenJpeg("unsupported coding")
    if frame is None or scanned != set(frame[2]):
        raise BrokenJpeg("component without data")
    height, width, parts = frame
    h, v = max(p.h for p in parts.values()), max(p.v for p in parts.values())
    planes = [_plane(p, quantisers[p.quantiser], h, v, height, width) for p in parts.values()]
    if len(planes) == 3 and transform != 0 and bytes(parts) != b"RGB":
        y, blue, red = planes[0], planes[1] - 128.0, planes[2] - 128.0
        planes = [y + 1.402 * red, y - 0.344136 * blue - 0.714136 * red, y + 1.772 * blue]
    return np.clip(np.rint(np.stack(planes, axis=2)), 0, 255).astype(np.uint8)


def decode_jpeg(data: bytes) -> np.ndarray | None:
    """``(height, width, 1 or 3)`` uint8 pixels of a complete JPEG, else None.

    A file that is cut short, damaged so that its codes do not add up, arithmetic
    coded, lossless, or of four components is no image here."""
    if data[:2] != SIGNATURE:
        return None
    try:
        return _pixels(data)
    except (BrokenJpeg, IndexError, KeyError, TypeError, OverflowError, struct.error, ValueError):
        return None
