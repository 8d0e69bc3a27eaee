"""Hashes of words and of word n-grams, computed for a whole batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

#: Bytes of text hashed together; bounds the memory of a task.
SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h):
    """Spread the bits of 64-bit hashes."""
    import numpy as np

    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int):
    import numpy as np

    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=1)
def _tables():
    """Lower-cased value, plus one, and white-space mark of each byte."""
    import numpy as np

    value = np.arange(1, 257, dtype=np.uint64)
    value[65:91] += np.uint64(32)
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return value, space


def hash_words(data, offsets):
    """Words of the texts that lie in ``data`` from ``offsets[i]`` to ``offsets[i + 1]``.

    Words are runs of other bytes than space and \\t to \\r, A-Z read as a-z. Returns
    their hashes, first bytes, ends, and the first word of each text (length n + 1)."""
    import numpy as np

    value, space = _tables()
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~space[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends, np.searchsorted(starts, offsets)


def hash_grams(words, k: int):
    """A hash of each ``k`` words in a row (length: words - k + 1, or 0)."""
    import numpy as np

    n = max(0, len(words) - k + 1)
    h = np.zeros(n, np.uint64)
    for i in range(k):
        h = (h + words[i : i + n]) * np.uint64(_BASE)
        h ^= h >> np.uint64(29)
    return mix(h)


def hash_windows(words, k: int):
    """A hash of each ``k`` neighbouring words in every row of a matrix of word hashes."""
    import numpy as np

    n = words.shape[1]
    up, down = _powers(1 << 16)
    sums = np.zeros((len(words), n + 1), np.uint64)
    np.cumsum(words * up[:n], axis=1, out=sums[:, 1:])
    return mix((sums[:, k:] - sums[:, : n - k + 1]) * down[: n - k + 1])


def shingle_sets(data, offsets, k: int) -> Iterator:
    """The sorted distinct ``k``-word shingles of each text, as 64-bit hashes.

    A text of fewer words has one shingle, the whole of it; one without words has none."""
    import numpy as np

    words, _, _, first = hash_words(data, offsets)
    grams = hash_grams(words, k)
    for a, b in zip(first.tolist(), first[1:].tolist(), strict=False):
        if b - a >= k:
            found = np.sort(grams[a : b - k + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield mix(hash_grams(words[a:b], b - a) + np.uint64(b - a))
        else:
            yield grams[:0]
