"""Hashed shingle sets of whole texts, computed on Arrow batches with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone.
BLOCK = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20240215)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the base and of its inverse, extended when a text needs it."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data`` and how many words lie before each of
    ``starts`` (row starts, and the end of the data)."""
    space = _IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before = np.concatenate(([True], space[:-1])) | edge[:-1]
    after = np.concatenate((space[1:], [True])) | edge[1:]
    first, last = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space)
    up, down = _powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up, out=sums[1:])
    words = mix((sums[last + 1] - sums[first]) * down[first])
    return words, np.searchsorted(first, starts)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are compared with A-Z in lower case. A shingle is ``width``
    consecutive words; a text with fewer words has all of them as its only
    shingle; nulls and texts without words have none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, "right")) - 1)
        part = data[offsets[row] : offsets[end]]
        if not len(part):
            for _ in range(row, end):
                yield np.zeros(0, np.uint64)
            row = end
            continue
        words, at = _word_hashes(part, offsets[row : end + 1] - offsets[row])
        runs = np.zeros(0, np.uint64)
        if len(words) >= width:
            runs = words[: len(words) - width + 1]
            for k in range(1, width):
                runs = runs * np.uint64(0xFF51AFD7ED558CCD) + words[k : len(words) - width + 1 + k]
            runs = mix(runs)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for i in range(a, b):
                    short = mix(short * np.uint64(0xC4CEB9FE1A85EC53) + words[i : i + 1])
                yield short
            else:
                yield np.zeros(0, np.uint64)
        row = end
