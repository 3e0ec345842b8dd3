"""Static binary fuse filters over 64-bit keys, built with NumPy.

A filter holds one byte per slot, about 1.13 slots per key. It answers "maybe"
for every key it was built from and for about 0.4% of all others. It cannot be
changed once built, which suits data that never changes either.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEAD = struct.Struct("<QII")


def _spread(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys + np.full(1, seed, np.uint64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, starts: int) -> np.ndarray:
    """Three slots per key, in three neighbouring segments."""
    first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    base = first // np.uint64(segment) * np.uint64(segment)
    inner = (first, h >> np.uint64(18), h)
    return np.stack([base + np.uint64(i * segment) + (inner[i] & mask) for i in range(3)]).astype(np.int64)


def _print(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(40))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of ``keys`` (uint64, repeats allowed) as bytes."""
    keys = np.unique(keys)
    n = len(keys)
    segment = 1 << max(2, min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    room = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3))) * n
    segments = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, 1000):
        if seed % 20 == 0:
            segments += max(1, segments // 20)
        h = _spread(keys, seed)
        slots = _slots(h, segment, segments * segment)
        order = _peel(slots, (segments + 2) * segment)
        if order is None:
            continue
        table = np.zeros((segments + 2) * segment, np.uint8)
        prints = _print(h)
        # A key sets the slot that was its own when it was taken out; keys
        # taken out later never use that slot, so go back from the last.
        for taken, own in reversed(order):
            others = table[slots[0, taken]] ^ table[slots[1, taken]] ^ table[slots[2, taken]]
            table[own] = prints[taken] ^ others
        return _HEAD.pack(seed, segment, segments) + table.tobytes()
    raise RuntimeError(f"no filter found for {n} keys")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of ``(keys, own slot)``: each key alone in its slot among the
    keys still there. None if some keys are never alone."""
    keys = np.arange(slots.shape[1])
    count = np.bincount(slots.ravel(), minlength=size)
    total = np.zeros(size, np.int64)
    np.add.at(total, slots.ravel(), np.tile(keys, 3))
    order, left, near = [], len(keys), np.arange(size)
    while left:
        alone = near[count[near] == 1]
        if not len(alone):
            return None
        taken, at = np.unique(total[alone], return_index=True)
        order.append((taken, alone[at]))
        touched = slots[:, taken].ravel()
        np.subtract.at(count, touched, 1)
        np.subtract.at(total, touched, np.tile(taken, 3))
        left -= len(taken)
        near = np.unique(touched)
    return order


def may_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may have been built from it."""
    seed, segment, segments = _HEAD.unpack_from(filter_bytes)
    table = np.frombuffer(filter_bytes, np.uint8, offset=_HEAD.size)
    h = _spread(keys, seed)
    a, b, c = _slots(h, segment, segments * segment)
    return _print(h) == table[a] ^ table[b] ^ table[c]
