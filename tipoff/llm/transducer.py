"""Counts per text from one pass of a byte transducer, and a hash table of its words.

The transducer reads UTF-8 bytes through a table of byte classes. Its state is
whether it is inside a word, and that depends on the last byte's class alone,
so the pass over a whole batch of texts is a table lookup. Where the state
changes a word starts or ends. The spans go into an open-addressing hash
table, in which equal hashes are confirmed byte by byte, so the number of
distinct words is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Byte classes, as bits: white space, capital A-Z, symbol, continuation byte.
SPACE, CAPITAL, SYMBOL, CONTINUATION = 1, 2, 4, 8
CLASSES = np.zeros(256, np.uint8)
CLASSES[[0x20, *range(0x09, 0x0E)]] = SPACE
CLASSES[ord("A") : ord("Z") + 1] = CAPITAL
CLASSES[list(b"#$%&*|")] = SYMBOL
CLASSES[0x80:0xC0] = CONTINUATION

#: Texts are read in groups of about this many bytes, longer ones alone.
GROUP = 4_000_000
#: Words of more bytes than this are hashed and compared one by one.
LONG = 128
MIX = np.uint64(0x9E3779B97F4A7C15)
# Keeps the first n bytes of a little-endian word of eight.
KEPT = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


class Words:
    """Word spans of a group of texts: text number, first byte and length."""

    def __init__(self, data: np.ndarray, text: np.ndarray, start: np.ndarray, length: np.ndarray):
        self.data, self.text, self.start, self.length = data, text, start, length
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))

    def chunks(self, rows: np.ndarray, offset: int) -> np.ndarray:
        """Up to eight bytes of each word from ``offset``, zeros after its end."""
        left = np.minimum(self.length[rows] - offset, 8)
        return self.eights[self.start[rows] + offset] & KEPT[left]

    def spelled(self, row: int) -> bytes:
        return self.data[self.start[row] : self.start[row] + self.length[row]].tobytes()

    def hashes(self) -> np.ndarray:
        """A hash of each word and its text's number."""
        out = (self.text.astype(np.uint64) + np.uint64(1)) * MIX ^ self.length.astype(np.uint64)
        rows, offset = np.flatnonzero(self.length <= LONG), 0
        while len(rows):
            mixed = (out[rows] ^ self.chunks(rows, offset)) * MIX
            out[rows] = mixed ^ (mixed >> np.uint64(29))
            offset += 8
            rows = rows[self.length[rows] > offset]
        for row in np.flatnonzero(self.length > LONG):
            out[row] ^= np.uint64(hash(self.spelled(row)) & (2**64 - 1))
        return out

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` are of one text and spelled alike."""
        equal = (self.text[a] == self.text[b]) & (self.length[a] == self.length[b])
        rows, offset = np.flatnonzero(equal & (self.length[a] <= LONG)), 0
        while len(rows):
            equal[rows] = self.chunks(a[rows], offset) == self.chunks(b[rows], offset)
            offset += 8
            rows = rows[equal[rows] & (self.length[a[rows]] > offset)]
        for row in np.flatnonzero(equal & (self.length[a] > LONG)):
            equal[row] = self.spelled(a[row]) == self.spelled(b[row])
        return equal

    def first_of_their_kind(self) -> np.ndarray:
        """One word for each distinct spelling in each text, by insertion into
        a hash table: a word takes a free place, finds its like, or moves on."""
        size = 1 << max(4, int(2 * len(self.start)).bit_length())
        held = np.full(size, -1)
        mixed = self.hashes()
        place = (mixed >> np.uint64(32) ^ mixed) & np.uint64(size - 1)
        place = place.astype(np.int64)
        waiting = np.arange(len(self.start))
        kept = []
        while len(waiting):
            free = held[place] < 0
            held[place[free]] = waiting[free]
            owner = held[place]
            kept.append(waiting[owner == waiting])
            settled = owner == waiting
            alike = np.flatnonzero(~settled & (mixed[owner] == mixed[waiting]))
            settled[alike] = self.same(waiting[alike], owner[alike])
            waiting, place = waiting[~settled], (place[~settled] + 1) & (size - 1)
        return np.concatenate(kept) if kept else waiting


def _counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of the texts between neighbouring ``offsets`` of ``data``."""
    classes = CLASSES[data]
    per_text = lambda at: np.diff(np.searchsorted(at, offsets))
    inside = (classes & SPACE) == 0
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    # Between texts the transducer starts anew, outside any word.
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    words = Words(data, np.searchsorted(offsets, start, "right") - 1, start, end + 1 - start)
    texts = len(offsets) - 1
    return {
        "n_words": per_text(start),
        "n_distinct": np.bincount(words.text[words.first_of_their_kind()], minlength=texts),
        "n_capitals": per_text(np.flatnonzero(classes == CAPITAL)),
        "n_symbols": per_text(np.flatnonzero(classes == SYMBOL)),
        "n_code_points": np.diff(offsets) - per_text(np.flatnonzero(classes == CONTINUATION)),
    }


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """``n_words``, ``n_distinct`` words, ``n_capitals``, ``n_symbols`` and
    ``n_code_points`` of each text; nulls count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    parts, first = [], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP, "right")) - 1)
        low, high = offsets[first], offsets[last]
        parts.append(_counts(data[low:high], offsets[first : last + 1] - low))
        first = last
    names = ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_code_points")
    return {n: np.concatenate([p[n] for p in parts]) if parts else np.zeros(0, np.int64) for n in names}
