"""Longest common extensions in a sequence, from its suffix tree.

The tree is built online with suffix links. A walk over it visits the leaves,
the suffixes, in alphabetical order; between two leaves it comes no higher
than their lowest common ancestor. The depths of those turning points, with
the least of each stretch of 1, 2, 4, ... of them, answer in constant time how
far any two suffixes agree.
"""

from __future__ import annotations

import numpy as np


def build(symbols: list[int]) -> tuple[list[int], list[int], dict[int, int]]:
    """The suffix tree of ``symbols``, whose last one must occur nowhere else:
    where each node's edge starts and ends, and the child for a node and
    symbol under ``node * width + symbol``. Leaves end with the sequence."""
    n, width = len(symbols), max(symbols) + 1
    begins, ends, links, children = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(begins)
                begins.append(i)
                ends.append(n)
                links.append(0)
                above = node
            else:
                begin = begins[child]
                span = ends[child] - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if symbols[begin + length] == symbol:
                    if unlinked:
                        links[unlinked] = node
                    length += 1
                    break
                above = children[key] = len(begins)
                begins += (begin, i)
                ends += (begin + length, n)
                links += (0, 0)
                begins[child] = begin + length
                children[above * width + symbol] = above + 1
                children[above * width + symbols[begin + length]] = child
            if unlinked:
                links[unlinked] = above
            unlinked = above
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return begins, ends, children


class Extensions:
    """How far the suffixes of a sequence of numbers from 0 agree, and their order."""

    def __init__(self, symbols: list[int]):
        n = self.n = len(symbols)
        # 0 ends the sequence, so that no suffix begins another and shorter ones sort first.
        begins, ends, children = build([s + 1 for s in symbols] + [0])
        width = max(symbols, default=0) + 2
        keys = np.fromiter(children, np.int64, len(children))
        order = np.argsort(keys)
        child = np.fromiter(children.values(), np.int64, len(children))[order]
        del children
        parent = keys[order] // width
        # Whether an edge only ends the sequence; it is the first of its node.
        self.closes = (keys[order] % width == 0).tolist()
        self.child, self.first = child.tolist(), np.searchsorted(parent, np.arange(len(begins) + 1)).tolist()
        self.spans = (np.array(ends) - np.array(begins)).tolist()
        self.leaves, turns = self.walk(backwards=False)
        self.rank = np.empty(n + 1, np.int64)
        self.rank[self.leaves] = np.arange(n + 1)
        self.least = [np.array(turns[1:], np.int32)]
        reach = 1
        while 2 * reach <= n:
            last = self.least[-1]
            self.least.append(np.minimum(last[:-reach], last[reach:]))
            reach *= 2

    def walk(self, backwards: bool) -> tuple[list[int], list[int]]:
        """The suffixes in alphabetical order, and the depth of the turning
        point before each. With ``backwards`` greater symbols come first, and
        the end of the sequence still before all."""
        child, first, spans, total = self.child, self.first, self.spans, self.n + 1
        leaves, turns = [], []
        nodes, depths = [0], [0]
        turn = total
        while nodes:
            node, above = nodes.pop(), depths.pop()
            turn = min(turn, above)
            low, high = first[node], first[node + 1]
            depth = above + spans[node]
            if low == high:
                leaves.append(total - depth)
                turns.append(turn)
                turn = total
                continue
            # What is put on the stack last is visited first.
            below = child[low:high]
            if not backwards:
                below.reverse()
            elif self.closes[low]:
                below = below[1:] + below[:1]
            nodes += below
            depths += [depth] * len(below)
        return leaves, turns

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal symbols from positions ``a`` and ``b`` on, ``a`` not being ``b``."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), np.int64)
        for i in np.unique(level):
            at = np.flatnonzero(level == i)
            out[at] = np.minimum(self.least[i][low[at]], self.least[i][high[at] - (1 << int(i))])
        return out
