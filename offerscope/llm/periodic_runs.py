"""Periodic runs in texts: stretches of words that repeat with a fixed period, found exactly.

The suffix automaton of the words holds every substring, and its links form a
tree in which the suffixes of any prefix are the path from that prefix's state
to the root. Each word in turn recolours its path with its own position, as
the access operation of a link-cut tree does. What the path held before tells
where these suffixes ended last: if those of up to ``n`` words ended ``p``
words ago, and ``p <= n``, the last ``n + p`` words have period ``p``. Such
squares of one start and period make up a run.

A run of 12 words or more has each of its words in some window of six words
that occurs in it twice. Only stretches of such windows go through the
automaton, which spares it most of an ordinary text.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from offerscope.llm.common import utf8


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Of the automaton of ``words``: each state's greatest length and suffix link, and the state of each prefix."""
    length, link, go, ends = [0], [-1], [{}], []
    last = 0
    for word in words:
        state, at = len(length), last
        length.append(length[last] + 1)
        link.append(0)
        go.append({})
        while at >= 0 and word not in go[at]:
            go[at][word] = state
            at = link[at]
        if at >= 0:
            to = go[at][word]
            if length[to] != length[at] + 1:  # only the shorter substrings of that state end here
                split = len(length)
                length.append(length[at] + 1)
                link.append(link[to])
                go.append(go[to].copy())
                link[to] = split
                while at >= 0 and go[at].get(word) == to:
                    go[at][word] = split
                    at = link[at]
                to = split
            link[state] = to
        ends.append(state)
        last = state
    return length, link, ends


class ColouredPaths:
    """A link-cut tree over the given parents; ``access`` gives a whole path to the root one colour.

    Every path of one colour is a splay tree ordered by depth. Its root holds
    the colour, and as ``up`` the parent of the path's top node.
    """

    def __init__(self, parents: list[int]):
        self.up = list(parents)
        self.above, self.below, self.colour = ([-1] * len(parents) for _ in range(3))

    def rotate(self, x: int, p: int) -> None:
        """Lift ``x`` over its parent ``p`` in their splay tree."""
        up, above, below = self.up, self.above, self.below
        g = up[p]
        if g >= 0:
            if above[g] == p:
                above[g] = x
            elif below[g] == p:
                below[g] = x
        if above[p] == x:
            moved = above[p] = below[x]
            below[x] = p
        else:
            moved = below[p] = above[x]
            above[x] = p
        if moved >= 0:
            up[moved] = p
        up[x], up[p] = g, x
        self.colour[x] = self.colour[p]

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, above, below = self.up, self.above, self.below
        while (p := up[x]) >= 0 and (above[p] == x or below[p] == x):
            g = up[p]
            if g >= 0 and (above[g] == p or below[g] == p):
                if (above[g] == p) == (above[p] == x):
                    self.rotate(p, g)
                else:
                    self.rotate(x, p)
                    p = g
            self.rotate(x, p)

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``node`` to the root; returns its former colours, each with its deepest node on the path."""
        found, lower, x = [], -1, node
        while x >= 0:
            self.splay(x)
            before = self.colour[x]
            if before >= 0:
                found.append((before, x))
            if (rest := self.below[x]) >= 0:
                self.colour[rest] = before  # deeper nodes are off this path and keep their colour
            self.below[x] = lower
            lower, x = x, self.up[x]
        self.colour[lower] = colour
        return found


def runs(words: list) -> list[tuple[int, int, int]]:
    """All maximal runs as (start, length, period), with the smallest period and at least two of it."""
    length, link, ends = suffix_automaton(words)
    access, last = ColouredPaths(link).access, {}
    for i, state in enumerate(ends):
        for before, node in access(state, i):
            period = i - before
            if period <= length[node]:
                last[before - length[node] + 1, period] = i
    return sorted((start, end - start + 1, period) for (start, period), end in last.items())


def repeated(hashes: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Marks the words in windows of ``width`` words that their owner has twice or more; an owner's words lie together."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(len(hashes), bool)
    window = owner[:n].astype(np.uint64)
    for i in range(width):
        window = (window ^ hashes[i:n + i]) * np.uint64(0x9E3779B97F4A7C15)
        window ^= window >> np.uint64(29)
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    twice &= owner[:n] == owner[width - 1:]
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[:n] += twice
    edges[width:] -= twice
    return np.cumsum(edges[:-1]) > 0


def stretches(texts: list[list[bytes]], width: int) -> list[tuple[int, int, int]]:
    """(text, start, end) of the stretches of words that may hold runs with ``width`` words beyond their first period."""
    n = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for words in texts for w in words), np.uint64, n.sum())
    text, at = np.repeat(np.arange(len(n)), n), np.arange(n.sum())
    first, owner = np.cumsum(n) - n, text
    # What repeats only in another stretch drops out in the next pass.
    for _ in range(3):
        kept = repeated(hashes, owner, width)
        hashes, text, at = hashes[kept], text[kept], at[kept]
        owner = np.cumsum(np.r_[True, (np.diff(at) > 1) | (np.diff(text) > 0)][:len(at)])
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    ends = np.r_[starts[1:], len(owner)][:len(starts)] - 1
    return list(zip(text[starts].tolist(), (at[starts] - first[text[starts]]).tolist(), (at[ends] - first[text[starts]] + 1).tolist()))


def periodic_runs(docs: DataFrame, least: int = 12, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of every whole text: the id column, ``n_words``, ``runs`` (start, length, period) and ``collapsed``.

    A run is a stretch of at least ``least`` words, and of two periods, in
    which words a period apart are the same; no neighbouring word continues it.
    Runs may overlap and come by start, then period; words count from 0 and end
    at white space. ``collapsed`` is the text without what repeats: of each run
    the first period stays, and single spaces join the words. Null and empty
    texts have no words and no runs. Repeated rows stay repeated. The automaton
    takes about a kilobyte for each word of the longest repetitive stretch.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            texts = [t.split() for t in batch.column("text").to_pylist()]
            own: list[list[dict]] = [[] for _ in texts]
            for i, start, end in stretches(texts, (least + 1) // 2):
                own[i] += [{"start": start + s, "length": n, "period": p} for s, n, p in runs(texts[i][start:end]) if n >= least]
            collapsed = []
            for words, some in zip(texts, own):
                if some:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for r in some:
                        edges[r["start"] + r["period"]] += 1
                        edges[r["start"] + r["length"]] -= 1
                    words = compress(words, np.cumsum(edges[:-1]) == 0)
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, texts), pa.int64()), pa.array(own, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(docs[id].alias("id"), utf8(text).alias("text"))
    return rows.mapInArrow(found, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed("id", id)
