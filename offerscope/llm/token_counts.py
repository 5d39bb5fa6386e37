"""Token counts of texts under a byte-level byte-pair vocabulary, without making the tokens.

A piece of text starts as one symbol per byte. The adjacent pair of lowest
rank merges, again and again; the piece's count is its bytes less the merges.
Pairs wait in a heap, symbols in a linked list, so a piece of n bytes takes
O(n log n) steps however long it is.
"""

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from offerscope.llm.common import columns, utf8

#: Pieces remembered by each worker. Common ones come early, so a full memo stays as it is.
MEMO = 1 << 19
#: Longer pieces aren't remembered, so that the memo stays small in texts without white space.
SHORT = 64
#: A run of characters up to the next white space, with the white space before it. No token crosses its ends.
CHUNK = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: White space of other kinds joins tokens in ways that chunks would cut.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class MergeCounter:
    """Counts tokens by the merge ranks of a ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"not a byte-level BPE vocabulary: {path}")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.chunks: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def piece(self, symbols: str) -> int:
        """Tokens of one piece, given as one character per byte."""
        n = len(symbols)
        parts: list[str | None] = list(symbols)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks, heap, merges = self.ranks, [], 0
        for i in range(n - 1):
            if (rank := ranks.get((parts[i], parts[i + 1]))) is not None:
                heap.append((rank, i, parts[i], parts[i + 1]))
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = right[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two has merged with another symbol meanwhile
            parts[i], parts[j] = a + b, None
            right[i] = after = right[j]
            merges += 1
            if after < n:
                left[after] = i
                if (rank := ranks.get((parts[i], parts[after]))) is not None:
                    heapq.heappush(heap, (rank, i, parts[i], parts[after]))
            if (before := left[i]) >= 0 and (rank := ranks.get((parts[before], parts[i]))) is not None:
                heapq.heappush(heap, (rank, before, parts[before], parts[i]))
        return n - merges

    def pieces_of(self, text: str) -> int:
        """Tokens of a text, piece by piece as the vocabulary's own pattern splits it."""
        total = 0
        for symbols, _ in self.split(text):
            count = self.pieces.get(symbols)
            if count is None:
                count = self.piece(symbols)
                if len(self.pieces) < MEMO and len(symbols) <= SHORT:
                    self.pieces[symbols] = count
            total += count
        return total

    def plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        if OTHER_SPACE.search(text):
            return self.pieces_of(text)
        found, chunks = CHUNK.findall(text), self.chunks
        counts = list(map(chunks.get, found))
        if None in counts:
            for i, count in enumerate(counts):
                if count is None:
                    counts[i] = self.pieces_of(found[i])
                    if len(chunks) < MEMO and len(found[i]) <= SHORT:
                        chunks[found[i]] = counts[i]
        return sum(counts)

    def count(self, text: str) -> int:
        """Tokens of a text; a special token written in it counts as one."""
        if self.special is None or not (marks := self.special.findall(text)):
            return self.plain(text)
        return len(marks) + sum(map(self.plain, self.special.split(text)))


@lru_cache(maxsize=4)
def counter(path: str) -> MergeCounter:
    """The worker's counter for a file, with what it remembers from earlier tasks."""
    return MergeCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text: the id column, ``n_bytes`` and ``n_tokens``.

    ``vocabulary`` is a ``tokenizers`` JSON file with a byte-level BPE model
    that every executor can open. No begin or end tokens are counted. A null
    text counts as empty, with no tokens. Repeated rows stay repeated.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary).count
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, texts), pa.int64()), pa.array([count(t.decode("utf-8", "replace")) for t in texts], pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(docs[id].alias("id"), utf8(text).alias("text"))
    return rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id)
