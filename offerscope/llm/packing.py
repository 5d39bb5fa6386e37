"""Packing of documents into training sequences of one fixed length: concatenate, then cut.

All documents form one stream of tokens. The first pass encodes each document
and notes its place within its partition; the partitions' totals, summed in
order, turn these places into places in the whole stream. The second pass cuts
the stream every ``length`` tokens. No document moves between executors, and
every sequence but the last is full.
"""

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerscope.llm.common import stored, utf8

#: Words whose ids each worker remembers. Common words come early, so a full memo stays as it is.
MEMO = 1 << 20
#: Longer words aren't remembered, so that the memo stays small.
SHORT = 64
#: Unknown words encoded in one call: few calls, and short enough for the library's own memo.
TOGETHER = 512


class Encoder:
    """Encodes texts to little-endian 32-bit ids, special tokens not added.

    A vocabulary that drops white space encodes each word on its own, so the
    ids of known words come from a memo. Others encode whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            split = json.load(f)["pre_tokenizer"] or {}
        first = (split.get("pretokenizers") or [split])[0]
        self.by_word = first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
        self.memo: dict[bytes, bytes] = {}

    def words(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word, from one call for many: a token belongs to the word in which it starts."""
        for i in range(0, len(words), TOGETHER):
            some = [w.decode("utf-8", "replace") for w in words[i:i + TOGETHER]]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ends = np.cumsum([len(w) + 1 for w in some])
            starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
            cuts = (4 * np.searchsorted(starts, ends)).tolist()
            ids = np.array(found.ids, "<u4").tobytes()
            yield from (ids[a:b] for a, b in zip([0, *cuts], cuts))

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text."""
        if not self.by_word:
            found = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False)
            return np.array(found.ids, "<u4").tobytes()
        words, memo = text.split(), self.memo
        ids = list(map(memo.get, words))
        if None in ids:
            new = list({w for w, i in zip(words, ids) if i is None})
            known = dict(zip(new, self.words(new)))
            ids = [known[w] if i is None else i for w, i in zip(words, ids)]
            if len(memo) < MEMO:
                memo.update((w, i) for w, i in known.items() if len(w) <= SHORT)
        return b"".join(ids)


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a file, with what it remembers from earlier tasks."""
    return Encoder(path)


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids and its place within its partition: ``id, part, part_start, n_tokens, ids``."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], "<u4").tobytes()
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encode(t) + end for t in batch.column("text").to_pylist()]
            n = np.array([len(i) // 4 for i in ids], np.int64)
            starts = at + np.cumsum(n) - n
            at += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(len(n), part, np.int32)), pa.array(starts), pa.array(n), pa.array(ids, pa.binary())],
                ["id", "part", "part_start", "n_tokens", "ids"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(docs[id].alias("id"), utf8(text).alias("text"))
    return rows.mapInArrow(encoded, f"id {kind}, part int, part_start long, n_tokens long, ids binary")


def pack(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens; only the last sequence is shorter.

    A document is its text's ids followed by ``end_id``; a null or empty text
    is that id alone. One row per piece: the id column, ``start`` (the
    document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (within the sequence) and ``ids`` (little-endian unsigned
    32-bit). Repeated rows are documents of their own.

    The encoded documents are written once to the shared work folder: the
    places found in the first pass belong to exactly those rows.
    """
    encoded = stored(encode_documents(docs, vocabulary, end_id, id, text), "encoded")
    # One row per input partition, so the window and the broadcast stay small: 16 bytes for some 100 MB of text.
    totals = encoded.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    at = encoded.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("part_start"))
    cut = f"""inline(transform(
        sequence(at div {length}, (at + n_tokens - 1) div {length}),
        s -> named_struct(
            'start', greatest(s * {length} - at, 0L),
            'length', least((s + 1) * {length} - at, n_tokens) - greatest(s * {length} - at, 0L),
            'doc_tokens', n_tokens,
            'sequence_id', s,
            'offset', greatest(at - s * {length}, 0L),
            'ids', substring(ids, cast(4 * greatest(s * {length} - at, 0L) + 1 as int),
                             cast(4 * (least((s + 1) * {length} - at, n_tokens) - greatest(s * {length} - at, 0L)) as int)))))"""
    return at.select(F.col("id").alias(id), F.expr(cut))
