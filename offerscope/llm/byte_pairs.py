"""Texts as token ids of a byte-level byte-pair vocabulary, and ids as the bytes they stand for.

The ``tiktoken`` library does both from a local rank file. It splits a text by
a pattern and encodes each match on its own, so a long text may be cut wherever
a match is sure to end, and its parts encoded one after the other.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.llm.common import utf8

#: Splits text into contractions, words, numbers, symbols and white space, each with at most one space before it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a longer text is cut at the next safe place.
BLOCK = 1 << 16
#: No match goes on from a character that isn't white space to one that is.
SAFE = re.compile(r"\S(?=[ \n])")
#: White space this long overflows the stack of the pattern's engine. It is a single match, all but its last character if text follows.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{4096,}")


@lru_cache(maxsize=4)
def encoding(ranks: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The library's encoder for a rank file (lines of a base64 token and its rank), without special tokens."""
    with open(ranks, "rb") as f:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(ranks, pat_str=pattern, mergeable_ranks=table, special_tokens={})


def blocks(text: str) -> Iterator[str]:
    """The text in parts of some ``BLOCK`` characters that encode as they do within it."""
    start = 0
    while len(text) - start > BLOCK and (cut := SAFE.search(text, start + BLOCK)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode(text: str, encoder: tiktoken.Encoding) -> np.ndarray:
    """Ids of the whole text, as the library gives them."""
    parts, start = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        parts += map(encoder.encode_to_numpy, blocks(text[start:space.start()]))
        parts.append(np.array(encoder._encode_single_piece(text[space.start():end]), np.uint32))
        start = end
    parts += map(encoder.encode_to_numpy, blocks(text[start:]))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def encode_texts(docs: DataFrame, ranks: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id column and ``ids``: the whole text's token ids, each as four bytes, the lowest first.

    ``ranks`` is a rank file that every executor can open. Null and empty texts
    have no ids; strings that look like special tokens are ordinary text.
    Repeated rows stay repeated, and other columns are left out.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            ids = (encode(t.decode("utf-8", "replace"), encoder).astype("<u4").tobytes() for t in batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(docs[id].alias("id"), utf8(text).alias("text"))
    return rows.mapInArrow(encoded, f"id {kind}, ids binary").withColumnRenamed("id", id)


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids", out: str = "bytes") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for as another column.

    Tokens may end within a character, so any ids give bytes, but only those of
    a whole text are sure to be UTF-8. Null ids give null. An id that the
    vocabulary lacks is an error.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(ranks).decode_bytes
        for batch in batches:
            found = (None if i is None else decode(np.frombuffer(i, "<u4").tolist()) for i in batch.column(ids).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, out])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{kinds}, `{out}` binary")
