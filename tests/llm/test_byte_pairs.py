"""Byte-pair encoding against the plain library, on made-up texts."""

import random

import numpy as np

from offerscope.llm import byte_pairs
from offerscope.llm.common import tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"

# Made up for the tests: nulls, odd white space, contractions, special strings and repeated rows.
TEXTS = [None, "", " ", "\n\n x", "it's  they'll\t\tgo <|endoftext|>", "É é 漢字 😀 \x1c \x85 \xa0　x", "a b" * 9, "a b" * 9]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    library = byte_pairs.encoding(tokenizer_file(RANKS))
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, bytes int")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, tokenizer_file(RANKS)), tokenizer_file(RANKS)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert r.bytes == text.encode()
    assert byte_pairs.encode_texts(docs.limit(0), tokenizer_file(RANKS)).count() == 0


def test_long_texts_encode_as_if_uncut(monkeypatch):
    library = byte_pairs.encoding(tokenizer_file(RANKS))
    monkeypatch.setattr(byte_pairs, "BLOCK", 5)
    monkeypatch.setattr(byte_pairs, "LONG_SPACE", byte_pairs.re.compile(byte_pairs.LONG_SPACE.pattern.replace("4096", "3")))
    random.seed(11)
    for _ in range(3000):
        text = "".join(random.choice("ab1' .\n\t\x1c\x85　's漢") for _ in range(random.randrange(40)))
        assert byte_pairs.encode(text, library).tolist() == library.encode_ordinary(text), repr(text)


def test_white_space_of_any_length():
    library = byte_pairs.encoding(tokenizer_file(RANKS))
    for text in ("\n" * 2_000_000 + "x", "x" + " " * 2_000_000, "x" * 1_000_000):
        assert library.decode_bytes(byte_pairs.encode(text, library).tolist()) == text.encode()
