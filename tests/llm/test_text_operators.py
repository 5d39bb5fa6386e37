"""Token counts, packing, repetition, copies, quality, conversations and archives on small made-up rows."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from offerscope.llm import chat, exact_dedup, packing, quality, repetition, token_counts, warc
from offerscope.llm.common import tokenizer_file

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"

# Made up for the tests: nulls, odd white space, special strings, marks and repeated rows.
TEXTS = [None, "", " ", "a", "The cat.\n\nThe  cat. ", "it's <|endoftext|> x<|startoftext|>y", "nb\xa0sp  and\u3000wide \x1c x", "É é e\u0301 ñ 漢字 😀",
         "\\</s> <\\s> [INST]x[/INST]", "one two three four five six seven eight " * 40, "A b", "a B", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(3)


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(tokenizer_file(BYTES))
    for r in token_counts.count_tokens(docs, tokenizer_file(BYTES)).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), text


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_packed_sequences_hold_every_token_once(docs, name):
    library, length = Tokenizer.from_file(tokenizer_file(name)), 64
    pieces = packing.pack(docs, tokenizer_file(name), length).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    sizes = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes.get(p.sequence_id, 0) and p.length > 0
        sizes[p.sequence_id] = p.offset + p.length
    assert sorted(sizes) == list(range(len(sizes))) and all(sizes[i] == length for i in range(len(sizes) - 1))


def test_repeat_lengths_equal_brute_force():
    random.seed(3)
    for _ in range(200):
        x = [random.randrange(random.choice((1, 2, 9))) for _ in range(random.randrange(30))]

        def common(i, j):
            k = 0
            while max(i, j) + k < len(x) and x[i + k] == x[j + k]:
                k += 1
            return k

        want = [max([0] + [common(i, j) for j in range(len(x)) if j != i]) for i in range(len(x))]
        assert repetition.repeat_lengths(np.array(x, np.int64)).tolist() == want


def test_long_repeats_need_little_memory():
    words = np.tile(np.arange(40), 5_000)
    tracemalloc.start()
    assert repetition.repeat_lengths(words)[:2].tolist() == [len(words) - 40, len(words) - 41]
    assert tracemalloc.get_traced_memory()[1] < 20 * words.nbytes
    tracemalloc.stop()


def test_repetition_measures(spark):
    plain = " ".join(f"w{i}" for i in range(100))
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [None, plain, f"{passage} {plain} {passage}", "a # b\na # b\n\n \nc"]
    rows = {r.id: r for r in repetition.repetition_rules(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), id="id").collect()}
    assert rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
    assert rows[1].kept and rows[1].n_repeat_words == 0 and rows[1].word_chars == len(plain) - 99
    assert rows[2].n_repeat_words == 80 and rows[2].longest_repeat == 40 and rows[2].base_failed
    assert (rows[3].n_words, rows[3].n_symbols, rows[3].n_dup_lines) == (7, 2, 1)


def test_trie_stays_near_its_limit_with_shared_beginnings():
    trie = exact_dedup.OwnerTrie(exact_dedup.later, 20_000)
    for i in range(3000):
        trie.add(b"the same long beginning " * 20 + b"%d" % (i * 7919 % 3000), i, 1)
        assert 0 <= trie.held <= 20_000 + 1000
    assert trie.held == exact_dedup.weight(trie.root) - 200
    assert len(list(trie.entries())) == 3000


def test_trie_with_spilled_subtrees_equals_a_dictionary():
    random.seed(5)
    for held in (500, 3000, 1 << 40):
        trie, want = exact_dedup.OwnerTrie(exact_dedup.earlier, held), {}
        for i in range(600):
            text = bytes(random.choice(b"ab") for _ in range(random.randrange(12))) * random.choice((1, 3))
            trie.add(text, i, 1)
            want.setdefault(text, []).append(i)
        assert sorted(trie.entries()) == sorted((t, min(ids), len(ids)) for t, ids in want.items())


def test_exact_copies(docs):
    rows = {r.doc_id: r for r in exact_dedup.exact_copies(docs, keep="largest").collect()}
    assert len(rows) == len(TEXTS)
    assert [rows[i].keep_id for i in (0, 1, 2, 10, 11)] == [1, 1, 2, 11, 11]
    assert rows[10].group_size == 2 and not rows[10].kept and rows[11].kept
    assert rows[7].text_sha256 == hashlib.sha256(TEXTS[7].encode()).hexdigest()
    assert {r.keep_id for r in exact_dedup.exact_copies(docs).filter("doc_id in (0, 1)").collect()} == {0}


def test_quality_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    seen = lambda i: zlib.crc32(str(i).encode()) % 5 != 0
    truth = {r.doc_id: r.quality for r in labels.collect()}
    known = spark.createDataFrame([(i, q) for i, q in truth.items() if seen(i)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, known).collect()}
    held = [i for i in truth if not seen(i)]
    assert np.mean([(scores[i] >= 0.3) == truth[i] for i in held]) > 0.95
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())


def test_conversations_round_trip(spark):
    turns = [(i, t, ("user", "assistant")[t % 2], TEXTS[(i * 3 + t) % len(TEXTS)]) for i in range(6) for t in range(i + 1)] + [(9, None, None, "x")]
    path = tokenizer_file(BYTES)
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), path)
    for r in chat.read_conversations(made, path).collect():
        own = [(role or "", text or "") for i, _, role, text in turns if i == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == own
        assert r.loss_text == "".join(text for role, text in own if role == "assistant")
        assert r.rendered.count("</s>") == r.rendered.count("[INST]") == len(own)


def test_archives_round_trip(spark, scratch):
    noise = random.Random(1).randbytes(9_000_000).hex()  # over 16 MB: its gzip member doesn't end in a zero byte
    pages = [(1, "http://a/ü\r\nx", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", noise), (6, "u", "é")]
    path = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    rows = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == 6 and not any(r.fault for r in rows.values())
    assert {i: r.record_type for i, r in rows.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response", 6: "response"}
    assert rows[1].refers_to == "<urn:page:2>" and rows[1].payload_bytes == 4 and rows[1].payload_digest == rows[2].payload_digest
    assert rows[5].payload == noise.encode() and rows[6].payload == "é".encode()


def test_archives_are_bounded_by_bytes(spark, scratch):
    draw = random.Random(3)
    pages = [(i, "u", draw.randbytes(2_000).hex()) for i in range(400)]  # over 2,000 bytes each when compressed
    path = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, archive_bytes=160_000)
    sizes = [os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-")]
    assert len(sizes) > 3 and max(sizes) < 160_000 + warc.PIECES * 4_000
    assert {r.record_id: r.payload.decode() for r in warc.read_archives(spark, path).collect()} == {f"<urn:page:{i}>": html for i, _, html in pages}


def test_damaged_archives_name_their_fault():
    good = warc.member(1, "u", b"page", 1, "2020-01-01T00:00:00Z")
    assert [r[2] for r in warc.records(good + good[:-4])] == [None, "the archive ends within a record"]
    zipper = zlib.compressobj(6, zlib.DEFLATED, 31)
    changed = zlib.decompress(good, 31)[:-8] + b"pale\r\n\r\n"
    assert [r[2] for r in warc.records(zipper.compress(changed) + zipper.flush())] == ["the block differs from its digest"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none, tokenizer_file(BYTES)).count() == 0
    assert packing.pack(none, tokenizer_file(WORDS)).count() == 0
    assert repetition.repetition_rules(none).count() == 0
    assert exact_dedup.exact_copies(none).count() == 0
