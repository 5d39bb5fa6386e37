"""Near copies, source mixing, toxicity and the pipeline on small made-up rows."""

import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from offerscope.llm import mixing, near_dedup, quality, toxicity


def grouped(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set sizes and groups from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def varied_texts() -> dict[int, str | None]:
    """Made-up texts: chains of edits, copies, a passage that many share, and odd rows."""
    random.seed(11)
    word = lambda: "w%d" % random.randrange(3000)
    passage = [word() for _ in range(60)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "ONE two", "a a a a a a a a", "É a b c d", "é a b c d"]
    for _ in range(12):
        words = [word() for _ in range(random.choice((6, 30, 120)))]
        for _ in range(random.choice((1, 3, 12))):
            texts.append(" ".join(words))
            for _ in range(random.choice((0, 1, 2))):
                words[random.randrange(len(words))] = word()
        texts.append(" ".join(passage + words))
    order = list(range(len(texts)))
    random.shuffle(order)
    return dict(zip(order, texts))


@pytest.mark.parametrize("most", [near_dedup.LOOKUPS, 3000])
def test_near_copies_equal_all_pairs(spark, most):
    texts = varied_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, root int").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_copies(docs, most=most).collect()}
    assert found == grouped(texts)


@pytest.mark.parametrize("most", [20_000, 2000])
def test_dense_groups_split_without_losing_links(spark, most):
    # Made-up texts: every group drifts away from its first text, so that its ends are no longer near.
    random.seed(8)
    texts: dict[int, str | None] = {}
    for g in range(3):
        words = [f"g{g}w{i}" for i in range(60)]
        for _ in range(50):
            if random.random() < 0.3:
                words[random.randrange(60)] = f"n{random.random()}"
            own = list(words)
            for _ in range(random.randrange(3)):
                own[random.randrange(60)] = f"x{random.random()}"
            texts[len(texts)] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_copies(docs, most=most).collect()}
    assert found == grouped(texts)


def test_filled_in_templates_arent_compared(spark, monkeypatch):
    # Made-up product pages: one long template, a few words of their own, no near copies.
    template = " ".join(f"t{i}" for i in range(100))
    docs = spark.createDataFrame([(i, template + " " + " ".join(f"u{i}_{j}" for j in range(15))) for i in range(500)], "doc_id long, text string")
    compared = []
    monkeypatch.setattr(near_dedup, "region_links", lambda sets, *rest: compared.append(sets.count()) or sets.selectExpr("id", "id AS root").limit(0))
    assert near_dedup.near_copies(docs).filter("component_id = doc_id").count() == 500
    assert compared == [0]


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (205, 201), (205, 203)]
    found = {r.id: r.root for r in near_dedup.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100, 203: 201, 205: 201}


def test_orders_hold_every_place_once():
    for n in (1, 2, 3, 64, 65, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 5).tolist()) == list(range(n))


def test_targets_stop_at_the_cap():
    assert mixing.targets([100, 100, 100], [1, 2, 3], 3) == pytest.approx([50, 100, 150])
    assert mixing.targets([10, 1000, 0], [5, 1, 1], 3) == pytest.approx([30, 980, 0])
    assert mixing.targets([], [], 3) == []


def test_mix_meets_targets_and_reruns_agree(spark):
    random.seed(2)
    rows = [(i, " ".join(["x"] * random.randrange(200)) if i % 50 else None, random.choice(["a", "b", "B", None]), i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    taken = {r.id: r for r in mixing.taken_words(mixing.mix(docs)).collect()}
    again = {r.id: r for r in mixing.taken_words(mixing.mix(docs.repartition(5))).collect()}
    assert taken == again and len(taken) == 400
    for source, weight in zip(["B", "a", "b", None], [1, 2, 3, 1]):
        own = [taken[i] for i, _, s, _ in rows if s == source]
        assert {r.target for r in own} == {own[0].target} and own[0].target == pytest.approx(sum(r.size for r in taken.values()) * weight / 7)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 128
    assert all(r.taken <= 3 * r.size for r in taken.values())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in taken.values())
    assert mixing.taken_words(mixing.mix(docs.limit(0))).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    seen = lambda i: zlib.crc32(str(i).encode()) % 5 != 0
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    known = spark.createDataFrame([(i, t) for i, t in truth.items() if seen(i)], "doc_id long, toxic int")
    # Made-up texts: insults plain, with marks, with spaces and with extra letters, and none.
    own = ["you are an idiot and a moron", "you are an i.d.i.o.t and a mo-ron", "you are an i d i o t and a moron", "you are an idxiot and a moroon", "you are a fine person", "", None]
    extra = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(own)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs.select("doc_id", "text").union(extra), known).collect()}
    held = [i for i in truth if not seen(i)]
    assert np.mean([(scores[i] >= 0.5) == truth[i] for i in held]) > 0.96
    assert min(scores[-1 - i] for i in range(3)) > 0.5 > scores[-4] > 2 * max(scores[-1 - i] for i in range(4, 7))


def test_classifiers_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for labels in (none, spark.createDataFrame([(1, 1, 0)], none.schema)):
        assert [r.score for r in quality.quality_scores(docs, labels).collect()] == [0.5] * 3
        assert [r.score for r in toxicity.toxicity_scores(docs, labels).collect()] == [0.0] * 3
        assert quality.good_documents(docs, labels).count() == 3
        assert quality.quality_scores(docs.limit(0), labels).count() == toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_pipeline_on_repeated_rows_and_on_none(spark, scratch):
    # Made-up corpus: every row twice, a null text among them.
    rows = [(i, f"text {i} " * 9 if i else None, "en", "web", 5) for i in range(5)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, scratch).collect()) == [0, 1, 2, 3, 4]
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_pipeline_stages_take_effect(spark, data_root):
    folder, rows = f"{data_root}/sf0.001", []
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        rows.append(docs.count())
    assert 200 > rows[0] > rows[1] >= rows[2] > 100
    last = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(last.columns) and last.count() >= docs.count()
