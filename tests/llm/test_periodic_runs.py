"""Periodic runs against brute force, on made-up words."""

import random

from offerscope.llm import periodic_runs


def every_run(words, least=0):
    """All runs by trying every period and start."""
    n, spans = len(words), {}
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            k = i
            while k + p < n and words[k] == words[k + p]:
                k += 1
            if k - i >= p:
                spans.setdefault((i, k + p - i), p)  # the smallest period comes first
            i = k + 1
    return sorted((s, length, p) for (s, length), p in spans.items() if length >= least)


def test_runs_equal_brute_force():
    random.seed(2)
    for _ in range(3000):
        words = [random.randrange(random.choice((1, 2, 3))) for _ in range(random.randrange(30))]
        words[5:5] = words[:random.randrange(8)] * random.randrange(5)
        assert periodic_runs.runs(words) == every_run(words), words


def test_runs_of_texts(spark):
    random.seed(4)
    texts = [None, "", " \n ", "one", "a " * 12, "a " * 11, " ".join(f"w{i}" for i in range(50)), "x y\tz " * 300]
    for _ in range(150):
        words = [f"w{random.randrange(random.choice((2, 4, 40)))}" for _ in range(random.randrange(80))]
        at = random.randrange(len(words) + 1)
        words[at:at] = words[at:at + random.randrange(1, 12)] * random.randrange(6)
        texts.append(" ".join(words + words[:20]))
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, collapsed int")
    rows = periodic_runs.periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        want = every_run(words, 12)
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == want, r.doc_id
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_long_repetitive_text():
    assert periodic_runs.runs(["a"] * 30_000) == [(0, 30_000, 1)]
