"""A toxicity score for texts: a support vector machine on a string subsequence kernel.

Two words are alike as far as they share subsequences of three letters, where
letters in between cost weight. An insult with gaps or extra characters so
stays close to its plain form. Landmark words stand for the kernel (Nyström): a
text is the sum of its words' likeness to each of them. The landmarks are the
words that tell the labelled texts apart best.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.llm.common import stored, utf8

#: Labelled texts used to fit, landmarks, and words whose likeness each worker remembers.
SAMPLE, LANDMARKS, MEMO = 20_000, 128, 1 << 19
#: Second and third letter of a subsequence, counted from the first, and its weight: each letter in between takes a fifth.
STEPS = [(a, b, 0.8 ** (b - 2)) for b in range(2, 5) for a in range(1, b)]
#: How fast likeness fades with the kernel's distance, and what counts as none.
WIDTH, LEAST = 0.2, 0.1
#: Three letters or more that stand alone, one after the other.
SPACED = re.compile(r"(?<!\S)(?:\w[ .*_-]){2,}\w(?!\S)")
NO_LETTER = re.compile(r"[\W\d_]+")


def words_of(raw: bytes) -> list[bytes]:
    """The words of a UTF-8 text in lower case; letters written apart form a word as well."""
    text = raw.decode("utf-8", "replace").lower()
    return text.encode().split() + [NO_LETTER.sub("", s).encode() for s in SPACED.findall(text)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence code and total weight, once per word and code; words get marks at both ends."""
    marked = [f"\x01{w}\x02" for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.int64) % 61
    owner = np.repeat(np.arange(len(marked)), [len(w) for w in marked])
    keys, weights = [], []
    for a, b, weight in STEPS:
        n = max(0, len(letters) - b)
        one = np.flatnonzero(owner[:n] == owner[b:b + n])
        keys.append(owner[one] << 18 | letters[one] << 12 | letters[one + a] << 6 | letters[one + b])
        weights.append(np.full(len(one), weight))
    key, weight = np.concatenate(keys), np.concatenate(weights)
    order = np.argsort(key, kind="stable")
    key, weight = key[order], weight[order]
    heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    return key[heads] >> 18, key[heads] & (1 << 18) - 1, np.add.reduceat(weight, heads) if len(heads) else weight


@dataclass
class Likeness:
    """Likeness of words to the landmarks, from an index of the landmarks' subsequences."""

    landmarks: list[str]
    memo: dict[bytes, int] = field(default_factory=dict)
    known: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=lambda: [(np.zeros(0, np.int64), np.zeros(0))])

    def __post_init__(self):
        owner, code, weight = subsequences(self.landmarks)
        weight = weight / np.sqrt(np.bincount(owner, weight**2, len(self.landmarks)))[owner]
        order = np.argsort(code, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.ends = np.cumsum(np.bincount(code, minlength=1 << 18))

    def kernel(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, landmark and likeness, sorted by word, where it isn't near 0."""
        m = len(self.landmarks)
        owner, code, weight = subsequences(words)
        weight = weight / np.sqrt(np.bincount(owner, weight**2, len(words)))[owner]
        start = np.where(code > 0, self.ends[code - 1], 0)
        n = self.ends[code] - start
        # No likeness exceeds the root of what a word's subsequences share with all landmarks together.
        most = np.sqrt(np.bincount(owner, weight**2 * (n > 0), len(words)))
        near = (n > 0) & (most > 1 + WIDTH * np.log(LEAST))[owner]
        owner, weight, start, n = owner[near], weight[near], start[near], n[near]
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        pair, pairs = np.repeat(owner, n) * m + self.owner[at], np.repeat(weight, n) * self.weight[at]
        order = np.argsort(pair, kind="stable")
        pair, pairs = pair[order], pairs[order]
        heads = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]]) if len(pair) else np.zeros(0, np.int64)
        alike = np.exp((np.add.reduceat(pairs, heads) if len(heads) else pairs) / WIDTH - 1 / WIDTH)
        keep = alike > LEAST
        return pair[heads][keep] // m, pair[heads][keep] % m, alike[keep]

    def features(self, texts: list[bytes]) -> np.ndarray:
        """For each text the summed likeness of its words to each landmark."""
        out, memo = np.zeros((len(texts), len(self.landmarks))), self.memo
        before, full = len(self.known), len(memo) > MEMO
        split = [words_of(t) for t in texts]
        new = list({w for words in split for w in words if w not in memo})
        for i in range(0, len(new), 5000):
            some = new[i:i + 5000]
            memo.update(dict.fromkeys(some, 0))
            word, landmark, alike = self.kernel([NO_LETTER.sub("", w.decode()) for w in some])
            cuts = np.flatnonzero(np.r_[True, word[1:] != word[:-1], True]) if len(word) else []
            for a, b in zip(cuts, cuts[1:]):
                memo[some[word[a]]] = len(self.known)
                self.known.append((landmark[a:b], alike[a:b]))
        for row, words in zip(out, split):
            for k in filter(None, map(memo.get, words)):
                row[self.known[k][0]] += self.known[k][1]
        if full:  # common words came early; a full memo stays as it is
            for word in new:
                del memo[word]
            del self.known[before:]
        return out


def machine(x: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine with squared hinge loss, by Newton steps; y is -1 or 1."""
    x = np.c_[x, np.ones(len(x))]
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) / cost
    ridge[-1, -1] = 1e-6
    for _ in range(50):
        inside = y * (x @ w) < 1
        new = np.linalg.solve(ridge + x[inside].T @ x[inside], x[inside].T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = w + (new - w) * (1.0 if _ < 20 else 0.5)
    return w


def sigmoid(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities of y = 1."""
    a, b, t = 1.0, 0.0, (y > 0) * 0.98 + 0.01
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        g, h = np.array([((p - t) * margin).sum() + 1e-3 * a, (p - t).sum()]), p * (1 - p) + 1e-9
        a, b = np.array([a, b]) - np.linalg.solve([[(h * margin**2).sum() + 1e-3, (h * margin).sum()], [(h * margin).sum(), h.sum() + 1e-3]], g)
    return float(a), float(b)


@dataclass
class ToxicityModel:
    """Landmarks, the map from likeness to the kernel's own space, the machine and its probabilities."""

    likeness: Likeness
    whiten: np.ndarray
    weights: np.ndarray | None = None
    slope: tuple[float, float] = (1.0, 0.0)

    def space(self, features: np.ndarray) -> np.ndarray:
        return np.log1p(features) @ self.whiten

    def score(self, texts: list[bytes]) -> np.ndarray:
        margin = np.c_[self.space(self.likeness.features(texts)), np.ones(len(texts))] @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope[0] * margin + self.slope[1], -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS, cost: float = 1.0) -> ToxicityModel | None:
    """Fit on ``docs`` (id, text as bytes) with ``labels`` (id, label 0 or 1).

    At most about ``sample`` labelled texts are used, picked by a hash of their
    id. Without both classes among them there is no model.
    """
    labels = labels.filter(F.col("label").isin(0, 1))
    share = min(1.0, sample / max(1, labels.count()))
    some = labels.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    known = docs.join(F.broadcast(some), "id").select("text", F.col("label").cast("int").alias("label"))  # bounded by `sample`

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = sorted({NO_LETTER.sub("", w.decode()) for w in words_of(text)} | {""})  # "": counts the texts
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([label] * len(words), pa.int32())], ["word", "label"])

    counts = stored(known.mapInArrow(seen, "word string, label int").groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")), "words")
    whole = counts.filter("word = ''").first()
    if whole is None or whole.toxic in (0, whole.n):
        return None
    bad, good, p = whole.toxic, whole.n - whole.toxic, F.col("n") / whole.n
    apart = (F.col("toxic") / bad - (F.col("n") - F.col("toxic")) / good) / F.sqrt(p * (1 - p) + 1e-9)
    best = counts.filter("length(word) > 2").orderBy(apart.desc(), "word").limit(landmarks).collect()
    likeness = Likeness([r.word for r in best])
    a, b, v = likeness.kernel(likeness.landmarks)
    gram = np.zeros((len(best), len(best)))
    gram[a, b] = v
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    model = ToxicityModel(likeness, vectors / np.sqrt(np.maximum(values, 0.05)))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Likeness(likeness.landmarks)
        for batch in batches:
            x = own.features(batch.column("text").to_pylist()).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in x], pa.binary())], ["label", "x"])

    rows = known.mapInArrow(measured, "label int, x binary").collect()
    x = model.space(np.array([np.frombuffer(r.x, np.float32) for r in rows], np.float64))
    y = np.array([2.0 * r.label - 1 for r in rows])
    fold = np.arange(len(y)) % 5
    held = np.concatenate([np.c_[x[fold == k], np.ones((fold == k).sum())] @ machine(x[fold != k], y[fold != k], cost) for k in range(5)])
    model.slope = sigmoid(held, np.concatenate([y[fold == k] for k in range(5)]))
    model.weights = machine(x, y, cost)
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", **options) -> DataFrame:
    """Score every whole text by a model of the labelled ones: the id column and ``score`` (0 to 1, higher is more toxic).

    ``labels`` has the id column and a 0/1 label for some texts. Null counts as
    empty; texts without letters get the score of a text without insults.
    Without labelled texts of both classes nothing is known to be toxic, and
    every score is 0. Words are scored one by one, so texts may have any length.
    """
    rows = docs.select(docs[id].alias("id"), utf8(text).alias("text"))
    model = fit(rows, labels.select(labels[id].alias("id"), labels[label].alias("label")), **options)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch.column("text").to_pylist()) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score)], ["id", "score"])

    kind = docs.schema[id].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id)
