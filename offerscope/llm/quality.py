"""A quality score for texts: regularised quadratic discriminant analysis on document statistics.

Each class of the labelled texts is a normal distribution of transformed
statistics, with a covariance shrunk towards the pooled one and towards a
diagonal. A text's score is the posterior of the good class, from the
difference of the two log densities; their Mahalanobis distances come from
Cholesky factors computed once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.llm.common import SPACES, stored, utf8

SYMBOLS = "#*$%&|<>"
STOPS = ".!?,"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"
UPPER_TABLE = bytes.maketrans(UPPER.encode(), b"\x00" * 26)


def statistics(raw: bytes) -> list[float]:
    """Statistics of one text, on scales where they are roughly normal; all are defined for an empty text."""
    words = raw.split()
    n, size = len(words), len(raw) + 1
    distinct = len(set(words))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    again = sum(map(bytes.__eq__, words, words[1:]))
    count = lambda marks: sum(raw.count(m.encode()) for m in marks)
    share = lambda x, of: float(np.log((x + 0.5) / (of + 1)))
    return [
        float(np.log1p(n)),
        float(np.log((size - count(SPACES)) / (n + 1))),
        share(count(SYMBOLS), n),
        share(raw.count(b"!"), n),
        share(count(STOPS), n),
        share(raw.translate(UPPER_TABLE).count(b"\x00"), size),
        share(count(DIGITS), size),
        share(n - distinct, n),
        share(again, n),
        share(len(lines) - len(set(lines)), len(lines)),
        share(len(lines), n),
    ]


WIDTH = len(statistics(b""))


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, then 1): mean, inverse Cholesky factor of the covariance, log determinant term plus log prior."""

    classes: tuple[tuple[np.ndarray, np.ndarray, float], ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior of class 1 for rows of statistics."""
        if not self.classes:
            return np.full(len(x), 0.5)
        bad, good = (at - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(1) for mean, whiten, at in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def document_statistics(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id column as ``id`` and the statistics ``x`` of every whole text; null counts as empty."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [statistics(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(x, pa.list_(pa.float64()))], ["id", "x"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(docs[id].alias("id"), utf8(text).alias("text")).mapInArrow(measured, f"id {kind}, x array<double>")


def fit(labelled: DataFrame, pooled: float = 0.9, diagonal: float = 0.01) -> Discriminant:
    """Fit on rows of ``x`` and ``label`` (0 or 1; others are left out).

    Spark sums the moments of every labelled row. ``pooled`` is the weight of
    the covariance of both classes in that of each, ``diagonal`` that of its
    own diagonal. Without texts of both classes every score is 0.5.
    """
    pairs = [(i, j) for i in range(WIDTH) for j in range(i, WIDTH)]
    x = F.col("x")
    sums = (labelled.filter(F.col("label").isin(0, 1)).groupBy("label")
            .agg(F.count("*").alias("n"), F.array(*(F.sum(x[i]) for i in range(WIDTH))).alias("one"),
                 F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("two")).collect())
    if len(sums) < 2:
        return Discriminant(())
    total, parts = sum(r.n for r in sums), []
    for r in sorted(sums, key=lambda r: r.label):
        mean, cov = np.array(r.one) / r.n, np.zeros((WIDTH, WIDTH))
        for (i, j), v in zip(pairs, r.two):
            cov[i, j] = cov[j, i] = v / r.n - mean[i] * mean[j]
        parts.append((r.n / total, mean, cov))
    common, classes = sum(p * c for p, _, c in parts), []
    for prior, mean, cov in parts:
        cov = (1 - pooled) * cov + pooled * common
        cov = (1 - diagonal) * cov + diagonal * np.diag(np.diag(cov)) + 1e-6 * np.eye(WIDTH)
        factor = np.linalg.cholesky(cov)
        classes.append((mean, np.linalg.inv(factor), float(np.log(prior) - np.log(np.diag(factor)).sum())))
    return Discriminant(tuple(classes))


def quality_scores(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Score every text by a model of the labelled ones: the id column and ``score`` (0 to 1, higher is better).

    ``labels`` has the id column and a 0/1 label for some texts. Only the text
    decides a score; equal texts have equal scores, empty ones too. Without
    labelled texts of both classes every score is 0.5. Repeated rows stay.
    """
    measured = stored(document_statistics(docs, id, text), "statistics")
    model = fit(measured.join(labels.select(labels[id].alias("id"), labels[label].alias("label")), "id"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, WIDTH)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(x))], ["id", "score"])

    kind = docs.schema[id].dataType.simpleString()
    return measured.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3, id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``least`` or more.

    Labelled texts are found and measured first, to fit the model. Then each
    row is measured and judged in place: texts don't move between executors,
    and rows that share an id are told apart. Without labelled texts of both
    classes all rows stay (if ``least`` <= 0.5).
    """
    known = labels.select(labels[id].alias("id"), labels[label].alias("label")).filter(F.col("label").isin(0, 1))
    labelled = docs.join(known.select(F.col("id").alias(id)), id, "left_semi")
    model = fit(document_statistics(labelled, id, text).join(known, "id"))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics((t or "").encode()) for t in batch.column(text).to_pylist()]).reshape(-1, WIDTH)
            yield batch.filter(pa.array(model.score(x) >= least))

    return docs.mapInArrow(good, docs.schema)
