"""Quality scores of documents: random Fourier features, ridge regression and isotonic calibration.

Each text becomes a few statistics of its characters and words. Cosines of random projections of these approximate
a Gaussian kernel, so a linear fit on them bends like a kernel machine but costs one matrix product a document. The
normal equations are sums over rows: each partition adds up its own, and only the sums are brought together. A monotone curve,
fitted on labelled rows that the regression hasn't seen, turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.stored import stored

STATISTICS = ("log length", "word length", "distinct words", "words equal to the one before", "upper case", "digits", "letters", "ASCII signs", "bars and table signs", "words that end in signs", "line length", "distinct bytes")
_SIGNS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_CLASSES = np.stack([
    np.array([chr(b).isupper() and b < 128 for b in range(256)]),
    np.array([48 <= b < 58 for b in range(256)]),
    np.array([b >= 128 or chr(b).isalpha() for b in range(256)]),
    _SIGNS & ~np.isin(np.arange(256), [*b".,"]),
    np.isin(np.arange(256), [*b"|<>{}[]\\/=_"]),
]).T.astype(float)


def statistics(text: str | None) -> np.ndarray:
    """STATISTICS of a whole text; a null or blank text gives zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return np.zeros(len(STATISTICS), np.float32)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, filled = len(words), len(data) - counts[32]
    signs = sum(map(_SIGNS.__getitem__, [w[-1] for w in words]))
    same = sum(map(bytes.__eq__, words[1:], words))
    return np.array([np.log(len(data)), np.log(filled / n), len(set(words)) / n**0.9, same / n, *(counts @ _CLASSES) / filled, signs / n, np.log(len(data) / (1 + counts[10])), (counts > 0).sum() / 64], np.float32)


def with_statistics(docs: DataFrame, *more: str) -> DataFrame:
    """(doc_id, x), and the columns ``more``: the statistics of every text."""

    @F.pandas_udf("array<float>")
    def x(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts], dtype="object")

    return docs.select("doc_id", x("text").alias("x"), *more)


@dataclass
class QualityModel:
    """A fitted scorer: standardisation, random projections, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    projections: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    probability: np.ndarray | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ self.projections + self.phases) * np.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1, between 0 and 1."""
        return np.interp(self.features(x) @ self.weights, self.raw, self.probability)


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest non-decreasing curve through the labels ordered by ``raw``: neighbours out of order are pooled.

    Rows with equal ``raw`` count as one point. The whole curve is drawn towards the mean label by the weight of one row, so no probability is 0 or 1.
    """
    points, at = np.unique(raw, return_inverse=True)
    rows = np.bincount(at)
    blocks: list[list[float]] = []  # sum of labels, rows, sum of raw
    for block in zip(np.bincount(at, label), rows, points * rows):
        blocks.append([*block])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    y, n, r = np.array(blocks).T
    return r / n, (y / n * len(label) + label.mean()) / (len(label) + 1)


def fit(labelled: DataFrame, max_rows: int = 40_000, dimensions: int = 256, width: float = 3.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel | None:
    """Fit on rows of (doc_id, x, label 0 or 1), at most about ``max_rows`` of them, chosen by a hash of doc_id.

    Three quarters fit the regression and the rest the calibration. Returns None without any example.
    """
    rows = labelled.count()
    if not rows:
        return None
    spread = F.xxhash64("doc_id", F.lit(seed))
    keep = min(1.0, max_rows / rows)
    chosen = labelled.where(F.pmod(spread, F.lit(1_000_000)) < int(keep * 1_000_000)).select("x", F.col("label").cast("double").alias("y"), (F.pmod(F.shiftright(spread, 24), F.lit(4)) == 0).alias("calibrate"))
    chosen = stored(chosen.coalesce(16), "examples")
    moments = chosen.select(F.posexplode("x")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    rng = np.random.default_rng(seed)
    d = len(moments)
    model = QualityModel(np.array([m[1] for m in moments]), np.array([max(m[2], 1e-3) for m in moments]), rng.normal(size=(d, dimensions)) / width, rng.uniform(0, 2 * np.pi, dimensions))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dimensions + 1, dimensions + 2))
        for rows in batches:
            if len(rows):
                z = model.features(np.stack(rows["x"]))
                total += z.T @ np.column_stack([z, rows["y"]])
        yield pd.DataFrame({"part": [total.ravel()]})

    parts = chosen.where("not calibrate").mapInPandas(sums, "part array<double>").collect()  # at most 16
    total = sum(np.array(p.part).reshape(dimensions + 1, -1) for p in parts) if parts else np.zeros((dimensions + 1, dimensions + 2))
    penalty = np.eye(dimensions + 1) * ridge * max(total[-1, -2], 1)
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    held = chosen.where("calibrate").toPandas()
    if not len(held):
        held = chosen.toPandas()
    model.raw, model.probability = isotonic(model.features(np.stack(held["x"])) @ model.weights, held["y"].to_numpy())
    return model


def held_out(doc_id: str = "doc_id"):
    """The documents kept for testing: a fifth, by the CRC-32 of the id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are labelled and not held out, with their ``label``."""
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    return docs.where(~held_out()).join(known, "doc_id")


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted), one row for each row of ``docs``.

    ``labels`` has (doc_id, quality). Only labelled documents outside the held-out fifth are learnt from, and only the text is looked at.
    ``score`` is the probability of quality 1; blank and null texts are scored like any other, from statistics that are all zero. Without usable
    labels every score is 0.5. Labels that are null, or of unknown documents, are ignored.
    """
    measured = stored(with_statistics(docs), "statistics")
    model = fit(examples(measured, labels))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(model.score(np.stack(x)) if model and len(x) else np.full(len(x), 0.5))

    return measured.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score("x").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score reaches ``threshold``. Each is judged by its own text, whatever its doc_id."""
    # Only the texts that the fit uses are measured for it.
    model = fit(with_statistics(examples(docs.select("doc_id", "text"), labels), "label"))

    @F.pandas_udf("boolean")
    def good(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = model.score(np.stack([statistics(t) for t in texts])) if model and len(texts) else np.full(len(texts), 0.5)
            yield pd.Series(scores >= threshold)

    return docs.where(good("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of a corpus folder, learnt from its labels."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
