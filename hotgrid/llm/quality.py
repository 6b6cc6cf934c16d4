"""Quality classifier: kernel ridge regression over document statistics.

Every text is reduced to a short vector of statistics (character classes, word
repetition, line shape). Random Fourier features of that vector approximate a
Gaussian kernel, so a ridge regression on them is a kernel classifier whose
normal equations have a fixed size: each partition sums its part and the parts
add up. Isotonic regression on a separate fold turns raw scores into
probabilities.

Null and empty texts have all-zero statistics and are scored like any other.
Rows of ``labels`` with a null quality are ignored and repeated ones averaged.
Without any labelled document every score is 1, so that an untrained model
rejects nothing; with labels of one class only, every score is that class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.text import HELD_OUT_FOLD, drop_columns_named, fold, hash_share, is_held_out, per_text
from hotgrid.sources import load_table

#: Documents learned from, at most about so many; a fixed-size model gains nothing from more.
MAX_TRAINING_ROWS = 40_000
#: Fold whose documents fit the calibration; the other folds fit the ridge.
CALIBRATION_FOLD = 3
N_FEATURES = 256
RIDGE = 1e-3
THRESHOLD = 0.7
#: Raw scores are counted in this many steps per unit before the isotonic fit.
STEPS = 500

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),  # capitals
    (_BYTES >= 97) & (_BYTES <= 122),  # small letters
    (_BYTES >= 48) & (_BYTES <= 57),  # digits
    np.isin(_BYTES, [9, 10, 11, 12, 13, 32]),  # white space
    np.isin(_BYTES, list(b".,;:'?")),  # ordinary punctuation
    np.isin(_BYTES, list(b"!")),
    np.isin(_BYTES, list(b"|<>{}[]\\/=_")),  # mark-up and tables
    np.isin(_BYTES, list(b"#$%&*+@^~")),  # symbols
    _BYTES >= 128,
], axis=1).astype(float)
N_STATISTICS = _CLASSES.shape[1] + 10


def document_statistics(text: bytes) -> list[float]:
    """Statistics of a whole text, each roughly between 0 and 1."""
    words = text.split()
    if not words:
        return [0.0] * N_STATISTICS
    n = len(words)
    classes = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / len(text)
    counts = Counter(words)
    lines = text.split(b"\n")
    return [
        *np.sqrt(classes).tolist(),
        np.log1p(n) / 10,
        len(text) / n / 20,
        len(counts) / n,
        np.log1p(len(counts)) / np.log1p(n),
        max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(1 for w in words if len(w) <= 3) / n,
        sum(1 for c in counts.values() if c == 1) / n,
        min(n / len(lines) / 50, 2.0),
        len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Scores a matrix of document statistics; ``constant`` is set when there was nothing to learn."""

    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    knots: tuple[np.ndarray, np.ndarray] | None = None
    constant: float | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel, and a constant."""
        rng = np.random.default_rng(7)
        spread = np.sqrt(stats.shape[1]) * 0.7
        z = (stats - self.mean) / self.scale @ (rng.standard_normal((stats.shape[1], N_FEATURES)) / spread)
        z = np.cos(z + rng.uniform(0, 2 * np.pi, N_FEATURES)) * np.sqrt(2 / N_FEATURES)
        return np.hstack([z, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(stats), self.constant)
        raw = self.raw(stats)
        return np.clip(np.interp(raw, *self.knots) if self.knots else raw, 0.0, 1.0)


def isotonic_knots(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over points sorted by x; one knot per pooled block."""
    blocks: list[list[float]] = []  # [weight, sum of x, sum of y]
    for xi, yi, w in zip(x, y, weight, strict=True):
        blocks.append([w, w * xi, w * yi])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][0] >= blocks[-1][2] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    b = np.array(blocks)
    return b[:, 1] / b[:, 0], b[:, 2] / b[:, 0]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), N_STATISTICS)


def train_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on labelled documents (``doc_id, text`` and ``doc_id, quality``) outside the held-out fold."""
    labels = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out("doc_id"))
    share = min(1.0, max_training_rows / max(1, labels.count()))
    labels = labels.where(hash_share("doc_id", share)).groupBy("doc_id").agg(F.avg("quality").alias("y"))
    rows = (
        docs.where(~is_held_out("doc_id") & hash_share("doc_id", share))
        .select("doc_id", per_text("text", lambda: document_statistics, "array<double>").alias("stats"))
        .join(labels, "doc_id")
        .select(fold("doc_id").alias("fold"), "stats", "y")
        .checkpoint()
    )
    one = rows.agg(
        F.count("y").alias("n"), F.min("y").alias("least"), F.max("y").alias("most"),
        F.array(*[F.avg(F.col("stats")[i]) for i in range(N_STATISTICS)]).alias("mean"),
        F.array(*[F.stddev_pop(F.col("stats")[i]) for i in range(N_STATISTICS)]).alias("scale"),
    ).first()
    if not one["n"] or one["least"] == one["most"]:
        return QualityModel(constant=float(one["least"]) if one["n"] else 1.0)
    start = QualityModel(mean=np.array(one["mean"]), scale=np.maximum(one["scale"], 1e-6))

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for b in batches:
            z = start.features(_matrix(b["stats"]))
            total += z.T @ np.column_stack([z, np.array(b["y"], float)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    fit = rows.where(F.col("fold") != CALIBRATION_FOLD).repartition(16).mapInArrow(partial_sums, "sums binary")
    total = sum(np.frombuffer(r["sums"]) for r in fit.collect()).reshape(N_FEATURES + 1, N_FEATURES + 2)
    gram, target = total[:, :-1], total[:, -1]
    penalty = RIDGE * max(gram[-1, -1], 1.0) / N_FEATURES * np.eye(len(gram))
    fitted = QualityModel(start.mean, start.scale, np.linalg.solve(gram + penalty, target))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            step = np.rint(np.clip(fitted.raw(_matrix(b["stats"])), -1, 2) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), b["y"]], ["step", "y"])

    steps = (
        rows.where(F.col("fold") == CALIBRATION_FOLD).mapInArrow(binned, "step long, y double")
        .groupBy("step").agg(F.avg("y").alias("y"), F.count("y").alias("n")).orderBy("step").collect()
    )
    if len(steps) < 2:
        return fitted
    x, y, n = (np.array([r[c] for r in steps], float) for c in ("step", "y", "n"))
    return QualityModel(fitted.mean, fitted.scale, fitted.weights, isotonic_knots(x / STEPS, y, n))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Append ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) to every row."""

    def scorer():
        return lambda text: float(model.score(np.array([document_statistics(text)]))[0])

    return drop_columns_named(docs, ["score", "predicted"]).select(
        "*", per_text("text", scorer, "double").alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, load_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id") == HELD_OUT_FOLD).alias("held_out"), "score", "predicted")
