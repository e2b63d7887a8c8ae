"""A document quality classifier on text statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
a document's text.  Ridge regression on them needs only the sums X'X and X'y,
which each partition adds up for its own rows.  Isotonic regression on labelled
rows that the ridge fit has not seen turns its output into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveworks.llm.storage import stored

# Labelled documents used for fitting, at most; more are thinned by a hash of the id.
MAX_LABELLED = 60_000
FEATURES = 384
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
# Partitions whose sums of FEATURES^2 doubles meet on the driver.
FIT_PARTITIONS = 16

STATISTICS = (
    "log bytes", "log words", "mean word length", "distinct words", "share of the top word", "distinct pairs",
    "upper case", "lower case", "digits", "stops and commas", "other signs", "exclamation marks", "bars",
    "not ASCII", "line ends", "distinct lines",
)


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; zeros for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = np.frombuffer(text.encode(), np.uint8)
    share = np.bincount(raw, minlength=256) / len(raw)
    n, lines = len(words), text.split("\n")
    pairs = len(set(zip(words, words[1:]))) / (n - 1) if n > 1 else 1.0
    letters = share[65:91].sum() + share[97:123].sum()
    stops, bangs, bars = share[[44, 46]].sum(), share[33], share[124]
    digits, wide, space = share[48:58].sum(), share[128:].sum(), share[[9, 10, 13, 32]].sum()
    return [
        np.log1p(len(raw)), np.log1p(n), np.log1p(len(raw) / n), len(set(words)) / n ** 0.8,
        Counter(words).most_common(1)[0][1] / n, pairs, share[65:91].sum(), share[97:123].sum(),
        digits, stops, 1 - letters - digits - stops - wide - space, bangs, bars, wide,
        np.sqrt(share[10]), len(set(lines)) / len(lines),
    ]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class QualityModel:
    """Fitted scaling, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def output(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.mean) / self.scale) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.output(statistics), self.raw, self.probability)


def fourier_features(x: np.ndarray) -> np.ndarray:
    """Cosines of fixed random projections, and a constant."""
    random = np.random.default_rng(7)
    directions = random.normal(0, 1 / KERNEL_WIDTH, (x.shape[1], FEATURES - 1))
    phases = random.uniform(0, 2 * np.pi, FEATURES - 1)
    waves = np.cos(np.clip(x, -8, 8) @ directions + phases) * np.sqrt(2 / (FEATURES - 1))
    return np.column_stack([waves, np.ones(len(x))])


def isotonic(outputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares non-decreasing curve through the labels: knots for linear interpolation.

    Neighbours out of order are pooled; each pool becomes a knot at its mean
    output.  Pools are held off 0 and 1 by half an observation.
    """
    pools: list[list[float]] = []
    for x, y in sorted(zip(outputs.tolist(), labels.tolist())):
        pools.append([1.0, x, y])
        while len(pools) > 1 and pools[-2][2] * pools[-1][0] >= pools[-1][2] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    n, x, y = np.array(pools).T
    return x / n, (y + 0.5) / (n + 1)


def fit(labelled: DataFrame) -> QualityModel | None:
    """Fit on ``labelled``: ``doc_id``, ``text`` and ``label`` (0 or 1).  None without any label.

    A fifth of the rows, chosen by a hash of the id, serves the calibration.
    """
    statistics = F.arrow_udf(lambda t: pa.array([text_statistics(x.as_py()) for x in t], pa.list_(pa.float64())), "array<double>")
    rows = stored(
        labelled.select(
            F.col("label").cast("double").alias("label"),
            (F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(5)) == 0).alias("calibrates"),
            statistics("text").alias("statistics"),
        ), "labelled-statistics")
    column = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    n, *moments = rows.agg(F.count("*"), *map(F.avg, column), *map(F.stddev_pop, column)).first()
    if not n:
        return None
    mean, scale = np.array(moments, float).reshape(2, -1)
    scale = np.where(scale > 1e-9, scale, 1.0)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES))
        for batch in batches:
            x = fourier_features((_matrix(batch["statistics"]) - mean) / scale)
            y = batch["label"].to_numpy()
            total += np.vstack([x.T @ x, y @ x])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    fitting = rows.where("not calibrates").coalesce(FIT_PARTITIONS).mapInArrow(sums, "sums binary")
    total = np.zeros((FEATURES + 1, FEATURES))
    for row in fitting.toLocalIterator():
        total += np.frombuffer(row.sums).reshape(total.shape)
    count = max(1.0, total[FEATURES - 1, FEATURES - 1])
    weights = np.linalg.solve(total[:-1] + RIDGE * count * np.eye(FEATURES), total[-1])

    model = QualityModel(mean, scale, weights, np.zeros(1), np.zeros(1))
    held = rows.where("calibrates").select("statistics", "label").toArrow()
    if not len(held):
        held = rows.select("statistics", "label").toArrow()
    outputs = model.output(_matrix(held["statistics"].combine_chunks()))
    return QualityModel(mean, scale, weights, *isotonic(outputs, held["label"].to_numpy()))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Texts of labelled documents outside the held-out fifth, at most about ``max_labelled``.

    ``labels`` has ``doc_id`` and ``quality``; other values than 0 and 1 are
    ignored, and a document with both labels counts once with each.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col("quality").alias("label")).distinct()
    share = min(1.0, max_labelled / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most max_labelled pairs of an id and a label: about 2 MB.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, from which no label is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score(text: Column, model: QualityModel | None) -> Column:
    """Probability that a text is of good quality; 0.5 for every text without a model."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([text_statistics(t.as_py()) for t in texts]).reshape(-1, len(STATISTICS))))

    return scores(text)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold``)."""
    model = fit(labelled_sample(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose quality score reaches the threshold, with their own columns."""
    model = fit(labelled_sample(docs, labels))
    return docs.where(score(F.col("text"), model) >= threshold)
