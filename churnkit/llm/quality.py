"""A quality score from statistics of a text.

Random Fourier features turn ridge regression into a close match of regression with a
Gaussian kernel.  Each task sums its part of the normal equations, so training moves a small
matrix and no rows.  Isotonic regression on other labelled rows turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.tables import stored

FOURIER = 256
RIDGE = 1e-3
#: Width of the Gaussian kernel over standardised statistics.
WIDTH = 4.0
ACCEPT = 0.7
LETTERS = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
CHARACTERS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "break": b"\n", "stop": b".,", "bar": b"|", "exclamation": b"!",
    "currency": b"$%&", "mark": b"*#", "bracket": b"<>{}[]()", "quote": b"\"'=", "other": b"+/\\^_`~@;:?-",
}
GROUPS = np.stack([np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for chars in CHARACTERS.values()]).astype(float)


def statistics(text: str | None) -> np.ndarray:
    """Lengths, shares of characters, and how much words and lines repeat; an empty text has zeros."""
    data = (text or "").encode(errors="replace")
    words = data.split()
    if not words:
        return np.zeros(len(CHARACTERS) + 8)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [x for x in data.split(b"\n") if x]
    shares = GROUPS @ count / len(data)
    pairs = len(set(zip(words, words[1:], strict=False))) / max(1, len(words) - 1)
    more = [np.log1p(len(words)), len(data) / len(words), len(set(words)) / len(words) ** 0.9, pairs, len(set(lines)) / len(lines), np.log1p(len(lines)), len(words) / len(lines) / 100, count[LETTERS].sum() / len(data)]
    return np.concatenate((np.sqrt(shares), more))


@dataclass
class QualityModel:
    """A fitted classifier; small enough to be sent with each task."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    values: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        """Ridge scores, before calibration."""
        return fourier((stats - self.mean) / self.spread) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of statistics."""
        return np.interp(self.raw(stats), self.steps, self.values)


def fourier(x: np.ndarray) -> np.ndarray:
    """Features whose products approximate a Gaussian kernel, and a constant."""
    random = np.random.Generator(np.random.PCG64(5))
    waves, shift = random.normal(0, 1 / WIDTH, (x.shape[1], FOURIER)), random.uniform(0, 2 * np.pi, FOURIER)
    return np.column_stack((np.cos(x @ waves + shift) * np.sqrt(2 / FOURIER), np.ones(len(x))))


def isotonic(y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``y``: neighbours out of order are averaged."""
    blocks: list[list[float]] = []
    for value, w in zip(y.tolist(), weight.tolist(), strict=True):
        blocks.append([value, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_py(), np.float64) for x in column])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``stats`` (packed statistics), ``quality`` (0 or 1) and ``calibrate``.

    Rows marked ``calibrate`` set the probabilities and the others the weights.  Rows with a null
    label are ignored.  Without any rows every text scores 0.5.
    """
    labelled = labelled.where("quality is not null").select("stats", F.col("quality").cast("double").alias("quality"), "calibrate")
    size = len(statistics(None))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["stats"])
            yield pa.RecordBatch.from_pydict({"k": np.arange(size), "n": np.full(size, len(x)), "s": x.sum(0), "q": (x**2).sum(0)})

    rows = labelled.mapInArrow(moments, "k long, n long, s double, q double").groupBy("k").agg(F.sum("n"), F.sum("s"), F.sum("q")).orderBy("k").collect()
    if not rows:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FOURIER + 1), np.zeros(1), np.full(1, 0.5))
    n, total, squares = np.array([tuple(r)[1:] for r in rows]).T
    mean = total / n
    spread = np.sqrt(np.maximum(squares / n - mean**2, 0)) + 1e-3

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOURIER + 1, FOURIER + 2))
        for batch in batches:
            z = fourier((_matrix(batch["stats"]) - mean) / spread)
            sums += z.T @ np.column_stack((z, batch["quality"].to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int64()), pa.array([r.tobytes() for r in sums], pa.binary())], ["k", "sums"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"k": table["k"][:1], "sums": pa.array([_matrix(table["sums"]).sum(0).tobytes()], pa.binary())})

    fitting = labelled.where("not calibrate").mapInArrow(equations, "k long, sums binary").groupBy("k").applyInArrow(add, "k long, sums binary")
    sums = np.stack([np.frombuffer(r.sums) for r in fitting.orderBy("k").collect()] or [np.zeros(FOURIER + 2)] * (FOURIER + 1))
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * max(1.0, sums[-1, -2]) / FOURIER * np.eye(len(sums)), sums[:, -1])
    model = QualityModel(mean, spread, weights, np.zeros(1), np.full(1, 0.5))

    raw = F.arrow_udf(lambda stats: pa.array(model.raw(_matrix(stats))), "double")
    bins = labelled.where("calibrate").select(F.round(raw("stats"), 2).alias("raw"), "quality").groupBy("raw").agg(F.avg("quality"), F.count("*")).orderBy("raw").collect()
    if bins:
        steps, good, weight = np.array([tuple(r) for r in bins], float).T
        # One imagined row of either kind keeps thin bins from certainty.
        model.steps, model.values = steps, isotonic((good * weight + 0.5) / (weight + 1), weight)
    return model


def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(x.as_py()).tobytes() for x in texts], pa.binary())


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, stats) stored for all documents, and the rows to fit on."""
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4))
    found = stored(docs.select("doc_id", fold.alias("fold"), F.arrow_udf(_statistics, "binary")("text").alias("stats")), "statistics")
    return found, found.where("fold <> 2").join(labels.select("doc_id", "quality"), "doc_id").select("stats", "quality", (F.col("fold") == 3).alias("calibrate"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted): one row for each document.

    ``score`` is the probability that a text is labelled good, from the text alone, and
    ``predicted`` is 1 from 0.7 up.  A quarter of the ids, those ``held_out``, teach the model
    nothing.  Null and empty texts have the same statistics, all zero, and are scored like any other.  Null
    doc_ids are scored but never labelled; repeated rows are each scored.
    """
    found, labelled = labelled_statistics(docs, labels)
    model = fit_quality(labelled)
    score = F.arrow_udf(lambda stats: pa.array(model.score(_matrix(stats))), "double")
    scored = found.select("doc_id", (F.col("fold") == 2).alias("held_out"), score("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def drop_low_quality(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns unchanged."""
    model = fit_quality(labelled_statistics(labelled_docs, labels)[1])
    score = F.arrow_udf(lambda texts: pa.array(model.score(np.stack([statistics(x.as_py()) for x in texts]))), "double")
    return docs.where(score("text") >= ACCEPT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
