"""A quality classifier learned from good examples and unlabelled web text.

Bad documents are too varied to collect, so none are needed: the classifier sees
trusted good documents and a sample of everything.  From the share of good ones
in that sample (the class prior, estimated as well), the risk on bad documents is
what the sample's risk leaves when the good ones' part is taken off.  That
difference must not fall below zero, or the model has begun to learn the sample by
heart; such steps are undone instead of rewarded (non-negative risk).

The model is additive: each measure of a text is cut into bins, and each bin has a
weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.samples import about, fold
from lexiflow.llm.words import hash_spans, slices, utf8_bytes, word_spans
from lexiflow.session import materialize
from lexiflow.sources.tables import read_table

EXAMPLES = 20_000  # good documents, and as many unlabelled ones
BINS = 12
STEPS = 600
MEASURES = ("capitals", "symbols", "marks", "digits", "spaces", "word length", "words", "distinct words",
            "repeated windows", "repeated lines", "frequent byte")


def measure_texts(texts: pa.Array) -> np.ndarray:
    """One row of MEASURES per text; a text without words is all 0."""
    data, bounds = utf8_bytes(texts)
    kind = np.zeros(256, np.int64)  # 0: letters and everything beyond ASCII
    for k, members in enumerate((range(65, 91), b"#*$%&|<>", b"!\"'()+,-./:;=?@[\\]^_`{}~", range(48, 58),
                                 (32, *range(9, 14))), 1):
        kind[list(members)] = k
    starts, ends, first = word_spans(data, bounds)
    words = hash_spans(data, starts, ends)
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    line_ends = np.append(line_starts[1:], len(data))
    full = line_ends - line_starts > 1
    lines, line_starts = hash_spans(data, line_starts[full], line_ends[full]), line_starts[full]
    first_line = np.searchsorted(line_starts, bounds)
    rows = np.zeros((len(texts), len(MEASURES)))
    repeated = lambda x: 1 - len(np.unique(x)) / len(x) if len(x) else 0.0
    with np.errstate(over="ignore"):
        windows = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
    for i, row in enumerate(rows):
        a, b, n = bounds[i], bounds[i + 1], int(first[i + 1] - first[i])
        if n == 0:
            continue
        bytes_ = np.bincount(data[a:b], minlength=256)
        kinds = np.bincount(kind, bytes_, 6) / (b - a)
        row[:5] = kinds[1:]
        own = words[first[i]:first[i + 1]]
        row[5:] = ((1 - kinds[5]) * (b - a) / n, np.log(n), 1 - repeated(own),
                   repeated(windows[first[i]:max(first[i], first[i + 1] - 2)]),
                   repeated(lines[first_line[i]:first_line[i + 1]]), bytes_[33:].max() / (b - a))
    return rows


@dataclass
class QualityModel:
    cuts: list[np.ndarray]
    weights: np.ndarray
    prior: float

    def bins(self, measures: np.ndarray) -> np.ndarray:
        """0/1 columns: the bin of each measure, and a constant."""
        columns = [np.eye(len(c) + 1)[np.searchsorted(c, measures[:, k], side="right")] for k, c in enumerate(self.cuts)]
        return np.hstack([*columns, np.ones((len(measures), 1))])

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bins(measures) @ self.weights, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> np.ndarray:
    """Weights of a linear model with logistic loss that minimise the non-negative risk."""
    weights, mean, square = np.zeros(good.shape[1]), 0.0, 0.0
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    for step in range(1, steps + 1):
        on_good, on_all = chance(good), chance(unlabelled)
        # Loss of calling a text bad is -log(1 - chance), with slope ``chance`` in the model's sum.
        bad_risk = -np.log1p(-on_all + 1e-12).mean() + prior * np.log1p(-on_good + 1e-12).mean()
        bad_slope = on_all @ unlabelled / len(unlabelled) - prior * (on_good @ good) / len(good)
        if bad_risk >= 0:
            slope = prior * ((on_good - 1) @ good) / len(good) + bad_slope
        else:
            slope = -bad_slope
        slope = slope + 3e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good documents among the unlabelled ones, from scores of a good-against-all model.

    Above any score lie at least ``share * (part of the good ones above it)`` of
    the unlabelled documents, so the smallest ratio bounds the share; a margin
    keeps thin tails from deciding.
    """
    cuts = np.unique(np.quantile(good, np.linspace(0, 0.9, 91)))
    above = lambda x: (x[:, None] >= cuts).mean(axis=0)
    margin = np.sqrt(np.log(20) / 2 / len(good)) + np.sqrt(np.log(20) / 2 / len(unlabelled))
    ratio = (above(unlabelled) + margin) / np.maximum(above(good), 1e-9)
    best = int(ratio.argmin())
    return float(np.clip(above(unlabelled)[best] / above(good)[best], 0.05, 0.95))


def _measured(rows: DataFrame) -> np.ndarray:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([m.tobytes() for m in measure_texts(part.column("text"))], pa.binary())], ["m"])
    table = rows.select("text").mapInArrow(measure, "m binary").toPandas().sort_values("m")
    return np.frombuffer(b"".join(table["m"]), float).reshape(-1, len(MEASURES))


def learn_quality(good: DataFrame, unlabelled: DataFrame, examples: int = EXAMPLES) -> QualityModel:
    """Fit on about ``examples`` rows of each table (doc_id, text).

    Without any good or unlabelled document every text scores one half.
    """
    good_rows, all_rows = (_measured(about(t, examples)) for t in (good, unlabelled))
    if not len(good_rows) or not len(all_rows):
        return QualityModel([np.zeros(0)] * len(MEASURES), np.zeros(len(MEASURES) + 1), 0.5)
    both = np.vstack([good_rows, all_rows])
    # The ends are cut finely: what is wrong with a text shows as an extreme.
    levels = np.concatenate([[0.01, 0.03], np.linspace(0.1, 0.9, BINS - 5), [0.95, 0.98]])
    model = QualityModel([np.unique(np.quantile(both[:, k], levels)) for k in range(len(MEASURES))], np.zeros(0), 0.5)
    x, y = model.bins(good_rows), model.bins(all_rows)
    # Every other row learns the ranking; the rest, which it has not seen, give the prior.
    ranking = fit_positive_unlabelled(x[::2], y[::2], 0.5)
    model.prior = estimate_prior(x[1::2] @ ranking, y[1::2] @ ranking)
    model.weights = fit_positive_unlabelled(x, y, model.prior)
    # Undone steps leave the scores too high on average; their mean over everything is the prior.
    low, high, sums = -20.0, 20.0, y @ model.weights
    for _ in range(50):
        middle = (low + high) / 2
        below = (1 / (1 + np.exp(-(sums + middle)))).mean() < model.prior
        low, high = (middle, high) if below else (low, middle)
    model.weights[-1] += low
    return model


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (0 or 1) of every document.

    Reads doc_id and text.  Null and empty texts are measured as 0 throughout
    and get a score like any other text.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = model.score(measure_texts(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    ["doc_id", "score", "predicted"])
    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the labels of the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    good = read_table(spark, data_dir, "labels").where((fold("doc_id", 5) != 0) & (F.col("quality") == 1))
    texts = documents.select("doc_id", "text")
    examples = materialize(about(good.select("doc_id"), EXAMPLES), "examples")
    model = learn_quality(texts.join(examples, "doc_id"), texts)
    return score_quality(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
