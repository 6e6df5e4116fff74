"""Multinomial Naive Bayes over long feature tables.

The fitted model is a table with one row per vocabulary term holding, in
class order, the summed feature weight ``S(c, t)`` and the smoothed
log-likelihood

    log_lik(c, t) = ln(S(c, t) + alpha) - ln(sum_u S(c, u) + alpha * V)

plus the unsmoothed priors ``ln(N_c / N)`` (one number per class, kept on the
driver: the class list is small and its size is checked).  Scoring joins
document terms to the model by term and aggregates per document once:

    score(d, c) = log_prior(c) + sum_t weight(d, t) * log_lik(c, t)

For TF-IDF weighting the L2 norm is folded into the same aggregation
(``sum(raw * ll) / sqrt(sum(raw^2))``), so scoring needs one shuffle by
document.  Ties go to the smallest class; documents without a known term
are scored by the priors alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.features import lookup_join, lookup_terms


@dataclass
class NaiveBayesModel:
    classes: list
    class_counts: list[int]
    totals: list[float]
    vocab_size: int
    alpha: float
    table: DataFrame  # term, [df, idf,] feature_sums array<double>, log_likelihoods array<double>
    label_col: str = "label"
    extras: dict = field(default_factory=dict)
    priors: list[float] | None = None  # saved log-priors, when loaded from tables
    cached: DataFrame | None = None  # the persisted sums that ``table`` reads

    @property
    def n_docs(self) -> int:
        return int(sum(self.class_counts))

    @property
    def log_priors(self) -> list[float]:
        if self.priors is not None:
            return list(self.priors)
        n = self.n_docs
        return [math.log(c / n) for c in self.class_counts]

    def with_alpha(self, alpha: float) -> NaiveBayesModel:
        """The same sums with another additive smoothing value."""
        table = self.table.withColumn("log_likelihoods", _log_likelihoods(
            F.col("feature_sums"), self.totals, alpha, self.vocab_size))
        return NaiveBayesModel(self.classes, self.class_counts, self.totals, self.vocab_size,
                               alpha, table, self.label_col, dict(self.extras), self.priors)

    def long_table(self) -> DataFrame:
        """One row per class and term: label, term, feature_sum, log_prior, log_likelihood."""
        priors = F.array(*[F.lit(p) for p in self.log_priors])
        labels = F.array(*[F.lit(c) for c in self.classes])
        exploded = self.table.select("term", F.posexplode("feature_sums").alias("_i", "feature_sum"),
                                     "log_likelihoods")
        return exploded.select(
            F.element_at(labels, F.col("_i") + 1).alias("label"),
            "term", "feature_sum",
            F.element_at(priors, F.col("_i") + 1).alias("log_prior"),
            F.element_at("log_likelihoods", F.col("_i") + 1).alias("log_likelihood"))

    def priors_table(self, spark) -> DataFrame:
        rows = [(c, n, p) for c, n, p in zip(self.classes, self.class_counts, self.log_priors)]
        return spark.createDataFrame(rows, f"label {self.label_type}, n bigint, log_prior double")

    @property
    def label_type(self) -> str:
        return self.extras.get("label_type", "int")


def _log_likelihoods(sums: Column, totals: list[float], alpha: float, vocab_size: int) -> Column:
    # Without any term there is nothing to divide, nor a row to compute.
    denoms = [math.log(t + alpha * vocab_size) if vocab_size else 0.0 for t in totals]
    return F.array(*[F.log(sums[i] + F.lit(alpha)) - F.lit(d) for i, d in enumerate(denoms)])


def class_counts(train_docs: DataFrame, label: str) -> list[tuple]:
    """``(class, n)`` sorted by class; one row per class comes to the driver."""
    rows = train_docs.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    if not rows:
        raise ValueError("no training rows")
    return sorted((r[0], int(r[1])) for r in rows)


def fit(weights: DataFrame, train_docs: DataFrame, label: str, vocab_size: int,
        alpha: float = 1.0, idf: DataFrame | None = None,
        counts: list[tuple] | None = None) -> NaiveBayesModel:
    """Fit on ``weights`` (``id, label, term, weight``) of the training documents.

    ``train_docs`` has one row per training document (empty ones included),
    ``vocab_size`` is V.  When ``idf`` (``term, df, idf``) is given, the weights
    lack this factor: it is the same in all rows of a term, so it is applied to
    the sums, and stored with the model so that raw counts can be scored later.
    ``counts`` may pass in the ``(class, n)`` list when it is already known.
    """
    counts = counts or class_counts(train_docs, label)
    classes = [c for c, _ in counts]
    pivoted = weights.groupBy("term").pivot(label, classes).agg(F.sum("weight"))
    sums = F.array(*[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).cast("double") for c in classes])
    # one row per vocabulary term; persisted because totals, scoring and
    # saving all read it, and Spark then knows its size
    table = pivoted.select("term", sums.alias("feature_sums"))
    if idf is not None:
        table = table.join(idf.select("term", "df", "idf"), "term").withColumn(
            "feature_sums", F.transform("feature_sums", lambda s: s * F.col("idf")))
    table = cached = table.persist(StorageLevel.MEMORY_AND_DISK)
    total_row = table.agg(*[F.sum(F.col("feature_sums")[i]).alias(f"t{i}")
                            for i in range(len(classes))]).collect()[0]
    totals = [float(total_row[i] or 0.0) for i in range(len(classes))]
    table = table.withColumn("log_likelihoods",
                             _log_likelihoods(F.col("feature_sums"), totals, alpha, vocab_size))
    label_type = dict(train_docs.dtypes)[label]
    return NaiveBayesModel(classes, [n for _, n in counts], totals, vocab_size, alpha, table,
                           label, {"label_type": label_type}, cached=cached)


def score(model: NaiveBayesModel, counts: DataFrame, docs: DataFrame, id_col: str,
          weighting: str = "tfidf", value_col: str = "count") -> DataFrame:
    """Score every row of ``docs`` (one per id); adds ``scores``, ``prediction``, ``probabilities``.

    ``counts`` holds ``id, term, <value_col>``.  ``weighting``:

    * ``'tfidf'``  - value is a raw count; weight = count * idf / L2 norm over
      the model's terms (terms unknown to the model drop out first);
    * ``'raw'``    - value is used as the weight as it is (raw counts, or
      weights that were already normalised).
    """
    n = len(model.classes)
    cols = ["term", "log_likelihoods"] + (["idf"] if weighting == "tfidf" else [])
    known = counts.select(id_col, "term", value_col)
    if "df" in model.table.columns:
        joined = lookup_terms(known, model.table.select("df", *cols))
    else:
        joined = lookup_join(known, model.table.select(*cols), "term")
    if weighting == "tfidf":
        raw = F.col(value_col) * F.col("idf")
    elif weighting == "raw":
        raw = F.col(value_col)
    else:
        raise ValueError(f"unknown weighting {weighting!r}")
    aggs = [F.sum(raw * F.col("log_likelihoods")[i]).alias(f"_dot{i}") for i in range(n)]
    if weighting == "tfidf":
        aggs.append(F.sqrt(F.sum(raw * raw)).alias("_norm"))
    per_doc = joined.groupBy(id_col).agg(*aggs)
    scored = docs.join(per_doc, id_col, "left")
    priors = model.log_priors
    parts = []
    for i in range(n):
        dot = F.col(f"_dot{i}")
        if weighting == "tfidf":
            dot = dot / F.col("_norm")
        parts.append(F.lit(priors[i]) + F.coalesce(dot, F.lit(0.0)))
    classes = F.array(*[F.lit(c) for c in model.classes])
    scores = F.array(*parts)
    shifted = F.transform(F.col("scores"), lambda s: F.exp(s - F.array_max("scores")))
    out = (scored.withColumn("scores", scores)
           .withColumn("prediction", F.element_at(classes, F.array_position("scores", F.array_max("scores")).cast("int")))
           .withColumn("_e", shifted)
           .withColumn("probabilities", F.transform("_e", lambda e: e / F.aggregate("_e", F.lit(0.0), lambda a, b: a + b))))
    drop = [f"_dot{i}" for i in range(n)] + ["_e"] + (["_norm"] if weighting == "tfidf" else [])
    return out.drop(*drop)

