"""TF-IDF (or raw-count) multinomial Naive Bayes over a split corpus.

The corpus is one row per document: ``id, label, text, split`` with split
'train' or 'test'.  Vocabulary, IDF and the model come from training rows
only; test rows are scored with the fitted tables (unseen terms drop out).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators import bayes, features


@dataclass
class FittedClassifier:
    corpus: DataFrame
    counts: DataFrame     # id, label, split, term, count (all rows, train vocabulary only for test)
    vocab_size: int
    n_train: int
    idf: DataFrame        # term, df, idf
    weights: DataFrame    # training weights: id, label, term, weight
    model: bayes.NaiveBayesModel
    id_col: str
    label_col: str
    weighting: str

    @property
    def vocab(self) -> DataFrame:
        """``term, term_id``"""
        return features.vocabulary(self.idf)

    def train_docs(self) -> DataFrame:
        return self.corpus.where(F.col("split") == "train")

    def test_docs(self) -> DataFrame:
        return self.corpus.where(F.col("split") == "test")

    def test_counts(self) -> DataFrame:
        """Counts of test rows restricted to the training vocabulary."""
        raw = self.counts.where(F.col("split") == "test")
        return features.restrict_to_vocabulary(raw, self.idf)

    def test_tfidf(self) -> DataFrame:
        return features.tfidf(self.test_counts(), self.idf, self.id_col)

    def predict(self, docs: DataFrame | None = None, model: bayes.NaiveBayesModel | None = None) -> DataFrame:
        """Score test rows (or ``docs`` with their counts taken from the corpus counts)."""
        model = model or self.model
        docs = self.test_docs() if docs is None else docs
        counts = self.counts.where(F.col("split") == "test")
        mode = "tfidf" if self.weighting == "tfidf" else "raw"
        return bayes.score(model, counts, docs, self.id_col, weighting=mode)


    def release(self) -> None:
        """Give back the executor storage that fitting took; the model is not usable afterwards."""
        for table in (self.corpus, self.counts, self.idf, self.model.cached):
            if table is not None:
                table.unpersist()


def fit_text_classifier(corpus: DataFrame, id_col: str, label_col: str, text_col: str,
                        weighting: str = "tfidf", alpha: float = 1.0, allow_no_terms: bool = False,
                        by_id: bool = False) -> FittedClassifier:
    """Fit vocabulary, IDF and Naive Bayes on the training rows of ``corpus``.

    Training rows without any term are an error, unless ``allow_no_terms``: the
    class priors alone decide then.  ``by_id`` says that the rows are partitioned by id already.
    """
    # Hash-partition the documents by id once: counting terms per document,
    # the per-document L2 norm and the per-document score sums then need no
    # further shuffle of term rows while the fitted tables are small enough to
    # be sent to the executors, which keeps this partitioning.
    corpus = corpus.select(id_col, label_col, text_col, "split")
    corpus = (corpus if by_id else corpus.repartition(id_col)).persist(StorageLevel.MEMORY_AND_DISK)
    counts = features.term_counts(corpus, id_col, text_col, keep=(label_col, "split"))
    return fit_term_counts(corpus, counts.persist(StorageLevel.MEMORY_AND_DISK), id_col, label_col, weighting, alpha, allow_no_terms)


def fit_term_counts(corpus: DataFrame, counts: DataFrame, id_col: str, label_col: str, weighting: str = "tfidf",
                    alpha: float = 1.0, allow_no_terms: bool = False) -> FittedClassifier:
    """``fit_text_classifier`` for documents whose terms are counted already (``id, label, split, term, count``).

    Several models of the same documents can share the counts.  Both tables should be persisted and partitioned by id.
    """
    train_counts = counts.where(F.col("split") == "train")
    train_docs = corpus.where(F.col("split") == "train")
    per_class = bayes.class_counts(train_docs, label_col)
    n_train = sum(n for _, n in per_class)
    # the IDF table has one row per vocabulary term; its size is the vocabulary size
    idf = features.idf_fit(train_counts, n_train).persist(StorageLevel.MEMORY_AND_DISK)
    vocab_size = idf.count()
    if not allow_no_terms:
        features.require_terms(vocab_size)
    if weighting == "tfidf":
        weights = features.tfidf(train_counts, idf, id_col)
        # The model needs sums per term only: norms come to the counts, which stay where they are.
        summed = train_counts.join(features.tfidf_norms(train_counts, idf, id_col), id_col).select(
            label_col, "term", (F.col("count") / F.col("norm")).alias("weight"))
    elif weighting == "counts":
        weights = summed = train_counts.withColumn("weight", F.col("count").cast("double")).drop("count")
    else:
        raise ValueError(f"weighting must be 'tfidf' or 'counts', not {weighting!r}")
    model = bayes.fit(summed, train_docs, label_col, vocab_size, alpha,
                      idf=idf if weighting == "tfidf" else None, counts=per_class)
    return FittedClassifier(corpus, counts, vocab_size, n_train, idf, weights, model,
                            id_col, label_col, weighting)


def probability_rows(scored: DataFrame, model: bayes.NaiveBayesModel, id_col: str) -> DataFrame:
    """``id, label, probability``: one row per document and class."""
    labels = F.array(*[F.lit(c) for c in model.classes])
    return scored.select(id_col, F.posexplode("probabilities").alias("_i", "probability")).select(
        id_col, F.element_at(labels, F.col("_i") + 1).alias("label"), "probability")


def positive_probability(scored: DataFrame, model: bayes.NaiveBayesModel, positive=1) -> F.Column:
    """Probability column of the class ``positive`` (0.0 when the model never saw it)."""
    if positive not in model.classes:
        return F.lit(0.0)
    return F.col("probabilities")[model.classes.index(positive)]
