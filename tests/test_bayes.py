"""TF-IDF and multinomial Naive Bayes on a hand-checked corpus."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lexiflow.operators import text_classifier as TC

TRAIN = [(1, 1, "good good film"), (2, 1, "good plot"), (3, 0, "bad film")]
TEST = [(10, 1, "good"), (11, 1, "good unseen"), (12, 0, "bad"), (13, 0, "bad film"), (14, 1, ""),
        (15, 1, "unseen")]


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [(i, y, t, "train") for i, y, t in TRAIN] + [(i, y, t, "test") for i, y, t in TEST]
    corpus = spark.createDataFrame(rows, "id long, label int, text string, split string")
    return TC.fit_text_classifier(corpus, "id", "label", "text")


def test_idf(fitted):
    idf = {r["term"]: r["idf"] for r in fitted.idf.collect()}
    assert idf["bad"] == pytest.approx(1.693147, abs=1e-6)
    assert idf["plot"] == pytest.approx(1.693147, abs=1e-6)
    assert idf["film"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["good"] == pytest.approx(1.287682, abs=1e-6)


def test_train_weights(fitted):
    w = {(r["id"], r["term"]): r["weight"] for r in fitted.weights.collect()}
    assert w[(1, "film")] == pytest.approx(0.447214, abs=1e-6)
    assert w[(1, "good")] == pytest.approx(0.894427, abs=1e-6)
    assert w[(2, "good")] == pytest.approx(0.605349, abs=1e-6)
    assert w[(2, "plot")] == pytest.approx(0.795961, abs=1e-6)
    assert w[(3, "bad")] == pytest.approx(0.795961, abs=1e-6)


def test_vocabulary_numbered_in_code_point_order(fitted):
    v = sorted((r["term_id"], r["term"]) for r in fitted.vocab.collect())
    assert v == [(0, "bad"), (1, "film"), (2, "good"), (3, "plot")]


def test_scores_probabilities_predictions(fitted):
    s = {r["id"]: r for r in fitted.predict().collect()}
    expect = {10: (-2.785254, -1.397762, 0.800192, 1), 11: (-2.785254, -1.397762, 0.800192, 1),
              12: (-2.199714, -2.313963, 0.471469, 0), 13: (-2.709515, -2.856099, 0.463420, 0),
              14: (-1.098612, -0.405465, 0.666667, 1), 15: (-1.098612, -0.405465, 0.666667, 1)}
    for i, (s0, s1, p1, pred) in expect.items():
        assert s[i]["scores"][0] == pytest.approx(s0, abs=1e-6)
        assert s[i]["scores"][1] == pytest.approx(s1, abs=1e-6)
        assert s[i]["probabilities"][1] == pytest.approx(p1, abs=1e-6)
        assert sum(s[i]["probabilities"]) == pytest.approx(1.0, abs=1e-12)
        assert s[i]["prediction"] == pred


def test_model_likelihoods_sum_to_one(fitted):
    rows = fitted.model.long_table().collect()
    for c in (0, 1):
        assert sum(math.exp(r["log_likelihood"]) for r in rows if r["label"] == c) == pytest.approx(1.0)
    assert all(r["log_prior"] == pytest.approx(math.log(2 / 3)) for r in rows if r["label"] == 1)


def test_counts_baseline_scores(spark):
    rows = [(i, y, t, "train") for i, y, t in TRAIN] + [(20, 0, "bad bad", "test")]
    corpus = spark.createDataFrame(rows, "id long, label int, text string, split string")
    f = TC.fit_text_classifier(corpus, "id", "label", "text", weighting="counts")
    s = f.predict().first()
    # class 0 saw bad once of 2 words; V = 4, alpha = 1
    assert s["scores"][0] == pytest.approx(math.log(1 / 3) + 2 * math.log(2 / 6))
    assert s["scores"][1] == pytest.approx(math.log(2 / 3) + 2 * math.log(1 / 9))


def test_extreme_scores_do_not_overflow(spark):
    long_text = " ".join(["bad"] * 3000)
    rows = [(i, y, t, "train") for i, y, t in TRAIN] + [(30, 0, long_text, "test")]
    corpus = spark.createDataFrame(rows, "id long, label int, text string, split string")
    f = TC.fit_text_classifier(corpus, "id", "label", "text", weighting="counts")
    p = f.predict().first()["probabilities"]
    assert p[0] == pytest.approx(1.0) and 0.0 <= p[1] < 1e-100


def test_empty_vocabulary_fails(spark):
    corpus = spark.createDataFrame([(1, 0, "a", "train"), (2, 1, "", "train"), (3, 0, "b", "test")],
                                   "id long, label int, text string, split string")
    with pytest.raises(ValueError, match="empty vocabulary"):
        TC.fit_text_classifier(corpus, "id", "label", "text")


def test_vocabulary_drift_counts(spark, sf0001):
    import re
    from lexiflow.plans import sentiment
    got = {r["sentiment"]: r for r in sentiment.vocabulary_drift(spark, sf0001).collect()}
    corpus = sentiment.split_corpus(spark, sf0001).collect()
    term = re.compile(r"\w{2,}")  # Python's Unicode word characters
    vocab = {t for r in corpus if r["split"] == "train" for t in term.findall(r["clean_text"])}
    for label in {r["sentiment"] for r in corpus if r["split"] == "test"}:
        rows = [r for r in corpus if r["split"] == "test" and r["sentiment"] == label]
        terms = [t for r in rows for t in term.findall(r["clean_text"])]
        assert got[label]["n_posts"] == len(rows)
        assert got[label]["n_occurrences"] == len(terms)
        assert got[label]["n_unseen"] == sum(1 for t in terms if t not in vocab)
        assert got[label]["n_posts_without_known_term"] == sum(
            1 for r in rows if not any(t in vocab for t in term.findall(r["clean_text"])))
