"""Comparing vectorizers and ageing models: counts add up and agree with the single-model jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from lexiflow.plans import sentiment


def test_vectorizer_comparison_agrees_with_accuracy(spark, sf0001):
    r = sentiment.compare_vectorizers(spark, sf0001).first()
    right = sentiment.accuracy(spark, sf0001).first()
    assert r["both_right"] + r["only_tfidf_right"] + r["only_counts_right"] + r["none_right"] == r["n_test"] == right["total"]
    assert r["both_right"] + r["only_tfidf_right"] == right["correct"]


def test_each_model_learns_from_all_earlier_weeks(spark, sf0001):
    rows = sentiment.model_aging_backtest(spark, sf0001).collect()
    posts = (sentiment._tweets(spark, sf0001).where("sentiment is not null and posted_at is not null")
             .select(F.unix_seconds("posted_at").alias("s")).collect())
    # Day 4 of the epoch was a Monday.
    weeks = [((p["s"] // 86400 - 4) // 7) for p in posts]
    number = lambda day: ((day - type(day)(1970, 1, 5)) // timedelta(days=7))
    present = sorted(set(weeks))
    assert {(number(r["model_week"]), number(r["test_week"])) for r in rows} == {
        (m, w) for m in present[1:] for w in present if w >= m}
    for r in rows:
        assert r["n_train"] == sum(w < number(r["model_week"]) for w in weeks)
        assert r["n_test"] == weeks.count(number(r["test_week"]))
        assert 0 <= r["correct"] <= r["n_test"] and r["accuracy"] == r["correct"] / r["n_test"]
    assert sum(r["correct"] for r in rows) > 0.5 * sum(r["n_test"] for r in rows)
