"""Approximate queries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import re

from lexiflow.plans import sentiment

TERM = re.compile(r"\w{2,}")  # Python's Unicode word characters


def _cleaned(spark, d):
    return sentiment.cleaned_tweets(spark, d).select("tweet_id", "sentiment", "clean_text").collect()


def test_vocabulary_size_within_five_percent(spark, sf001):
    rows = _cleaned(spark, sf001)
    groups = {"all": set(), "0": set(), "1": set(), "unlabelled": set()}
    for r in rows:
        terms = set(TERM.findall(r["clean_text"]))
        groups["all"] |= terms
        key = "unlabelled" if r["sentiment"] is None else str(r["sentiment"])
        if key in groups:
            groups[key] |= terms
    got = {r["grp"]: r["distinct_terms_estimate"] for r in sentiment.approx_vocabulary_size(spark, sf001).collect()}
    for g, exact in groups.items():
        assert abs(got[g] - len(exact)) <= 0.05 * len(exact), (g, got[g], len(exact))


def test_term_document_frequency_bounds(spark, sf001):
    rows = _cleaned(spark, sf001)
    D = len(rows)
    df = {}
    for r in rows:
        for t in set(TERM.findall(r["clean_text"])):
            df[t] = df.get(t, 0) + 1
    got = {r["term"]: r["df_estimate"] for r in sentiment.approx_term_document_frequency(spark, sf001).collect()}
    assert all(t in got for t, n in df.items() if n >= 0.01 * D)
    assert all(df[t] >= 0.005 * D and abs(est - df[t]) <= 0.001 * D for t, est in got.items())


def test_approx_auc_close_to_exact(spark, sf0001):
    scored = {r["tweet_id"]: r["p_positive"] for r in sentiment.score_tweets(spark, sf0001).collect()}
    labels = {r["tweet_id"]: r["sentiment"] for r in sentiment._tweets(spark, sf0001).collect()
              if r["sentiment"] is not None}
    pos = sorted(scored[i] for i, y in labels.items() if y == 1)
    neg = sorted(scored[i] for i, y in labels.items() if y != 1)
    import bisect
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
               for p in pos)
    exact = wins / (len(pos) * len(neg))
    got = sentiment.approx_roc_auc(spark, sf0001).first()
    assert (got["n_positive"], got["n_negative"]) == (len(pos), len(neg))
    assert abs(got["auc_estimate"] - exact) <= 0.005
