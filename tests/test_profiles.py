"""Profiles of the corpus and of the model's mistakes, recomputed in plain Python from their inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import timezone

import pytest

from lexiflow.operators import text_classifier as TC
from lexiflow.plans import sentiment

TERM = re.compile(r"\w{2,}")  # Python's Unicode word characters


@pytest.fixture(scope="module")
def posts(spark, sf0001):
    return sentiment.cleaned_tweets(spark, sf0001).collect()


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    return {r["tweet_id"]: r for r in sentiment.score_tweets(spark, sf0001).collect()}


def mean(values):
    values = [v for v in values if v is not None]
    return pytest.approx(sum(values) / len(values)) if values else None


def test_duplicates_and_lengths(spark, sf0001, posts):
    groups, classes = defaultdict(list), defaultdict(list)
    for r in posts:
        groups[r["clean_text"]].append(r)
        classes[r["sentiment"]].append(len(r["clean_text"].split(" ")) if r["clean_text"] else 0)
    got = {tuple(r) for r in sentiment.clean_text_duplicates(spark, sf0001).collect()}
    assert got == {(t, len(g), len({r["sentiment"] for r in g} - {None}), min(r["tweet_id"] for r in g))
                   for t, g in groups.items() if t and len(g) > 1}
    lengths = {r["sentiment"]: tuple(r)[1:] for r in sentiment.token_length_profile(spark, sf0001).collect()}
    assert lengths == {c: (len(n), mean(n), max(n), n.count(0)) for c, n in classes.items()}


def test_frequent_terms(spark, sf0001, posts):
    df = Counter(t for r in posts for t in set(TERM.findall(r["clean_text"])))
    best = sorted(df.items(), key=lambda x: (-x[1], x[0]))[:100]
    got = [tuple(r) for r in sentiment.top_document_frequency_terms(spark, sf0001).orderBy("rank").collect()]
    assert got == [(i, t, n, pytest.approx(n / len(posts))) for i, (t, n) in enumerate(best, 1)]


def test_accounts_and_days(spark, sf0001, posts, scored):
    authors, days = defaultdict(list), defaultdict(list)
    for r in posts:
        authors[r["author"]].append(r)
        if r["posted_at"]:
            days[r["posted_at"].astimezone(timezone.utc).date()].append(r)
    prediction = lambda g: mean([scored[r["tweet_id"]]["prediction"] for r in g])
    got = {r["author"]: tuple(r)[1:] for r in sentiment.author_sentiment_summary(spark, sf0001).collect()}
    assert got == {a: (len(g), sum(r["sentiment"] is not None for r in g), mean([r["sentiment"] for r in g]), prediction(g),
                       mean([scored[r["tweet_id"]]["p_positive"] for r in g])) for a, g in authors.items()}
    got = {r["day"]: tuple(r)[1:] for r in sentiment.daily_sentiment_trend(spark, sf0001).collect()}
    assert got == {d: (len(g), mean([r["sentiment"] for r in g]), prediction(g)) for d, g in days.items()}


def test_mistakes_and_telling_terms(spark, sf0001, posts, scored):
    test = {r["tweet_id"] for r in sentiment.stratified_split(spark, sf0001).where("split = 'test'").collect()}
    wrong = {r["tweet_id"]: (r["sentiment"], scored[r["tweet_id"]]["prediction"], pytest.approx(scored[r["tweet_id"]]["p_positive"]),
                             r["clean_text"], r["author"])
             for r in posts if r["tweet_id"] in test and scored[r["tweet_id"]]["prediction"] != r["sentiment"]}
    assert {r["tweet_id"]: tuple(r)[1:] for r in sentiment.misclassified_tweets(spark, sf0001).collect()} == wrong and wrong
    chances = defaultdict(dict)
    for r in sentiment.nb_fit(spark, sf0001).collect():
        chances[r["term"]][r["label"]] = r["log_likelihood"]
    got = {(r["label"], r["rank"]): r for r in sentiment.class_top_terms(spark, sf0001).collect()}
    for c in (0, 1):
        odds = sorted((chances[t][1 - c] - chances[t][c] for t in chances))[:20]
        assert [got[c, k]["log_odds"] for k in range(1, 21)] == pytest.approx([-o for o in odds])
        assert all(got[c, k]["log_likelihood"] == pytest.approx(chances[got[c, k]["term"]][c]) for k in range(1, 21))


def test_smoothing_sweep_refits_each_value(spark, sf0001):
    corpus = sentiment.split_corpus(spark, sf0001)
    got = {r["alpha"]: (r["correct"], r["total"]) for r in sentiment.smoothing_sweep(spark, sf0001).collect()}
    assert set(got) == {0.01, 0.1, 0.5, 1.0, 2.0, 5.0}
    for alpha in (0.1, 5.0):
        rows = TC.fit_text_classifier(corpus, "tweet_id", "sentiment", "clean_text", alpha=alpha).predict().collect()
        assert got[alpha] == (sum(r["prediction"] == r["sentiment"] for r in rows), len(rows))
