"""Copies of a text stay on one side of the split, and each class keeps its quota."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from lexiflow.operators.grouped_split import grouped_split, training_groups
from lexiflow.plans import sentiment


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)).filter(any), min_size=4, max_size=60), st.sampled_from([0.5, 0.7, 0.9]))
def test_quotas_are_met_within_the_largest_group(groups, rate):
    kinds = Counter(tuple((c, n) for c, n in enumerate(g) if n) for g in groups)
    quotas = {c: int(rate * sum(g[c] for g in groups)) for c in (0, 1)}
    training = training_groups(kinds, quotas)
    assert all(0 <= training[k] <= kinds[k] for k in kinds)
    for c, quota in quotas.items():
        got = sum(n * k for kind, k in training.items() for label, n in kind if label == c)
        assert abs(got - quota) <= max(map(sum, groups))


def test_split_of_rows(spark):
    rng = random.Random(2)
    texts = [f"text {rng.randrange(400)}" for _ in range(900)] + [""] * 300  # the empty text is a group like any other
    rows = [(i, rng.randrange(2), t) for i, t in enumerate(texts)]
    schema = "tweet_id long, sentiment int, clean_text string"
    split = {r["tweet_id"]: r["split"] for r in grouped_split(spark.createDataFrame(rows, schema), "clean_text", "sentiment").collect()}
    assert len(split) == len(rows)
    assert all(len({split[i] for i, _, t in rows if t == text}) == 1 for text in set(texts))
    rng.shuffle(rows)
    again = grouped_split(spark.createDataFrame(rows, schema).repartition(7), "clean_text", "sentiment").collect()
    assert {r["tweet_id"]: r["split"] for r in again} == split


def test_quotas_of_single_texts_are_exact(spark):
    rows = [(i, int(i % 3 == 0), f"text {i}") for i in range(331)]
    got = grouped_split(spark.createDataFrame(rows, "tweet_id long, sentiment int, clean_text string"), "clean_text", "sentiment")
    counts = Counter((r["sentiment"], r["split"]) for r in got.collect())
    assert (counts[0, "train"], counts[1, "train"]) == (154, 77) and sum(counts.values()) == 331


def test_posts(spark, sf001):
    rows = sentiment.leak_free_split(spark, sf001).collect()
    sides = {}
    for r in rows:
        sides.setdefault(r["clean_text"], set()).add(r["split"])
    assert all(len(s) == 1 for s in sides.values())
    largest = max(Counter(r["clean_text"] for r in rows).values())
    quotas = Counter((r["sentiment"], r["split"]) for r in sentiment.stratified_split(spark, sf001).collect())
    counts = Counter((r["sentiment"], r["split"]) for r in rows)
    assert len(rows) == sum(quotas.values()) and all(abs(counts[c, "train"] - quotas[c, "train"]) <= largest for c in (0, 1))
