"""Error ranges against resamples that are really drawn."""

from __future__ import annotations

import numpy as np
import pytest

from lexiflow.operators import analogy, analogy_search, error_ranges
from lexiflow.operators.analogy_search import answer_ranks
from lexiflow.plans import error_ranges as plans
from lexiflow.plans.error_ranges import metric_error_ranges


def _ranks(x):
    values, place, n = np.unique(x, return_inverse=True, return_counts=True)
    return (np.cumsum(n) - (n - 1) / 2)[place]


def _auc(x, positive):
    ranks, p, n = _ranks(x), positive.sum(), (~positive).sum()
    return (ranks[positive].sum() - p * (p + 1) / 2) / (p * n) if p and n else np.nan


def _close(got, resampled):
    """Each end may be off by a fifth of the true range."""
    low, high = np.nanquantile(resampled, [0.025, 0.975])
    assert got[0] == pytest.approx(low, abs=(high - low) / 5) and got[1] == pytest.approx(high, abs=(high - low) / 5)


@pytest.mark.parametrize("n", [25, 1200])
def test_ranges_of_ranked_metrics(spark, n):
    rng = np.random.default_rng(n)
    x = rng.normal(size=n)
    y = np.round(x + rng.normal(size=n), 1)
    positive = x + rng.normal(size=n) > 0.3
    table = spark.createDataFrame([(i, float(a), float(b), bool(c)) for i, (a, b, c) in enumerate(zip(x, y, positive))],
                                  "id long, x double, y double, positive boolean").repartition(3)
    samples = rng.integers(0, n, (3000, n))
    _close(error_ranges.auc_range(table, "id", "x", "positive", _auc(x, positive)), [_auc(x[s], positive[s]) for s in samples])
    rho = np.corrcoef(_ranks(x), _ranks(y))[0, 1]
    _close(error_ranges.spearman_range(table, "id", "x", "y", rho), [np.corrcoef(_ranks(x[s]), _ranks(y[s]))[0, 1] for s in samples])


def test_range_of_analogy_accuracy(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(60, 6))
    vectors[30:] = vectors[:30] + 1.5 + 0.5 * rng.normal(size=(30, 6))  # word i + 30 relates to word i, more or less
    vocab = spark.createDataFrame([(f"w{i}", i, v.tolist()) for i, v in enumerate(vectors)], "word string, word_idx long, vector array<double>")
    pairs = spark.createDataFrame([(f"r{i % 2}", i // 2, f"w{i}", f"w{i + 30}" if i % 7 else "unknown") for i in range(30)],
                                  "relation string, pair_idx long, source string, target string")
    lines = analogy.line_vectors(pairs, vocab, 60)
    ranks = answer_ranks(lines, vocab, 60, 1, False)
    right = {(r["relation"], r["i"], r["j"]) for r in ranks.collect()}
    value = analogy.accuracy_at_k(lines, vocab, 60, False, (1,)).first()["accuracy"]
    asked = np.array([[a % 2 == b % 2 and a != b and a % 7 != 0 for b in range(30)] for a in range(30)], float)
    hit = np.array([[(f"r{a % 2}", a // 2, b // 2) in right and a % 2 == b % 2 for b in range(30)] for a in range(30)], float)
    assert 0.1 < value < 0.9 and value == pytest.approx(hit.sum() / asked.sum())
    taken = np.stack([np.bincount(s, minlength=30) for s in rng.integers(0, 30, (3000, 30))]).astype(float)
    resampled = np.einsum("sa,ab,sb->s", taken, hit, taken) / np.einsum("sa,ab,sb->s", taken, asked, taken)
    _close(error_ranges.accuracy_ranges(lines, ranks, {1: value})[1], resampled)


def test_lines_of_many_questions_are_drawn_once():
    keys = np.repeat(np.arange(3, dtype=np.int64), 40)
    taken, which = error_ranges.draws_once(keys)
    assert len(taken) == 3 and (taken[which] == error_ranges.draws(keys)).all()


def test_analogies_are_searched_once(spark, sf0001, monkeypatch):
    searches = []
    search = analogy_search.answer_ranks

    def counted(*args):
        searches.append(args)
        return search(*args)

    monkeypatch.setattr(analogy_search, "answer_ranks", counted)
    monkeypatch.setattr(plans, "answer_ranks", counted)
    metric_error_ranges(spark, sf0001)
    assert len(searches) == 1


def test_headline_metrics(spark, sf0001):
    rows = {r["metric"]: r for r in metric_error_ranges(spark, sf0001).collect()}
    assert set(rows) == {"spearman", "roc_auc", "top1_accuracy", "top3_accuracy", "top5_accuracy"}
    assert all(r["low"] is None or r["low"] <= r["high"] for r in rows.values()) and rows["roc_auc"]["low"] < rows["roc_auc"]["value"]
