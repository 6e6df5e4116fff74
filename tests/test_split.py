"""Stratified split and folds: sizes, laws, errors and a plain-Python check."""

from __future__ import annotations

import hashlib
import math

import pytest

from lexiflow.operators import split as S
from lexiflow.plans import sentiment


def _rows(spark, counts):
    rows, i = [], 0
    for label, n in counts.items():
        for _ in range(n):
            rows.append((i, label))
            i += 1
    return spark.createDataFrame(rows, "id long, label int")


def test_golden_sizes(spark):
    out = S.stratified_split(_rows(spark, {1: 7, 0: 3}), "id", "label").groupBy("split", "label").count()
    got = {(r["split"], r["label"]): r["count"] for r in out.collect()}
    assert got == {("train", 1): 5, ("train", 0): 2, ("test", 1): 2, ("test", 0): 1}


def test_single_row_class_fails(spark):
    with pytest.raises(Exception, match="single row"):
        S.stratified_split(_rows(spark, {1: 7, 0: 1}), "id", "label").collect()


def test_side_smaller_than_classes_fails(spark):
    with pytest.raises(Exception, match="fewer rows than classes"):
        S.stratified_split(_rows(spark, {0: 2, 1: 2, 2: 2, 3: 2}), "id", "label").collect()


def _python_split(pairs, frac_num=3, frac_den=10, seed=42):
    by = {}
    for i, label in pairs:
        by.setdefault(label, []).append(i)
    n = len(pairs)
    n_test = (n * frac_num + frac_den - 1) // frac_den
    n_train = n - n_test
    base = {c: n_train * len(v) // n for c, v in by.items()}
    rem = {c: n_train * len(v) % n for c, v in by.items()}
    left = n_train - sum(base.values())
    for c in sorted(by, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    out = {}
    for c, ids in by.items():
        ids = sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
        for pos, i in enumerate(ids):
            out[i] = "train" if pos < base[c] else "test"
    return out


def test_split_matches_python_and_laws(spark, sf001):
    got = {r["tweet_id"]: (r["sentiment"], r["split"]) for r in sentiment.stratified_split(spark, sf001).collect()}
    expected = _python_split([(i, v[0]) for i, v in got.items()])
    assert {i: v[1] for i, v in got.items()} == expected
    n = len(got)
    assert sum(1 for v in got.values() if v[1] == "test") == math.ceil(0.3 * n)


def test_split_independent_of_partitioning(spark):
    df = _rows(spark, {0: 40, 1: 61, 2: 17})
    a = {r["id"]: r["split"] for r in S.stratified_split(df.repartition(1), "id", "label").collect()}
    b = {r["id"]: r["split"] for r in S.stratified_split(df.repartition(7, "id"), "id", "label").collect()}
    assert a == b


def test_folds_follow_positions(spark):
    df = _rows(spark, {0: 13, 1: 22})
    folds = S.stratified_folds(df, "id", "label", 5).groupBy("label", "fold").count().collect()
    sizes = {(r["label"], r["fold"]): r["count"] for r in folds}
    assert sizes[(0, 0)] == 3 and sizes[(0, 3)] == 2 and sizes[(1, 1)] == 5 and sizes[(1, 2)] == 4
    assert sum(sizes.values()) == 35
