"""Blocked exact top-k search against a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest

from lexiflow.operators import neighbors
from lexiflow.operators.neighbors import cosine_top_k


def _brute(Q, C, cids, k, excl=None, self_ids=None):
    out = {}
    cn = np.linalg.norm(C, axis=1)
    for qi, q in enumerate(Q):
        qn = np.linalg.norm(q)
        if qn == 0:
            continue
        cand = []
        for j, c in enumerate(C):
            if cn[j] == 0:
                continue
            if excl is not None and cids[j] in excl[qi]:
                continue
            if self_ids is not None and cids[j] == self_ids[qi]:
                continue
            cand.append((-(q @ c) / (qn * cn[j]), cids[j]))
        cand.sort()
        out[qi] = [cid for _, cid in cand[:k]]
    return out


@pytest.mark.parametrize("precision", ["float64", "float32"])
def test_blocked_equals_brute_force(spark, precision):
    rng = np.random.default_rng(3)
    C = rng.normal(size=(60, 8)).round(1)
    C[5] = 0.0                 # a zero vector never matches
    C[7] = C[3]                # an exact tie, broken by the smaller id
    Q = rng.normal(size=(23, 8)).round(1)
    Q[4] = 0.0                 # a zero query has no rows
    cids = np.arange(1000, 1060)
    excl = [list(rng.choice(cids, 3, replace=False)) for _ in range(len(Q))]
    cdf = spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in zip(cids, C)],
                                "id long, vec array<double>")
    qdf = spark.createDataFrame([(i, [float(x) for x in v], [int(e) for e in excl[i]]) for i, v in enumerate(Q)],
                                "q long, vec array<double>, ex array<long>")
    got = cosine_top_k(qdf, cdf, 5, key_cols=["q"], query_vec="vec", cand_id="id", cand_vec="vec",
                       exclude_col="ex", precision=precision, query_block=5, candidate_block=7)
    rows = {}
    for r in got.collect():
        rows.setdefault(r["q"], []).append((r["rank"], r["neighbor_id"]))
    want = _brute(Q, C, cids, 5, excl=excl)
    assert {q: [n for _, n in sorted(v)] for q, v in rows.items()} == want


def test_k_larger_than_candidates_and_self_exclusion(spark):
    vecs = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]
    df = spark.createDataFrame(vecs, "id long, vec array<double>")
    got = cosine_top_k(df, df, 10, key_cols=["id"], query_vec="vec", cand_id="id", cand_vec="vec",
                       exclude_self_col="id")
    per = {}
    for r in got.collect():
        per.setdefault(r["id"], []).append(r["neighbor_id"])
    assert {k: sorted(v) for k, v in per.items()} == {1: [2, 3], 2: [1, 3], 3: [1, 2]}


@pytest.mark.parametrize("n", [823_000, 82_300])
def test_large_tables_are_copied_a_few_times_only(n):
    """Every row meets every other, so each is copied once per block of the other side."""
    rows = neighbors.BLOCK_NUMBERS // 100
    b_q, b_c = neighbors._blocks(n, n, rows, rows, 96)
    assert b_q * b_c >= 90 and b_q + b_c <= 24


def test_equal_and_nearly_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "HELD_PAIRS", 50)
    monkeypatch.setattr(neighbors, "CANDIDATE_TILE", 16)
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(3, 6)), 40, axis=0)
    vectors[80:] += 1e-7 * rng.normal(size=(40, 6))  # closer to each other than single precision can tell
    C = [[float(x) for x in v] for v in vectors]
    df = spark.createDataFrame(list(enumerate(C)), "id long, vec array<double>")
    got = {}
    for r in cosine_top_k(df, df, 4, key_cols=["id"], query_vec="vec", cand_id="id", cand_vec="vec", exclude_self_col="id").collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"], r["similarity"]))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for i in range(120):
        found = sorted(got[i])
        if i < 80:  # of equal vectors, those with the smallest ids
            assert [f[1] for f in found] == [j for j in range(i // 40 * 40, 120) if j != i][:4]
        cosines = np.sort(np.delete(units @ units[i], i))[::-1]
        assert [f[2] for f in found] == pytest.approx(cosines[:4], abs=1e-15)
