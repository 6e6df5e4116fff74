"""Answers to analogy questions and the ranks of right answers equal a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lexiflow.operators import analogy as A
from lexiflow.operators import analogy_search


def _vocabulary(spark, vectors):
    rows = [(f"w{i}", i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "word string, word_idx long, vector array<float>")


def _cosines(vectors, target):
    lengths = np.linalg.norm(vectors, axis=1)
    return np.where(lengths > 0, vectors @ target / np.where(lengths > 0, lengths, 1) / np.linalg.norm(target), -np.inf)


def test_mean_rank_of_right_answers(spark, monkeypatch):
    monkeypatch.setattr(analogy_search, "LINE_BLOCK", 3)
    monkeypatch.setattr(analogy_search, "WORD_BLOCK", 16)
    monkeypatch.setattr(analogy_search, "LINES_PER_TASK", 8)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-2, 3, (50, 4)).astype(float)  # small whole numbers: many equal cosines
    vectors[7] = 0
    lines = {"one.txt": [(1, 2), (3, 4), (5, 6), (8, 7), (9, 9), (10, 99), (11, 12), (2, 1)],
             "two.txt": [(1, 3), (99, 98)], "three.txt": [(4, 5)]}
    rows = [(r, i, f"w{a}", f"w{b}") for r, pairs in lines.items() for i, (a, b) in enumerate(pairs)]
    pairs = spark.createDataFrame(rows, "relation string, pair_idx long, source string, target string")
    got = {r["relation"]: tuple(r)[1:] for r in A.relation_difficulty(pairs, _vocabulary(spark, vectors), 50).collect()}
    for relation, own in lines.items():
        ranks = []
        for i, (a, b) in enumerate(own):
            for j, (c, d) in enumerate(own):
                if i == j or max(a, b, c, d) >= 50:
                    continue
                target = vectors[b] - vectors[a] + vectors[c]
                if target.any() and vectors[d].any():
                    near = _cosines(vectors, target) - _cosines(vectors, target)[d]
                    ranks.append(1 + (near > 1e-9).sum() + (np.abs(near[:d]) <= 1e-9).sum())
        n_questions, n_ranked, mean_rank = got[relation]
        assert (n_questions, n_ranked) == (len(own) * (len(own) - 1), len(ranks))
        assert mean_rank == (pytest.approx(np.mean(ranks)) if ranks else None)


@pytest.mark.parametrize("exclude", [False, True])
@pytest.mark.parametrize("blocks", [(3, 16, 8), (512, 8192, 8192)])
def test_best_words_and_ranks_equal_brute_force(spark, monkeypatch, blocks, exclude):
    for name, size in zip(("LINE_BLOCK", "WORD_BLOCK", "LINES_PER_TASK"), blocks):
        monkeypatch.setattr(analogy_search, name, size)
    monkeypatch.setattr(analogy_search, "WORDS_PER_MAXIMUM", 4)
    rng = np.random.default_rng(7)
    vectors = rng.integers(-2, 3, (60, 4)).astype(float)  # small whole numbers: many equal cosines
    vectors[9] = 0
    own = [(1, 2), (3, 4), (5, 6), (8, 9), (1, 99), (99, 1), (9, 3), (6, 5), (7, 7)]
    pairs = spark.createDataFrame([("r", i, f"w{a}", f"w{b}") for i, (a, b) in enumerate(own)],
                                  "relation string, pair_idx long, source string, target string")
    vocab = _vocabulary(spark, vectors)
    lines = A.line_vectors(pairs, vocab, 60)
    top, asked, ranks = {}, 0, {}
    for r in analogy_search.best_words(lines, vocab, 60, 30, exclude).orderBy("rank").collect():
        top.setdefault((r["i"], r["j"]), []).append((r["word"], r["similarity"]))
    for r in analogy_search.answer_ranks(lines, vocab, 60, 30, exclude).collect():
        ranks[r["i"], r["j"]] = r["rank"]
    want_ranks = {}
    for i, (a, b) in enumerate(own):
        for j, (c, d) in enumerate(own):
            if i == j or max(a, b, c) >= 60:
                continue
            asked += 1
            target = vectors[b] - vectors[a] + vectors[c]
            if not target.any():
                assert (i, j) not in top
                continue
            cosines = _cosines(vectors, target)
            if exclude:
                cosines[[a, b, c]] = -np.inf
            best = np.lexsort((np.arange(60), -np.round(cosines, 9)))[:30]
            assert [w for w, _ in top[i, j]] == [f"w{w}" for w in best]
            assert [s for _, s in top[i, j]] == pytest.approx(cosines[best].tolist())
            if d < 60 and cosines[d] > -np.inf and d in best:
                want_ranks[i, j] = best.tolist().index(d) + 1
    assert ranks == want_ranks and len(ranks) > 2
    assert A.question_totals(lines).first()["total"] == asked


def test_answers_to_own_questions(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(40, 5)).astype(np.float32).astype(float)
    vectors[3] = 0
    asked = spark.createDataFrame(
        [(1, "W1", "w2", "w5"), (2, "w4", "w4", "w3"), (3, "w1", None, "w2"), (4, "w1", "nowhere", "w2"), (5, "w1", "w1", "w6")],
        "question_no long, a string, b string, c string")
    got = {}
    for r in A.answer(asked, _vocabulary(spark, vectors), 40, 3).orderBy("question_no", "rank").collect():
        got.setdefault(r["question_no"], []).append((r["rank"], r["word"], r["similarity"]))
    assert got[2] == got[3] == got[4] == [(1, None, None)]  # an all-zero target, a missing and an unknown word
    for question, (a, b, c) in {1: (1, 2, 5), 5: (1, 1, 6)}.items():
        cosines = _cosines(vectors, vectors[b] - vectors[a] + vectors[c])
        cosines[[a, b, c]] = -np.inf
        best = np.argsort(-cosines)[:3]
        assert [g[:2] for g in got[question]] == [(k + 1, f"w{i}") for k, i in enumerate(best)]
        assert [g[2] for g in got[question]] == pytest.approx(cosines[best].tolist())


def test_wrong_answers_cost_a_few_words_only(monkeypatch):
    """Questions whose answer is far behind are settled without a look at the whole vocabulary."""
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(20_000, 8)).astype(np.float32)
    words = analogy_search.Words(pd.DataFrame({"word_idx": range(20_000), "word": "w", "vector": list(vectors)}), 8)
    lines = pd.DataFrame({"relation": "r", "pair_idx": range(4), "s_idx": range(4), "t_idx": range(4, 8), "left_block": 0, "right_block": 0,
                          "s_vec": list(vectors[:4]), "t_vec": list(vectors[10:14])})
    looked_at = []
    products = analogy_search.Questions.products
    monkeypatch.setattr(analogy_search.Questions, "products", lambda q, w, a, b: looked_at.append(b) or products(q, w, a, b))
    both = pd.concat([lines.assign(is_right=False), lines.assign(is_right=True)])
    analogy_search._near_answers(1, False)((0, 0), both, words, 8)
    assert max(looked_at) < 20_000


@pytest.mark.parametrize("search", [analogy_search._near_answers(2_000, False), analogy_search._rank_sums])
def test_words_far_ahead_need_no_exact_cosine(monkeypatch, search):
    """Words that clearly come before the right answer are counted by their products in single precision."""
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(10_000, 8)).astype(np.float32)
    words = analogy_search.Words(pd.DataFrame({"word_idx": range(10_000), "word": "w", "vector": list(vectors)}), 8)
    # The answer to the question of line 0 about line 1 is near its target, but not next to it.
    near = vectors[4] - vectors[0] + vectors[1] + rng.normal(size=8).astype(np.float32)
    answers = np.stack([vectors[4], near])
    lines = pd.DataFrame({"relation": "r", "pair_idx": range(2), "s_idx": range(2), "t_idx": [4, 20_000], "left_block": 0, "right_block": 0,
                          "s_vec": list(vectors[:2]), "t_vec": list(answers)})
    computed = []
    exact = analogy_search.Questions.exact
    monkeypatch.setattr(analogy_search.Questions, "exact", lambda q, i, *rest: computed.append(len(i)) or exact(q, i, *rest))
    both = pd.concat([lines.assign(is_right=False), lines.assign(is_right=True)])
    found = search((0, 0), both, words, 8)
    target = vectors[4] - vectors[0] + vectors[1]
    ahead = (_cosines(vectors, target) > near @ target / np.linalg.norm(near) / np.linalg.norm(target)).sum()
    assert ahead > 10
    if "ahead" in found:
        assert found[(found["i"] == 0) & (found["j"] == 1)]["ahead"].tolist() == [ahead]
    assert sum(computed) < 5
