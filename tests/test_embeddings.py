"""Word vectors, rated pairs and analogies on a hand-checked vocabulary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiflow.operators import analogy as A
from lexiflow.operators import embeddings as E
from lexiflow.operators.analogy_search import best_words

VECTORS = [("man", [1, 0, 0]), ("woman", [1, 1, 0]), ("king", [1, 0, 3]), ("queen", [1, 2, 3]),
           ("apple", [-1, 0, 0]), ("pear", [-2, 1, 0])]
PAIRS = [("Man", "Woman", 8.0), ("king", "queen", 8.0), ("apple", "pear", 9.0), ("man", "apple", 1.0),
         ("man", "king", 5.0), ("man", "ghost", 3.0)]
LINES = ["man woman", "king queen", "apple pear/pears", "ghost man", "one two three"]


@pytest.fixture(scope="module")
def vocab(spark):
    rows = [(i, w, [float(x) for x in v]) for i, (w, v) in enumerate(VECTORS)]
    lines = spark.createDataFrame(rows, "line_no long, word string, vector array<float>")
    return E.index_vocabulary(lines).persist()


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [(100 + i, "rel.txt", i + 1, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "line_id long, file_path string, line_no int, line string")
    return A.relation_pairs(lines).persist()


def test_index_keeps_first_position_last_vector(spark):
    rows = [(0, "b", [1.0]), (1, "a", [2.0]), (2, "b", [3.0]), (3, "B", [4.0])]
    lines = spark.createDataFrame(rows, "line_no long, word string, vector array<float>")
    got = {r["word"]: (r["word_idx"], r["vector"], r["n_lines"]) for r in E.index_vocabulary(lines).collect()}
    assert got == {"b": (0, [3.0], 2), "a": (1, [2.0], 1), "B": (2, [4.0], 1)}


def test_ragged_vectors_fail(spark):
    lines = spark.createDataFrame([(0, "a", [1.0]), (1, "b", [1.0, 2.0])], "line_no long, word string, vector array<float>")
    with pytest.raises(ValueError, match="different lengths"):
        E.vector_width(lines)


def test_pair_similarity_and_spearman(spark, vocab):
    rows = [(i, w1.lower(), w2.lower(), g) for i, (w1, w2, g) in enumerate(PAIRS)]
    p = spark.createDataFrame(rows, "row_no long, word1 string, word2 string, gold double")
    sims = {r["row_no"]: r["cosine"] for r in E.pair_similarity(p, vocab, 6).collect()}
    assert sorted(sims) == [0, 1, 2, 3, 4]
    for i, c in zip(range(5), [0.707107, 0.845154, 0.894427, -1.0, 0.316228]):
        assert sims[i] == pytest.approx(c, abs=1e-6)
    rho = E.spearman(E.pair_similarity(p, vocab, 6)).first()
    assert rho["n_pairs"] == 5 and rho["spearman"] == pytest.approx(0.974679, abs=1e-6)


def test_spearman_constant_gold_is_null(spark, vocab):
    p = spark.createDataFrame([(0, "man", "woman", 5.0), (1, "king", "queen", 5.0)],
                              "row_no long, word1 string, word2 string, gold double")
    assert E.spearman(E.pair_similarity(p, vocab, 6)).first()["spearman"] is None


def test_zero_vector_cosine_is_null(spark):
    lines = spark.createDataFrame([(0, "z", [0.0, 0.0]), (1, "x", [1.0, 0.0])],
                                  "line_no long, word string, vector array<float>")
    v = E.index_vocabulary(lines)
    p = spark.createDataFrame([(0, "z", "x", 1.0)], "row_no long, word1 string, word2 string, gold double")
    assert E.pair_similarity(p, v, 2).first()["cosine"] is None


def test_relations_and_questions(pairs):
    kept = [(r["pair_idx"], r["source"], r["target"]) for r in pairs.orderBy("pair_idx").collect()]
    assert kept == [(0, "man", "woman"), (1, "king", "queen"), (2, "apple", "pear/pears"), (3, "ghost", "man")]
    assert A.questions(pairs).count() == 12


def test_accuracy_variants(spark, vocab, pairs):
    assert A.targets(pairs, vocab, 6).count() == 4
    lines = A.line_vectors(pairs, vocab, 6)
    with_inputs = {r["k"]: (r["correct"], r["total"]) for r in A.accuracy_at_k(lines, vocab, 6, False).collect()}
    excluded = {r["k"]: (r["correct"], r["total"]) for r in A.accuracy_at_k(lines, vocab, 6, True).collect()}
    assert with_inputs == {1: (2, 4), 3: (2, 4), 5: (2, 4)}
    assert excluded == {1: (2, 4), 3: (2, 4), 5: (2, 4)}
    pred = A.predictions(A.questions(pairs), lines, vocab, 6)
    rows = {(r["i"], r["j"]): r for r in pred.collect()}
    assert len(rows) == 12 and sum(r["correct"] for r in rows.values()) == 2
    assert rows[(0, 1)]["prediction"] == "queen"
    assert rows[(0, 1)]["similarity"] == pytest.approx(0.966988, abs=1e-6)
    assert rows[(3, 0)]["prediction"] is None


def test_inputs_kept_or_excluded_differ(spark, vocab):
    pairs = spark.createDataFrame([("r", 0, "man", "woman"), ("r", 1, "queen", "king")],
                                  "relation string, pair_idx long, source string, target string")
    lines = A.line_vectors(pairs, vocab, 6)

    def found(exclude):
        rows = best_words(lines, vocab, 6, 2, exclude).where("i = 0").collect()
        return {r["rank"]: r["word"] for r in rows}

    assert found(False) == {1: "queen", 2: "king"} and found(True)[1] == "king"


def test_oov_words_costs(spark, vocab, pairs):
    got = {r["word"]: (r["n_lines"], r["n_questions_skipped"]) for r in A.oov_words(pairs, vocab, 6).collect()}
    # ghost is line 3's source: 3 questions with i = 3, and 3 with j = 3 as c
    assert got == {"ghost": (1, 6), "pear/pears": (1, 3)}


def test_quality_issues(spark):
    rows = [(0, "Word", [1.0]), (1, "word", [2.0]), (2, "zero", [0.0]), (3, "word", [3.0])]
    lines = spark.createDataFrame(rows, "line_no long, word string, vector array<float>")
    got = sorted((r["word"], r["issue"], r["n_lines"]) for r in E.quality_issues(lines).collect())
    assert got == [("Word", "case_twin", 1), ("word", "repeated", 2), ("zero", "zero_vector", 1)]


def test_relation_coverage_matches_targets(spark, sf001):
    from lexiflow.plans import embedding_eval
    cov = {r["relation"]: r for r in embedding_eval.relation_coverage(spark, sf001).collect()}
    vocab, n = embedding_eval.vocabulary_table(spark, sf001)
    words = {r["word"] for r in vocab.select("word").collect()}
    t = embedding_eval.analogy_targets(spark, sf001).groupBy("relation").count().collect()
    q = embedding_eval.analogy_questions(spark, sf001).collect()
    for r in t:
        assert cov[r["relation"]]["n_answerable"] == r["count"]
    for rel, row in cov.items():
        rq = [x for x in q if x["relation"] == rel]
        assert row["n_questions"] == len(rq)
        assert row["n_answer_in_vocabulary"] == sum(
            1 for x in rq if {x["a"], x["b"], x["c"], x["d"]} <= words)
