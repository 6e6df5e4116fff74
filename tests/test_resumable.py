"""The resumable analogy evaluation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lexiflow.plans import embedding_eval


def test_resumable_evaluation_stops_resumes_and_matches(spark, sf001, scratch):
    state = os.path.join(scratch, "state")
    with pytest.raises(RuntimeError, match="incomplete"):
        embedding_eval.analogy_evaluation_resumable(spark, sf001, chunk_questions=40, state_dir=state,
                                                    max_chunks=2)
    chunk = os.path.join(state, "chunk=1")
    files = sorted(os.listdir(chunk))
    assert sorted(os.listdir(state)) == ["chunk=0", "chunk=1"]
    os.makedirs(os.path.join(state, "chunk=2", "_temporary"))  # an attempt that broke off
    got = {r["k"]: (r["correct"], r["total"]) for r in embedding_eval.analogy_evaluation_resumable(
        spark, sf001, chunk_questions=40, state_dir=state).collect()}
    assert sorted(os.listdir(chunk)) == files and len(os.listdir(state)) > 3  # resumed, earlier chunks kept
    want = {r["k"]: (r["correct"], r["total"])
            for r in embedding_eval.analogy_accuracy_at_k_with_inputs(spark, sf001).collect()}
    assert got == want


def test_relations_stay_together(spark):
    """A chunk searches with all lines of its relations, so only a large relation is worth several chunks."""
    lines = spark.createDataFrame([(f"small {r}", i, i) for r in range(20) for i in range(5)] + [("large", i, i) for i in range(60)],
                                  "relation string, pair_idx long, s_idx long")
    chunks = {r["relation"]: r["n"] for r in embedding_eval._chunked(lines, 40, 100).groupBy("relation").agg(
        F.countDistinct("chunk").alias("n")).collect()}
    assert chunks.pop("large") > 10 and set(chunks.values()) == {1}


def test_changed_vectors_start_afresh(spark, sf0001, scratch):
    """Progress belongs to its inputs: other vectors under the same words do not resume it."""
    before = embedding_eval._input_fingerprint(spark, sf0001)
    for table in ("word_vectors", "analogy_lines"):
        rows = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
        if table == "word_vectors":
            rows = rows.withColumn("vector", F.when(F.col("line_no") == rows.agg(F.min("line_no")).first()[0],
                                                    F.reverse("vector")).otherwise(F.col("vector")))
        rows.write.parquet(os.path.join(scratch, f"{table}.parquet"))
    assert embedding_eval._input_fingerprint(spark, scratch) != before
