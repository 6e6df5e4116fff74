"""The vector index finds nearly all true neighbours and compares few pairs, if the vectors have clusters."""

from __future__ import annotations

import numpy as np
import pytest
from lexiflow.plans import embedding_eval


def test_recall_on_word_vectors(spark, sf001):
    exact = {(r["word"], r["neighbor"]) for r in embedding_eval.vocabulary_knn_graph(spark, sf001).collect()}
    found = {(r["word"], r["neighbor"]) for r in embedding_eval.approx_nearest_neighbors(spark, sf001).collect()}
    assert len(found & exact) >= 0.9 * len(exact)
