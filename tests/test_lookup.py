"""Lookups by a skewed key: frequent values stay where they are, the rest is shuffled, results are the same."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiflow.operators import features
from lexiflow.operators import text_classifier as TC
from lexiflow.plans import sentiment


@pytest.fixture()
def no_broadcast(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_no_task_is_overfull(spark, no_broadcast, how):
    # Half of all rows hold one term, as stop words do in raw text.
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, "the").otherwise(
        F.concat(F.lit("w"), F.col("id") % 9000)).alias("term")).repartition(8)
    rows = rows.union(spark.range(3).select("id", F.lit(None).cast("string")))
    known = rows.select("term").distinct().where("term is null or term = 'the' or substring(term, 2, 1) < '5'").select("term", F.length("term").alias("n"))
    got = features.lookup_join(rows, known, "term", how)
    want = rows.join(known, "term", how)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    per_task = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert max(per_task) < 0.25 * 40_000


def test_same_model_with_shuffled_lookups(spark, sf0001, request):
    def results():
        fitted = TC.fit_text_classifier(sentiment.split_corpus(spark, sf0001), "tweet_id", "sentiment", "clean_text")
        model = {(r["label"], r["term"]): r["log_likelihood"] for r in fitted.model.long_table().collect()}
        return model, {r["tweet_id"]: r["prediction"] for r in fitted.predict().collect()}

    model, predictions = results()
    request.getfixturevalue("no_broadcast")
    shuffled, same = results()
    assert shuffled == pytest.approx(model, abs=1e-12) and same == predictions and len(model) > 1000


def test_rare_terms_alone_are_shuffled(spark, no_broadcast):
    """Of a vocabulary too large to send around, the most frequent terms are sent; the others' rows meet them by a shuffle."""
    counts = spark.range(60_000).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("w"), F.col("id") % 900)).otherwise(
        F.concat(F.lit("rare"), F.col("id"))).alias("term"), F.lit(1).alias("count")).repartition(8, "id")
    terms = counts.groupBy("term").agg(F.count("*").alias("df")).where("term != 'w1'").withColumn("n", F.length("term")).persist()
    got, want = features.lookup_terms(counts, terms), counts.join(terms.drop("df"), "term")
    assert got.columns == want.columns and got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    terms.unpersist()


def test_sums_of_a_model_are_those_of_its_weights(spark, no_broadcast):
    texts = [(i, i % 2, f"aa bb{i % 5} cc{i % 7} dd{i} aa", "train" if i % 4 else "test") for i in range(60)]
    fitted = TC.fit_text_classifier(spark.createDataFrame(texts, "id long, label int, text string, split string"), "id", "label", "text")
    want = {(r["label"], r["term"]): r["s"] for r in fitted.weights.groupBy("label", "term").agg(F.sum("weight").alias("s")).collect()}
    got = {(r["label"], r["term"]): r["feature_sum"] for r in fitted.model.long_table().collect() if r["feature_sum"]}
    assert got == pytest.approx(want, abs=1e-12)
