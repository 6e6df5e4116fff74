"""Streaming jobs over arriving files, with a stop and restart, equal the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lexiflow.operators import text_classifier as TC
from lexiflow.plans import sentiment
from lexiflow.sources.tables import read_table
from lexiflow.streaming import feed


def _stage(spark, sf_dir, src, parts, upto):
    """Write arrival files [0, upto) of ``parts`` ingested_at-ordered slices."""
    t = read_table(spark, sf_dir, "tweets").withColumn("_t", F.unix_micros("ingested_at"))
    qs = t.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *qs, None]
    for k in range(upto):
        lo, hi = edges[k], edges[k + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_t") > lo)
        if hi is not None:
            cond = cond & (F.col("_t") <= hi)
        t.where(cond).drop("_t").coalesce(1).write.mode("append").parquet(src)


@pytest.fixture()
def arrivals(spark, sf0001, scratch):
    src = os.path.join(scratch, "arrivals")
    return src, lambda upto: _stage(spark, sf0001, src, 4, upto)


def test_clean_incremental_restarts_without_loss_or_repeats(spark, sf0001, scratch, arrivals):
    src, stage = arrivals
    stop = read_table(spark, sf0001, "stop_words")
    out, ck = os.path.join(scratch, "cleaned"), os.path.join(scratch, "ck")
    stage(2)
    feed.clean_incremental(spark, src, stop, out, ck)
    first = spark.read.parquet(out).count()
    _stage_tail(spark, sf0001, src)  # the rest arrives; the job restarts from its checkpoint
    feed.clean_incremental(spark, src, stop, out, ck)
    got = {r["tweet_id"]: (r["sentiment"], r["clean_text"]) for r in spark.read.parquet(out).collect()}
    batch = {r["tweet_id"]: (r["sentiment"], r["clean_text"])
             for r in sentiment.cleaned_tweets(spark, sf0001).collect()}
    assert 0 < first < len(batch)
    assert spark.read.parquet(out).count() == len(got) == len(batch)
    assert got == batch


def _stage_tail(spark, sf_dir, src):
    """Stage slices 2 and 3 of 4 (the ones the first run did not see)."""
    t = read_table(spark, sf_dir, "tweets").withColumn("_t", F.unix_micros("ingested_at"))
    qs = t.approxQuantile("_t", [0.25, 0.5, 0.75], 0.0)
    for lo, hi in ((qs[1], qs[2]), (qs[2], None)):
        cond = F.col("_t") > lo
        if hi is not None:
            cond = cond & (F.col("_t") <= hi)
        t.where(cond).drop("_t").coalesce(1).write.mode("append").parquet(src)


def test_hourly_counts_match_batch(spark, sf0001, scratch, arrivals):
    src, stage = arrivals
    out, ck = os.path.join(scratch, "hourly"), os.path.join(scratch, "ck")
    stage(2)
    feed.hourly_counts(spark, src, out, ck)
    _stage_tail(spark, sf0001, src)
    feed.hourly_counts(spark, src, out, ck)
    got = {(r["window_start"], r["sentiment"]): r["n_tweets"] for r in feed.latest_hourly_counts(spark, out).collect()}
    d = sentiment._tweets(spark, sf0001).where(F.col("posted_at").isNotNull())
    batch = d.groupBy(F.date_trunc("hour", "posted_at").alias("w"), "sentiment").count().collect()
    assert got == {(r["w"], r["sentiment"]): r["count"] for r in batch}


def test_score_incremental_matches_batch_scoring(spark, sf0001, scratch, arrivals):
    src, stage = arrivals
    corpus = sentiment.read_prepared_sets(
        spark, sentiment.write_prepared_corpus(spark, sf0001, os.path.join(scratch, "corpus")))
    model = sentiment.save_model(TC.fit_text_classifier(corpus, "tweet_id", "sentiment", "clean_text"),
                                 os.path.join(scratch, "model"))
    stop = read_table(spark, sf0001, "stop_words")
    out, ck = os.path.join(scratch, "scored"), os.path.join(scratch, "ck")
    stage(2)
    feed.score_incremental(spark, src, stop, model, out, ck)
    _stage_tail(spark, sf0001, src)
    feed.score_incremental(spark, src, stop, model, out, ck)
    got = {r["tweet_id"]: (r["prediction"], round(r["p_positive"], 9)) for r in feed.read_batches(spark, out).collect()}
    docs = sentiment.cleaned_tweets(spark, sf0001).select("tweet_id", "clean_text")
    batch = {r["tweet_id"]: (r["prediction"], round(r["p_positive"], 9))
             for r in sentiment.score_with_saved_model(spark, docs, model).collect()}
    assert feed.read_batches(spark, out).count() == len(batch)
    assert got == batch


def test_posts_delivered_newest_first_are_not_lost(spark, sf0001, scratch):
    """Arrival order does not matter: one file per batch, the newest posts first."""
    src, out, ck = (os.path.join(scratch, x) for x in ("newest-first", "cleaned", "ck"))
    tweets = read_table(spark, sf0001, "tweets").withColumn("_t", F.unix_micros("ingested_at"))
    cuts = [None, *tweets.approxQuantile("_t", [0.25, 0.5, 0.75], 0.0), None]
    for lo, hi in reversed(list(zip(cuts, cuts[1:]))):
        part = tweets.where((F.col("_t") > lo) if lo else F.lit(True)).where((F.col("_t") <= hi) if hi else F.lit(True))
        part.drop("_t").coalesce(1).write.mode("append").parquet(src)
    feed.clean_incremental(spark, src, read_table(spark, sf0001, "stop_words"), out, ck, files_per_batch=1)
    got = [r["tweet_id"] for r in spark.read.parquet(out).collect()]
    assert sorted(got) == sorted({r["tweet_id"] for r in tweets.collect()})
    counts, ck = os.path.join(scratch, "hourly"), os.path.join(scratch, "ck2")
    feed.hourly_counts(spark, src, counts, ck, files_per_batch=1)
    total = feed.latest_hourly_counts(spark, counts).agg(F.sum("n_tweets")).first()[0]
    assert total == tweets.where("posted_at is not null").select("tweet_id").distinct().count()


def test_count_model_of_a_stream_equals_one_fit(spark, sf0001, scratch, arrivals):
    src, stage = arrivals
    stop = read_table(spark, sf0001, "stop_words")
    out, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    stage(2)
    feed.count_terms(spark, src, stop, out, ck)
    _stage_tail(spark, sf0001, src)
    feed.count_terms(spark, src, stop, out, ck)
    model = sentiment.save_count_model(feed.read_batches(spark, out), os.path.join(scratch, "model"))
    got = {(r["label"], r["term"]): (r["n"], r["log_prior"], r["log_likelihood"])
           for r in sentiment.count_model_rows(spark, model).collect()}
    posts = sentiment.cleaned_tweets(spark, sf0001).where("sentiment is not null").withColumn("split", F.lit("train"))
    fitted = TC.fit_text_classifier(posts, "tweet_id", "sentiment", "clean_text", "counts")
    batch = {(r["label"], r["term"]): (r["feature_sum"], r["log_prior"], r["log_likelihood"])
             for r in fitted.model.long_table().collect()}
    assert got.keys() == batch.keys()
    assert all(got[k] == pytest.approx(batch[k], abs=1e-9) for k in got)
    docs = posts.select("tweet_id", "clean_text")
    scored = {r["tweet_id"]: r["prediction"] for r in sentiment.score_with_saved_model(spark, docs, model).collect()}
    right = posts.select("tweet_id", "sentiment").collect()
    assert sum(scored[r["tweet_id"]] == r["sentiment"] for r in right) > 0.7 * len(right)
