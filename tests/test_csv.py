"""CSV sources: tolerant Latin-1 reading and lossless prepared round trips."""

from __future__ import annotations

import os

from lexiflow.plans import sentiment
from lexiflow.sources import csv_files

# A raw export made up for the test: quoted commas and quotes, a record with
# extra fields (also empty ones), a short record, a quoted line break, a Latin-1 letter, the
# word null and an empty quoted text.
RAW = ('id,Sentiment,SentimentText\n1,0,"a, b"\n2,1,"say ""hi"""\n3,0,x,extra\n4,1\n'
       '5,0,"l1\nl2"\n6,1,café\n7,0,null\n8,1,""\n'
       '9,1,b,\n10,1,d,,y\n11,1,"e, ""f""",\n')


def test_tolerant_latin1_read(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "wb") as f:
        f.write(RAW.encode("latin-1"))
    posts = csv_files.read_posts_csv(spark, folder)
    assert posts.count() == 7 and posts.select("sentiment").distinct().count() == 2
    got = {r["tweet_id"]: (r["sentiment"], r["sentiment_text"]) for r in posts.collect()}
    assert got == {1: (0, "a, b"), 2: (1, 'say "hi"'), 4: (1, None), 5: (0, "l1\nl2"), 6: (1, "café"),
                   7: (0, "null"), 8: (1, "")}


def test_posts_export_round_trip(spark, sf0001, scratch):
    path = os.path.join(scratch, "export")
    sentiment.export_posts_csv(spark, sf0001, path)
    back = {r["tweet_id"]: (r["sentiment"], r["sentiment_text"]) for r in csv_files.read_posts_csv(spark, path).collect()}
    src = {r["tweet_id"]: (r["sentiment"], r["sentiment_text"])
           for r in sentiment._tweets(spark, sf0001).collect()}
    assert back == src


def test_prepared_csv_round_trip_is_lossless(spark, sf0001):
    back = {r["tweet_id"]: tuple(r) for r in sentiment.prepared_csv_round_trip(spark, sf0001).collect()}
    src = {r["tweet_id"]: tuple(r) for r in sentiment.prepare_corpus(spark, sf0001).collect()}
    assert back == src
    assert any(v[2] == "" for v in back.values())


def test_a_large_prepared_file_is_read_by_several_tasks(spark, scratch):
    rows = spark.range(40_000).selectExpr("id tweet_id", "cast(id % 2 as int) sentiment", "repeat('word ', 9) clean_text", "'train' split")
    csv_files.write_prepared_csv(rows.coalesce(1), os.path.join(scratch, "prepared"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        back = csv_files.read_prepared_csv(spark, os.path.join(scratch, "prepared"))
        assert back.rdd.getNumPartitions() > 3 and back.exceptAll(rows).count() == 0 and back.count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
