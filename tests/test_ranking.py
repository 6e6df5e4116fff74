"""Bucketed positions and running sums against plain sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lexiflow.operators.ranking import (add_quantile_bucket, row_positions, running_sums,
                                        shift_bucket, sorted_positions, utf8_prefix_bucket)


def test_positions_of_strings_follow_code_points(spark):
    words = ["b", "a", "ab", "é", "Z", "zz", "aé", "日本", "_x", "10"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["position"] for r in row_positions(df, [F.col("w")], utf8_prefix_bucket(F.col("w"))).collect()}
    expect = {w: i for i, w in enumerate(sorted(words))}
    assert got == expect


def test_positions_within_groups(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.randrange(3), rnd.randrange(100_000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g int, v long")
    got = {r["id"]: r["p"] for r in row_positions(df, [F.col("v"), F.col("id")], shift_bucket(F.col("v"), 10),
                                                     partition_by=["g"], name="p").collect()}
    for g in range(3):
        ordered = sorted((v, i) for i, gg, v in rows if gg == g)
        assert [got[i] for _, i in ordered] == list(range(len(ordered)))


def test_running_sums_with_quantile_buckets(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.random(), rnd.randrange(5)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, x double, w long")
    b = add_quantile_bucket(df, "x", "_b", n=16)
    got = {r["id"]: r["s"] for r in running_sums(b, [F.col("x"), F.col("id")], F.col("_b"), {"s": F.col("w")}).collect()}
    acc = 0
    for i, x, w in sorted(rows, key=lambda r: (r[1], r[0])):
        acc += w
        assert got[i] == acc


def test_words_that_begin_alike_are_numbered_by_many_tasks(spark):
    words = [f"prefix{i:05d}" for i in range(3000)] + ["a", "\u00e9"]
    random.Random(3).shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "w string")
    rows = sorted_positions(df, ["w"], "place").withColumn("task", F.spark_partition_id()).collect()
    assert {r["w"]: r["place"] for r in rows} == {w: i for i, w in enumerate(sorted(words))}
    sizes = [sum(r["task"] == t for r in rows) for t in {r["task"] for r in rows}]
    assert len(sizes) > 2 and max(sizes) < 2000
    assert sorted_positions(df.limit(0), ["w"]).count() == 0
