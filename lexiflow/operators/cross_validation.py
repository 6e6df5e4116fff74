"""K-fold cross-validation of TF-IDF Naive Bayes, all folds in one pass.

Instead of K sequential fit-and-score pipelines, every fold's model is keyed
by its fold number ``m`` and computed side by side:

* document frequencies per fold are counted once; model m's frequency of a
  term is the sum over the other folds, and its vocabulary the terms with a
  non-zero sum;
* each training row's term counts are replicated once per model that trains
  on it (K - 1 copies), weighted with that model's IDF and L2 norm, and
  summed per (model, class, term);
* each row is scored once, by the model of its own fold.

Every step is a keyed aggregation or join, so the K models share stages and
shuffles instead of running K jobs in a driver loop.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.operators import bayes, features


def cross_validated_accuracy(docs: DataFrame, id_col: str, label: str, text: str,
                             n_folds: int, alpha: float = 1.0) -> DataFrame:
    """``fold, n_test, correct, accuracy`` for docs with a ``fold`` column (0..n_folds-1)."""
    # partitioned by id once: per-document counts, norms and scores reuse it
    docs = docs.select(id_col, label, text, "fold").repartition(id_col).persist(StorageLevel.MEMORY_AND_DISK)
    counts = features.term_counts(docs, id_col, text, keep=(label, "fold")).persist(StorageLevel.MEMORY_AND_DISK)
    classes = [c for c, _ in bayes.class_counts(docs, label)]
    folds = F.sequence(F.lit(0), F.lit(n_folds - 1))
    others = F.filter(folds, lambda m: m != F.col("fold"))

    # rows and per-class rows of each model's training set (one row per model)
    fold_sizes = docs.groupBy("fold", label).agg(F.count(F.lit(1)).alias("n"))
    model_class = (fold_sizes.select(F.explode(others).alias("m"), label, "n")
                   .groupBy("m", label).agg(F.sum("n").alias("n")))
    n_train = model_class.groupBy("m").agg(F.sum("n").alias("n_train"))

    # document frequency and vocabulary size per model
    df_fold = counts.groupBy("term", "fold").agg(F.count(F.lit(1)).alias("df"))
    df_model = (df_fold.select("term", F.explode(others).alias("m"), "df")
                .groupBy("m", "term").agg(F.sum("df").alias("df")))
    vsize = df_model.groupBy("m").agg(F.count(F.lit(1)).alias("V"))
    idf = (df_model.join(F.broadcast(n_train), "m")  # one row per model
           .select("m", "term", (F.log((F.lit(1.0) + F.col("n_train")) / (F.lit(1.0) + F.col("df")))
                                 + F.lit(1.0)).alias("idf"))).persist(StorageLevel.MEMORY_AND_DISK)
    idf.count()  # from here on Spark knows its size

    # training weights of every model
    train = counts.select(id_col, label, "term", "count", F.explode(others).alias("m"))
    raw = features.lookup_join(train, idf, ["m", "term"])
    raw = raw.withColumn("_raw", F.col("count") * F.col("idf"))
    per_doc = Window.partitionBy("m", id_col)
    weights = raw.withColumn("weight", F.col("_raw") / F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(per_doc)))
    sums = weights.groupBy("m", "term").pivot(label, classes).agg(F.sum("weight"))
    sums = sums.select("m", "term", *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(f"_s{i}")
                                      for i, c in enumerate(classes)])
    totals = sums.groupBy("m").agg(*[F.sum(f"_s{i}").alias(f"_t{i}") for i in range(len(classes))])
    model = (sums.join(F.broadcast(totals), "m").join(F.broadcast(vsize), "m")  # one row per model
             .select("m", "term", F.array(*[
                 F.log(F.col(f"_s{i}") + F.lit(alpha)) - F.log(F.col(f"_t{i}") + F.lit(alpha) * F.col("V"))
                 for i in range(len(classes))]).alias("ll")))
    model = features.lookup_join(model, idf, ["m", "term"]).persist(StorageLevel.MEMORY_AND_DISK)
    model.count()

    # priors per model: ln(N_mc / N_m); a class absent from a model's training rows is never predicted
    prior_rows = model_class.join(F.broadcast(n_train), "m").select(
        "m", label, F.log(F.col("n") / F.col("n_train")).alias("lp"))
    pivot_p = prior_rows.groupBy("m").pivot(label, classes).agg(F.first("lp"))
    priors = pivot_p.select(F.col("m").alias("fold"), F.array(*[
        F.coalesce(F.col(f"`{c}`"), F.lit(-math.inf)) for c in classes]).alias("lp"))

    # score every row with the model of its own fold
    test = counts.select(id_col, "term", "count", F.col("fold").alias("m"))
    joined = features.lookup_join(test, model, ["m", "term"])
    r = F.col("count") * F.col("idf")
    per = joined.groupBy(id_col).agg(F.sqrt(F.sum(r * r)).alias("_norm"),
                                     *[F.sum(r * F.col("ll")[i]).alias(f"_d{i}") for i in range(len(classes))])
    scored = (docs.select(id_col, label, "fold").join(per, id_col, "left")
              .join(F.broadcast(priors), "fold"))  # one row per fold
    scores = F.array(*[F.col("lp")[i] + F.coalesce(F.col(f"_d{i}") / F.col("_norm"), F.lit(0.0))
                       for i in range(len(classes))])
    labels = F.array(*[F.lit(c) for c in classes])
    pred = (scored.withColumn("_sc", scores)
            .withColumn("prediction", F.element_at(labels, F.array_position("_sc", F.array_max("_sc")).cast("int"))))
    acc = pred.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"),
                                   F.count_if(F.col("prediction") == F.col(label)).alias("correct"))
    want = docs.sparkSession.range(n_folds).select(F.col("id").cast("int").alias("fold"))
    return (want.join(acc, "fold", "left")
            .select("fold", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
                    F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
                    F.when(F.col("n_test") > 0, F.col("correct") / F.col("n_test")).otherwise(0.0).alias("accuracy"))
            .orderBy("fold"))
