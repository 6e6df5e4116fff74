"""95% ranges of the headline metrics of classification and of word vectors."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import analogy, embeddings, error_ranges, metrics
from lexiflow.operators.analogy_search import answer_ranks
from lexiflow.plans import embedding_eval, sentiment


def metric_error_ranges(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """``metric, value, low, high``: how far each metric could be off by chance; NULL where it is undefined.

    The rank correlation is resampled over its rated pairs, the ROC AUC over the test posts (the model
    stays as it is), and the analogy accuracies (inputs kept) over the relation lines.
    """
    rated = embedding_eval.pair_similarity(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rho = embeddings.spearman(rated).first()["spearman"]
    rows = [("spearman", rho, *error_ranges.spearman_range(rated, "row_no", "cosine", "gold", rho))]

    scored = sentiment.positive_scores(spark, data_dir).withColumn("positive", F.col("sentiment") == 1)
    auc = metrics.roc_auc(scored, "p_positive", F.col("positive")).first()["auc"]
    rows.append(("roc_auc", auc, *error_ranges.auc_range(scored, "tweet_id", "p_positive", "positive", auc)))

    vocab, n = embedding_eval.vocabulary_table(spark, data_dir)
    lines = analogy.line_vectors(embedding_eval.relations_read(spark, data_dir), vocab, n).persist(StorageLevel.MEMORY_AND_DISK)
    ranks = answer_ranks(lines, vocab, n, max(ks), False).persist(StorageLevel.MEMORY_AND_DISK)
    accuracy = {r["k"]: r["accuracy"] for r in analogy.accuracy_of_ranks(lines, ranks, ks).collect()}
    ranges = error_ranges.accuracy_ranges(lines, ranks, accuracy)
    rows += [(f"top{k}_accuracy", accuracy[k], *ranges[k]) for k in ks]
    return spark.createDataFrame(rows, "metric string, value double, low double, high double")
