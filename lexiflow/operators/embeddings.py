"""Word-vector tables: indexing, validation, normalisation and rated-pair similarity.

A vector file is a table ``line_no, word, vector``.  The indexed vocabulary
keeps one row per distinct word (exact string comparison): the word's first
position and its last vector, numbered from 0 in first-seen order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions import vectors as V
from lexiflow.operators.ranking import atan_bucket, row_positions, running_sums, shift_bucket


def vector_width(lines: DataFrame, vector: str = "vector") -> int:
    """The common vector length; raises when two vectors differ in length."""
    r = lines.agg(F.min(F.size(vector)).alias("lo"), F.max(F.size(vector)).alias("hi"),
                  F.count(vector).alias("n")).collect()[0]
    if r["n"] == 0:
        return 0
    if r["lo"] != r["hi"]:
        raise ValueError(f"vectors have different lengths ({r['lo']} and {r['hi']})")
    return int(r["lo"])


def word_first_last(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """``word, first_line_no, n_lines, vector`` (the vector of the word's last line).

    Partial aggregation combines a hot word's lines map-side.
    """
    return lines.groupBy("word").agg(
        F.min(order).alias("first_line_no"), F.count(F.lit(1)).alias("n_lines"),
        F.max_by("vector", order).alias("vector"))


def index_vocabulary(lines: DataFrame, order: str = "line_no", bucket_bits: int = 12) -> DataFrame:
    """``word, word_idx, vector, first_line_no, n_lines`` numbered in first-seen order."""
    grouped = word_first_last(lines, order)
    return row_positions(grouped, [F.col("first_line_no")],
                         shift_bucket(F.col("first_line_no"), bucket_bits), name="word_idx")


def normalize(vocab: DataFrame) -> DataFrame:
    """``word, word_idx, norm, unit``: unit is NULL for a zero vector."""
    with_norm = vocab.select("word", "word_idx", "vector", V.norm(F.col("vector")).alias("norm"))
    return with_norm.select("word", "word_idx", "norm",
                            V.unit(F.col("vector"), F.col("norm")).alias("unit"))


def quality_issues(lines: DataFrame) -> DataFrame:
    """``word, issue, n_lines`` for repeated words, zero vectors and capitalised twins."""
    words = word_first_last(lines)
    repeated = words.where(F.col("n_lines") >= 2).select("word", F.lit("repeated").alias("issue"), "n_lines")
    zero = words.where(V.is_zero(F.col("vector"))).select("word", F.lit("zero_vector").alias("issue"), "n_lines")
    lowered = words.select(F.col("word").alias("lw"))
    twins = (words.where(F.lower("word") != F.col("word"))
             .join(lowered, F.lower(F.col("word")) == F.col("lw"), "left_semi")
             .select("word", F.lit("case_twin").alias("issue"), "n_lines"))
    return repeated.unionByName(zero).unionByName(twins)


def lookup_vectors(df: DataFrame, word_col: str, vocab: DataFrame, vocab_size: int,
                   prefix: str, how: str = "inner") -> DataFrame:
    """Attach ``<prefix>_idx`` and ``<prefix>_vec`` of ``word_col`` (exact lookup).

    Vectors are wide, so Spark chooses the join by their size in bytes.
    """
    v = vocab.select(F.col("word").alias(word_col), F.col("word_idx").alias(f"{prefix}_idx"),
                     F.col("vector").alias(f"{prefix}_vec"))
    return df.join(v, word_col, how)


def pair_similarity(pairs: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """Rated pairs whose two words have vectors, with the model cosine."""
    a = lookup_vectors(pairs, "word1", vocab, vocab_size, "w1")
    b = lookup_vectors(a, "word2", vocab, vocab_size, "w2")
    return b.select("row_no", "word1", "word2", "gold",
                    V.cosine(F.col("w1_vec"), F.col("w2_vec")).alias("cosine"))


def average_ranks(df: DataFrame, value: str, out: str) -> DataFrame:
    """1-based ranks of ``value``; tied values get the mean of the ranks they span."""
    groups = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    cum = running_sums(groups, [F.col(value)], atan_bucket(F.col(value)), {"_upto": F.col("_cnt")})
    ranks = cum.select(value, (F.col("_upto") - F.col("_cnt") + (F.col("_cnt") + 1) / 2.0).alias(out))
    return df.join(ranks, value)


def spearman(scored: DataFrame, key: str = "row_no", x: str = "cosine", y: str = "gold") -> DataFrame:
    """``n_pairs, spearman``: Pearson correlation of average ranks; NULL when undefined.

    ``key`` identifies a row; both rank columns are joined back on it.
    """
    rows = (scored.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(key, x, y)
            .persist(StorageLevel.MEMORY_AND_DISK))
    rx = average_ranks(rows.select(key, x), x, "_rx").select(key, "_rx")
    ry = average_ranks(rows.select(key, y), y, "_ry").select(key, "_ry")
    both = rx.join(ry, key)
    agg = both.agg(F.count(F.lit(1)).alias("n"), F.covar_pop("_rx", "_ry").alias("c"),
                   F.stddev_pop("_rx").alias("sx"), F.stddev_pop("_ry").alias("sy"))
    return agg.select(F.col("n").cast("long").alias("n_pairs"),
                      F.when((F.col("sx") > 0) & (F.col("sy") > 0),
                             F.col("c") / (F.col("sx") * F.col("sy"))).alias("spearman"))


def oov_pair_words(pairs: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """``word, n_records``: pair words missing from the vocabulary."""
    words = pairs.select("row_no", F.explode(F.array_distinct(F.array("word1", "word2"))).alias("word"))
    missing = words.join(vocab.select("word"), "word", "left_anti")
    return missing.groupBy("word").agg(F.count(F.lit(1)).alias("n_records"))


def knn_label_agreement(knn: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Attach ``same_label`` (NULL when either label is NULL) to neighbour rows."""
    la = labels.select(F.col(id_col), F.col("label").alias("_ql"))
    lb = labels.select(F.col(id_col).alias("neighbor_id"), F.col("label").alias("_nl"))
    return (knn.join(la, id_col, "left").join(lb, "neighbor_id", "left")
            .withColumn("same_label", F.col("_ql") == F.col("_nl")).drop("_nl"))


def label_purity(knn_with_labels: DataFrame, id_col: str) -> DataFrame:
    """Per query label: queries, neighbour pairs with a known label, purity."""
    per = knn_with_labels.where(F.col("_ql").isNotNull())
    return per.groupBy(F.col("_ql").alias("label")).agg(
        F.countDistinct(id_col).alias("n_vectors"),
        F.count("same_label").alias("n_pairs"),
        F.avg(F.col("same_label").cast("double")).alias("purity"))
