"""Seeded, exact-size stratified train/test split and stratified folds.

Sizes follow the usual stratified shuffle split: ``n_test = ceil(f * N)``,
``n_train = N - n_test``; class c gets ``floor(n_train * N_c / N)`` training
rows and leftover slots go to the largest fractional remainders (ties to the
smaller label).  Membership is reproducible and independent of partitioning:
within a class rows are ordered by ``md5('<seed>:<id>')`` then id, and the
first ``quota`` rows train.  Positions come from the bucketed ranking in
``ranking.row_positions`` (MD5 prefixes are uniform, so no bucket is hot even
when one class holds most rows).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.operators.ranking import hex_prefix_bucket, row_positions


def hash_order_key(id_col: str, seed: int = 42):
    """Lower-case hex MD5 of '<seed>:<decimal id>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def class_quotas(df: DataFrame, label: str, test_fraction: float = 0.3) -> DataFrame:
    """One row per class: ``label, n_class, quota`` (training rows of the class).

    Fails at execution when a class has a single row or either side would get
    fewer rows than there are classes.
    """
    frac = Fraction(str(test_fraction)).limit_denominator(10**9)
    p, q = frac.numerator, frac.denominator
    everyone = Window.partitionBy()  # the class table: one row per class
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    t = (counts
         .withColumn("_N", F.sum("n_class").over(everyone))
         .withColumn("_C", F.count(F.lit(1)).over(everyone))
         .withColumn("_n_test", F.expr(f"(_N * {p} + {q - 1}) div {q}"))
         .withColumn("_n_train", F.col("_N") - F.col("_n_test"))
         .withColumn("_base", F.expr("(_n_train * n_class) div _N"))
         .withColumn("_rem", F.expr("(_n_train * n_class) % _N"))
         .withColumn("_left", F.col("_n_train") - F.sum("_base").over(everyone))
         .withColumn("_rk", F.row_number().over(Window.orderBy(F.desc("_rem"), F.asc(label)))))
    quota = F.col("_base") + (F.col("_rk") <= F.col("_left")).cast("long")
    checked = (F.when(F.col("n_class") < 2,
                      F.raise_error(F.lit("stratified split: a class has a single row")))
               .when((F.col("_n_train") < F.col("_C")) | (F.col("_n_test") < F.col("_C")),
                     F.raise_error(F.lit("stratified split: a side has fewer rows than classes")))
               .otherwise(quota))
    return t.select(label, "n_class", checked.cast("long").alias("quota"))


def with_class_positions(df: DataFrame, id_col: str, label: str, seed: int = 42,
                         name: str = "class_position") -> DataFrame:
    """0-based position of each row inside its class, in seeded hash order."""
    keyed = df.withColumn("_h", hash_order_key(id_col, seed))
    return row_positions(keyed, [F.col("_h"), F.col(id_col)], hex_prefix_bucket(F.col("_h"), 3),
                         partition_by=[label], name=name).drop("_h")


def stratified_split(df: DataFrame, id_col: str, label: str, test_fraction: float = 0.3,
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' / 'test') to every row of ``df``.

    ``df`` must hold one row per id and no NULL label.
    """
    quotas = class_quotas(df, label, test_fraction)
    positioned = with_class_positions(df, id_col, label, seed, name="_pos")
    return (positioned.join(quotas.select(label, "quota"), label)
            .withColumn(split_col, F.when(F.col("_pos") < F.col("quota"), F.lit("train"))
                        .otherwise(F.lit("test")))
            .drop("_pos", "quota"))


def stratified_folds(df: DataFrame, id_col: str, label: str, n_folds: int = 5,
                     seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Fold = class position mod ``n_folds``, positions in seeded hash order."""
    positioned = with_class_positions(df, id_col, label, seed, name="_pos")
    return positioned.withColumn(fold_col, (F.col("_pos") % n_folds).cast("int")).drop("_pos")
