"""Bounded, repeatable samples of rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.session import materialize


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, 0 to folds - 1, from its id alone."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def about(rows: DataFrame, most: int, key: str = "doc_id", by: str | None = None) -> DataFrame:
    """About ``most`` rows (for each value of ``by``), or all if there are fewer.

    A row is in or out by the hash of its key, so every run and every
    partitioning gives the same sample.
    """
    place = F.pmod(F.xxhash64(key, F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    if by is None:
        return rows.where(place < most / max(1, rows.count()))
    # Written first, so that Spark knows how small it is and leaves the rows where they are.
    counts = materialize(rows.groupBy(by).count().select(
        F.col(by).alias("_by"), (F.lit(most) / F.col("count")).alias("_share")), "sample-shares")
    return rows.join(counts, F.col(by) == F.col("_by")).where(place < F.col("_share")).drop("_by", "_share")
