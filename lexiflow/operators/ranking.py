"""Global positions and running sums without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task.  The
helpers here split the order into *buckets*: an order-preserving, coarse key
(rows with a smaller sort key never land in a larger bucket, and equal keys
share a bucket).  Bucket totals form a small table whose running sums give
each bucket's offset; a window partitioned by bucket finishes the job in
parallel.  The offsets are joined on the same keys the window partitions by,
so the rows are shuffled once, for both; nothing is broadcast (adaptive
execution may still broadcast the offsets when they turn out small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_rk_bucket"


def hex_prefix_bucket(hex_col: Column, digits: int = 3) -> Column:
    """Bucket of a lower-case hex string (e.g. an MD5) by its first digits."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("long")


def utf8_prefix_bucket(text: Column, nbytes: int = 2) -> Column:
    """Bucket of a string by its first UTF-8 bytes (code-point order)."""
    prefix = F.hex(F.substring(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 1, nbytes))
    return F.conv(F.rpad(prefix, 2 * nbytes, "0"), 16, 10).cast("long")


def shift_bucket(value: Column, bits: int = 12) -> Column:
    """Bucket of a non-negative integer key: the key shifted right."""
    return F.shiftright(value.cast("long"), bits)


def atan_bucket(value: Column, buckets: int = 1 << 16) -> Column:
    """Order-preserving bucket of any finite double, with no sampling pass.

    ``atan`` squeezes the real line into (-pi/2, pi/2) monotonically, so
    typical score ranges spread over thousands of buckets; values bunched
    within a tiny interval share a bucket (use ``add_quantile_bucket`` then).
    """
    scaled = (F.atan(value.cast("double")) / F.lit(3.141592653589793) + F.lit(0.5)) * F.lit(buckets - 1)
    return F.floor(scaled).cast("long")


def add_quantile_bucket(df: DataFrame, col: str, out: str, n: int = 1024,
                        descending: bool = False) -> DataFrame:
    """Add an order-preserving bucket of a numeric column from approximate quantiles.

    The split points (at most ``n``) come back to the driver; the bucketing
    itself is a JVM-side binary search.  NULL values get bucket -1.
    With ``descending`` the buckets count down so that a larger value gets a
    smaller bucket.
    """
    probs = [i / n for i in range(1, n)]
    qs = df.where(F.col(col).isNotNull() & ~F.isnan(col)).approxQuantile(col, probs, 1.0 / (4 * n))
    splits = [float("-inf")] + sorted(set(qs)) + [float("inf")]
    tmp_in, tmp_out = f"_{out}_in", f"_{out}_out"
    b = Bucketizer(splits=splits, inputCol=tmp_in, outputCol=tmp_out, handleInvalid="keep")
    staged = df.withColumn(tmp_in, F.col(col).cast("double"))
    res = b.transform(staged)
    nb = len(splits) - 1
    bucket = F.col(tmp_out).cast("long")
    if descending:
        bucket = F.lit(nb - 1) - bucket
    return (res.withColumn(out, F.when(F.col(tmp_in).isNull() | F.isnan(tmp_in), F.lit(-1))
                           .otherwise(bucket))
            .drop(tmp_in, tmp_out))


def _offsets(df: DataFrame, parts: list[str], weight: Column | None) -> DataFrame:
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.groupBy(*parts, _BUCKET).agg(w.alias("_rk_n"))
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*parts, _BUCKET,
                         F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_off"))


def row_positions(df: DataFrame, order: Sequence[Column], bucket: Column,
                  partition_by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """0-based position of each row in ``order`` within its ``partition_by`` group.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.
    """
    parts = list(partition_by)
    b = df.withColumn(_BUCKET, bucket)
    offsets = _offsets(b, parts, None)
    rn = F.row_number().over(Window.partitionBy(*parts, _BUCKET).orderBy(*order))
    return (b.join(offsets, [*parts, _BUCKET])
            .withColumn(name, F.col("_rk_off") + rn - 1)
            .drop(_BUCKET, "_rk_off"))


def sorted_positions(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """0-based position of each row in the order of the columns ``order``, whose values must be unique.

    Spark samples the rows for ranges of equal size, so the tasks are even whatever the values look like (words that
    all begin alike, say).  The rows are sorted once and numbered where they are; a row per range gives the offsets.
    """
    ranges = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_row", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_row", 33))
              .persist(StorageLevel.MEMORY_AND_DISK))
    # One row per range of the table, so a single task can add them up.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    return ranges.join(F.broadcast(starts), "_range").withColumn(name, F.col("_row") + F.col("_start")).drop(
        "_range", "_row", "_start")


def running_sums(df: DataFrame, order: Sequence[Column], bucket: Column,
                 sums: dict[str, Column], partition_by: Sequence[str] = ()) -> DataFrame:
    """Inclusive running sums of ``sums`` along ``order``, computed per bucket.

    ``order`` must be a total order (unique keys) so that "rows up to this
    one" is well defined.
    """
    parts = list(partition_by)
    b = df.withColumn(_BUCKET, bucket)
    for name, value in sums.items():
        b = b.withColumn(f"_rk_v_{name}", value)
    totals = b.groupBy(*parts, _BUCKET).agg(
        *[F.sum(f"_rk_v_{n}").alias(f"_rk_t_{n}") for n in sums])
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, _BUCKET, *[
        F.coalesce(F.sum(f"_rk_t_{n}").over(before), F.lit(0)).alias(f"_rk_o_{n}") for n in sums])
    within = (Window.partitionBy(*parts, _BUCKET).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = b.join(offsets, [*parts, _BUCKET])
    for n in sums:
        out = out.withColumn(n, F.col(f"_rk_o_{n}") + F.sum(f"_rk_v_{n}").over(within))
    return out.drop(_BUCKET, *[f"_rk_v_{n}" for n in sums], *[f"_rk_o_{n}" for n in sums])
