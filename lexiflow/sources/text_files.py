"""Line-oriented files read in file order, without a single-task pass.

A line's position comes from its file split (path, start offset) and its
index inside the split, taken from ``monotonically_increasing_id`` right at
the scan (before any shuffle, so it is stable when a task is retried).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lexiflow.functions import text as T
from lexiflow.operators.ranking import row_positions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_scan_position(df: DataFrame) -> DataFrame:
    """Add ``_f`` (file path), ``_s`` (split start) and ``_m`` (id in scan order)."""
    return df.select("*", F.col("_metadata.file_path").alias("_f"),
                     F.col("_metadata.file_block_start").alias("_s"),
                     F.monotonically_increasing_id().alias("_m"))


def global_position(scanned: DataFrame) -> Column:
    """An order-preserving (not dense) position over all files; needs ``_r`` from ``rank_splits``."""
    return F.shiftleft(F.col("_r").cast("long"), _LOCAL_BITS) + F.col("_m").bitwiseAND(
        F.lit((1 << _LOCAL_BITS) - 1))


def rank_splits(scanned: DataFrame) -> DataFrame:
    """Attach ``_r``, the rank of each row's file split by (path, start)."""
    splits = scanned.select("_f", "_s").distinct()
    # the window runs over the split table only: one row per file split
    ranked = splits.withColumn("_r", F.row_number().over(Window.orderBy("_f", "_s")) - 1)
    return scanned.join(ranked, ["_f", "_s"])


def _root_path(spark: SparkSession, root: str) -> str:
    """The absolute, decoded path part of ``root`` with a trailing slash."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/") + "/"


def _decoded_path(uri: Column) -> Column:
    """File URIs are percent-encoded; '+' is literal in a path, so protect it first."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def read_relation_files(spark: SparkSession, root: str, pattern: str = "*.txt") -> DataFrame:
    """``line_id, file_path, line_no, line`` for every line of the matching files under ``root``.

    ``file_path`` is relative to ``root`` (nested files keep their folder);
    ``line_no`` counts from 1 within a file.
    """
    prefix = _root_path(spark, root)
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
           .text(root))
    scanned = with_scan_position(raw)
    decoded = _decoded_path(F.col("_f"))
    rel = F.substring(decoded, F.instr(decoded, prefix) + len(prefix), 1 << 20)
    staged = scanned.select(F.col("value").alias("line"), rel.alias("file_path"), "_s", "_m")
    numbered = row_positions(staged, [F.col("_m")], F.col("_s"), partition_by=["file_path"], name="_p")
    return numbered.select(F.xxhash64("file_path", "_p").alias("line_id"), "file_path",
                           (F.col("_p") + 1).cast("int").alias("line_no"), "line")


PAIRS_CSV_SCHEMA = StructType([StructField("word1", StringType()), StructField("word2", StringType()),
                               StructField("score", DoubleType())])


def read_word_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """``row_no, word1, word2, score`` from a rated-pairs CSV: header skipped, columns by position.

    Later columns are ignored; ``row_no`` increases with file order.
    """
    raw = (spark.read.schema(PAIRS_CSV_SCHEMA).option("header", True).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    ranked = rank_splits(with_scan_position(raw))
    return ranked.select(global_position(ranked).alias("row_no"), "word1", "word2", "score")


def read_vector_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, word, vector`` from ``word v1 ... vd`` text lines; blank lines are skipped."""
    raw = spark.read.text(path)
    ranked = rank_splits(with_scan_position(raw))
    tokens = T.tokenize(F.col("value"))
    parsed = ranked.select(global_position(ranked).alias("line_no"), tokens.alias("_t")).where(F.size("_t") > 0)
    return parsed.select("line_no", F.col("_t")[0].alias("word"),
                         F.transform(F.slice("_t", 2, F.size("_t") - 1), lambda x: x.cast("float")).alias("vector"))
