"""Parquet table readers with explicit schemas.

Reading with a declared schema keeps scans cheap (no inference) and lets
Catalyst prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

TWEETS_SCHEMA = StructType([
    StructField("tweet_id", LongType()),
    StructField("sentiment", IntegerType()),
    StructField("source", StringType()),
    StructField("author", StringType()),
    StructField("sentiment_text", StringType()),
    StructField("posted_at", TimestampType()),
    StructField("ingested_at", TimestampType()),
])

TIMELINE_POSTS_SCHEMA = StructType([
    StructField("tweet_id", LongType()),
    StructField("author", StringType()),
    StructField("text", StringType()),
    StructField("posted_at", TimestampType()),
])

WORD_VECTORS_SCHEMA = StructType([
    StructField("line_no", LongType()),
    StructField("word", StringType()),
    StructField("vector", ArrayType(FloatType())),
])

ANALOGY_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_path", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

WORD_PAIRS_SCHEMA = StructType([
    StructField("row_no", LongType()),
    StructField("word1", StringType()),
    StructField("word2", StringType()),
    StructField("score", DoubleType()),
])

STOP_WORDS_SCHEMA = StructType([StructField("word", StringType())])

DOCUMENTS_SCHEMA = StructType([
    StructField("doc_id", LongType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("source", StringType()),
    StructField("n_chars", LongType()),
])

LABELS_SCHEMA = StructType([
    StructField("doc_id", LongType()),
    StructField("quality", IntegerType()),
    StructField("toxic", IntegerType()),
])

EMBEDDINGS_SCHEMA = StructType([
    StructField("vec_id", LongType()),
    StructField("embedding", ArrayType(FloatType())),
    StructField("label", IntegerType()),
])

SCHEMAS = {
    "tweets": TWEETS_SCHEMA,
    "timeline_posts": TIMELINE_POSTS_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
    "analogy_lines": ANALOGY_LINES_SCHEMA,
    "word_pairs": WORD_PAIRS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_tweets(tweets: DataFrame) -> DataFrame:
    """One row per tweet_id.

    Re-delivered posts are exact copies, so keeping any row of a tweet_id is
    lossless.  The shuffle hashes on tweet_id and combines map-side, so a
    post delivered many times costs one row per map task.
    """
    return tweets.dropDuplicates(["tweet_id"])


def read_distinct_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_tweets(read_table(spark, data_dir, "tweets"))


def labelled(tweets: DataFrame, label: str = "sentiment") -> DataFrame:
    return tweets.where(F.col(label).isNotNull())
