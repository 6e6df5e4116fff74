"""CSV sources and sinks: the raw labelled-post export and the prepared corpus.

Writing uses Spark's CSV writer with ``"`` quoting and doubled inner quotes;
a NULL field is written empty and unquoted, an empty string as ``""``.
Reading maps them back apart (``nullValue`` is set to a character that never
occurs, so only an unquoted empty field is NULL) and keeps leading and trailing
white space.  Raw exports may hold quoted line breaks (``multiLine``: each part file is
then read by one task, so write many part files for parallel reads).  The prepared
corpus has none, as cleaning removes them, so several tasks share a large file.

The tolerant reader keeps the raw text of every record whose number of fields
differs from the header's, and counts its separators outside quotes: a record
with more fields is skipped, one with fewer is padded with NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

LATIN1 = "ISO-8859-1"
_NEVER = "\u0000"

_WRITE_OPTIONS = {"header": True, "quote": '"', "escape": '"',
                  "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_READ_OPTIONS = {"header": True, "quote": '"', "escape": '"',
                 "nullValue": _NEVER, "ignoreLeadingWhiteSpace": False,
                 "ignoreTrailingWhiteSpace": False, "mode": "PERMISSIVE"}

# The raw export's header and columns.
POST_HEADER = ["id", "Sentiment", "SentimentText"]
POST_SCHEMA = StructType([StructField("id", LongType()), StructField("Sentiment", IntegerType()),
                          StructField("SentimentText", StringType())])
PREPARED_SCHEMA = StructType([StructField("tweet_id", LongType()), StructField("sentiment", IntegerType()),
                              StructField("clean_text", StringType())])
_RAW = "_raw_record"


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", partition_by: list[str] | None = None,
              mode: str = "errorifexists") -> None:
    w = df.write.mode(mode).options(**_WRITE_OPTIONS).option("encoding", encoding)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8",
             tolerant: bool = False) -> DataFrame:
    """Read with an explicit schema; ``tolerant`` skips records with extra fields."""
    full = StructType([*schema.fields, StructField(_RAW, StringType())]) if tolerant else schema
    reader = spark.read.schema(full).options(**_READ_OPTIONS, multiLine=True).option("encoding", encoding)
    if not tolerant:
        return reader.csv(path)
    separators = F.regexp_count(F.regexp_replace(_RAW, '"[^"]*"', ""), F.lit(","))
    df = reader.option("columnNameOfCorruptRecord", _RAW).csv(path)
    # Spark refuses to read the raw record alone, so the header's width is taken from the columns.
    width = F.size(F.array(*[F.col(c).cast("string") for c in schema.names]))
    return df.where(F.coalesce(separators < width, F.lit(True))).drop(_RAW)


def write_posts_csv(tweets: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Export posts as Latin-1 CSV with the header ``id,Sentiment,SentimentText``."""
    out = tweets.select(F.col("tweet_id").alias("id"), F.col("sentiment").alias("Sentiment"),
                        F.col("sentiment_text").alias("SentimentText"))
    write_csv(out, path, LATIN1, mode=mode)


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a Latin-1 post export tolerantly: ``tweet_id, sentiment, sentiment_text``."""
    df = read_csv(spark, path, POST_SCHEMA, LATIN1, tolerant=True)
    return df.select(F.col("id").alias("tweet_id"), F.col("Sentiment").alias("sentiment"),
                     F.col("SentimentText").alias("sentiment_text"))


def write_prepared_csv(corpus: DataFrame, path: str) -> None:
    """Write ``tweet_id, sentiment, clean_text`` as UTF-8 CSV, one folder per split."""
    write_csv(corpus.select("tweet_id", "sentiment", "clean_text", "split"), path, partition_by=["split"])


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the prepared corpus back; ``split`` comes from the folder names."""
    df = (spark.read.schema(StructType([*PREPARED_SCHEMA.fields, StructField("split", StringType())]))
          .options(**_READ_OPTIONS).option("encoding", "UTF-8").csv(path))
    return df.select("tweet_id", "sentiment", "clean_text", "split")
