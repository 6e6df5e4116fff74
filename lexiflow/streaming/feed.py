"""Structured Streaming jobs over arriving posts.

The source is a folder of Parquet files with the ``tweets`` schema, read in
arrival order.  Every job keeps its progress in a checkpoint folder, so a
stopped run restarts where it left off without loss or repeats.

Posts may arrive in any order and be delivered again at any time, so a post
counts once by its ``tweet_id`` and no post is ever too late.  The ids seen are
kept in RocksDB on the executors' disks, not in their memory.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexiflow.functions import text as T
from lexiflow.sources.tables import TWEETS_SCHEMA


FILES_PER_BATCH = 100
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def post_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    return (spark.readStream.schema(TWEETS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def deduplicate(stream: DataFrame) -> DataFrame:
    """The first delivery of each post."""
    return stream.dropDuplicates(["tweet_id"])


def _run(spark: SparkSession, writer, available_now: bool = True) -> StreamingQuery:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def clean_incremental(spark: SparkSession, source_dir: str, stop_words: DataFrame, out_dir: str,
                      checkpoint_dir: str, available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Append ``tweet_id, sentiment, clean_text`` of each new distinct post to ``out_dir``.

    The Parquet sink commits files per micro-batch through its own log, so
    a replayed batch never adds rows twice.
    """
    words = T.load_stopword_list(stop_words)
    posts = deduplicate(post_stream(spark, source_dir, files_per_batch))
    cleaned = posts.select("tweet_id", "sentiment",
                           T.clean_text_column(F.col("sentiment_text"), words).alias("clean_text"))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _run(spark, writer, available_now)


def score_incremental(spark: SparkSession, source_dir: str, stop_words: DataFrame, model_dir: str,
                      out_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Score each new distinct post with a saved model; one output folder per micro-batch.

    Each micro-batch is a partition of the output table, so a batch replayed
    after a failure replaces what its first attempt wrote.
    """
    from lexiflow.plans.sentiment import score_with_saved_model
    words = T.load_stopword_list(stop_words)
    posts = deduplicate(post_stream(spark, source_dir, files_per_batch))
    cleaned = posts.select("tweet_id", T.clean_text_column(F.col("sentiment_text"), words).alias("clean_text"))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        scored = score_with_saved_model(batch.sparkSession, batch, model_dir)
        _write_batch(scored, out_dir, epoch)

    writer = cleaned.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _run(spark, writer, available_now)


def count_terms(spark: SparkSession, source_dir: str, stop_words: DataFrame, out_dir: str, checkpoint_dir: str,
                available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Count the terms of new labelled posts per sentiment, so that a word-count model stays current.

    Each micro-batch writes ``label, term, n``; a NULL term counts the posts
    themselves.  Sums over all batches are what one pass over all posts would
    count; ``plans.sentiment.save_count_model`` turns them into a model.
    """
    words = T.load_stopword_list(stop_words)
    posts = deduplicate(post_stream(spark, source_dir, files_per_batch)).where(F.col("sentiment").isNotNull())
    terms = T.extract_terms(T.clean_text_column(F.col("sentiment_text"), words))
    found = posts.select(F.col("sentiment").alias("label"),
                         F.explode(F.concat(terms, F.array(F.lit(None).cast("string")))).alias("term"))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n"))
        _write_batch(counts, out_dir, epoch)

    writer = found.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _run(spark, writer, available_now)


def _write_batch(rows: DataFrame, out_dir: str, epoch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={epoch}")


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The output of all micro-batches as one table, with the batch number in ``batch``."""
    return spark.read.parquet(out_dir)


def hourly_accuracy(spark: SparkSession, posts_dir: str, labels_dir: str, stop_words: DataFrame, model_dir: str,
                    out_dir: str, checkpoint_dir: str, available_now: bool = True,
                    files_per_batch: int = FILES_PER_BATCH) -> list[StreamingQuery]:
    """Follow how often a saved model is right about live posts whose true labels come from a second stream.

    A post and its label (``tweet_id, sentiment``) may arrive in any order and any time apart; whichever is first
    waits in the state on the executors' disks.  When both are there, the post is scored and its hour's
    counts are corrected.  ``accuracy_by_hour`` gives the result so far.
    """
    from lexiflow.plans.sentiment import score_with_saved_model
    words = T.load_stopword_list(stop_words)
    posts = deduplicate(post_stream(spark, posts_dir, files_per_batch)).select("tweet_id", "ingested_at", "sentiment_text")
    labels = deduplicate(spark.readStream.schema("tweet_id long, sentiment int").option("maxFilesPerTrigger", files_per_batch)
                         .parquet(labels_dir).where(F.col("sentiment").isNotNull()))
    hour = F.window("ingested_at", "1 hour")

    def count_posts(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy(hour).agg(F.count(F.lit(1)).alias("n_posts"))
        _write_batch(counts.select(F.col("window.start").alias("hour_start"), "n_posts"), f"{out_dir}/arrived=posts", epoch)

    def count_hits(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        cleaned = batch.select("tweet_id", T.clean_text_column(F.col("sentiment_text"), words).alias("clean_text"))
        scored = score_with_saved_model(batch.sparkSession, cleaned, model_dir).select("tweet_id", "prediction")
        counts = batch.join(scored, "tweet_id").groupBy(hour).agg(
            F.count(F.lit(1)).alias("n_labelled"), F.count_if(F.col("prediction") == F.col("sentiment")).alias("correct"))
        _write_batch(counts.select(F.col("window.start").alias("hour_start"), "n_labelled", "correct"), f"{out_dir}/arrived=labels", epoch)
        batch.unpersist()

    return [_run(spark, posts.writeStream.foreachBatch(count_posts).option("checkpointLocation", f"{checkpoint_dir}/posts"), available_now),
            _run(spark, posts.join(labels, "tweet_id").writeStream.foreachBatch(count_hits).option(
                "checkpointLocation", f"{checkpoint_dir}/labels"), available_now)]


def accuracy_by_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """``hour_start, n_posts, n_labelled, correct, accuracy`` from the output of ``hourly_accuracy``; NULL without labels."""
    schema = "hour_start timestamp, n_posts long, n_labelled long, correct long"
    n = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_posts", "n_labelled", "correct")}
    return spark.read.schema(schema).parquet(out_dir).groupBy("hour_start").agg(*n.values()).withColumn(
        "accuracy", F.when(F.col("n_labelled") > 0, F.col("correct") / F.col("n_labelled")))


def hourly_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Running distinct-post counts per posting hour and sentiment, late posts included.

    In update mode each micro-batch emits the new totals of the windows it
    touched; they are written once per batch with the batch number, and the
    latest row per window is the current count (see ``latest_hourly_counts``).  The window
    state holds one row per hour and sentiment.
    """
    posts = deduplicate(post_stream(spark, source_dir, files_per_batch)).where(F.col("posted_at").isNotNull())
    counts = (posts.groupBy(F.window("posted_at", "1 hour"), "sentiment")
              .agg(F.count(F.lit(1)).alias("n_tweets")))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        _write_batch(batch.select(F.col("window.start").alias("window_start"), "sentiment", "n_tweets"), out_dir, epoch)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return _run(spark, writer, available_now)


def latest_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count per window: the row of the latest batch for each key."""
    rows = read_batches(spark, out_dir)
    latest = rows.groupBy("window_start", "sentiment").agg(
        F.max_by("n_tweets", "batch").alias("n_tweets"))
    return latest.select("window_start", "sentiment", F.col("n_tweets").cast("long"))


def watermarked_hourly_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                              lateness: str = "1 day", available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Hourly distinct-post counts per sentiment, final once the watermark passes.

    The watermark trails the latest posting time seen by ``lateness``; a
    window is written once (append mode) when the watermark passes its end,
    and posts arriving behind the watermark are dropped.
    """
    posts = (post_stream(spark, source_dir, files_per_batch).where(F.col("posted_at").isNotNull())
             .withWatermark("posted_at", lateness)
             .dropDuplicates(["tweet_id", "posted_at"]))
    counts = (posts.groupBy(F.window("posted_at", "1 hour"), "sentiment")
              .agg(F.count(F.lit(1)).alias("n_tweets"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "sentiment", "n_tweets"))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _run(spark, writer, available_now)
