"""Bag-of-words and TF-IDF features as long (sparse) tables.

A document-term matrix is the table ``id, [label,] term, count``: only
non-zero cells exist, there is no vocabulary cap, and everything partitions
by document id.  The fitted vectorizer is ``term, term_id, df, idf``.

TF-IDF follows the smoothed form ``idf = ln((1 + N) / (1 + df)) + 1`` with N
counting every training document (empty ones included), and the weight is
``count * idf`` divided by the document's L2 norm.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.functions.text import extract_terms
from lexiflow.operators.ranking import sorted_positions

# A value that makes up more of the rows than this may overfill a task.
FREQUENT = 0.001


def broadcast_share(table: DataFrame) -> float:
    """How much of the table Spark finds small enough to send to every executor, by its size in bytes; 1 or more: all of it."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    limit = table.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return limit / max(1, int(str(size)))


def fits_in_broadcast(table: DataFrame) -> bool:
    """Whether Spark knows the table's size in bytes and finds it small enough to send to every executor."""
    return broadcast_share(table) >= 1


def lookup_join(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``big`` to a lookup table by a skewed key (the last of ``on``), such as the terms of texts.

    A small table goes to every executor, as its size in bytes decides (persist or write it first, so that Spark
    knows it).  Otherwise a sketch finds the key's frequent values, 1 / FREQUENT at most: their few lookup rows go to every
    executor, and only rows with other values are shuffled.
    """
    if fits_in_broadcast(small):
        return big.join(small, on, how)
    key = on if isinstance(on, str) else on[-1]
    frequent = F.coalesce(F.col(key).isin(big.stat.freqItems([key], FREQUENT).first()[0]), F.lit(False))
    local = big.where(frequent).join(F.broadcast(small.where(frequent)), on, how)
    return local.unionByName(big.where(~frequent).join(small.where(~frequent), on, how))


def lookup_terms(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Inner join of ``counts`` with ``terms`` (``term, df, ...``, one row per term; persisted or written) by term.

    A large vocabulary consists of rare terms mostly.  As many of the terms with the highest document frequency as
    a broadcast may hold go to every executor, so that only the few rows with rarer terms are shuffled.
    """
    share = broadcast_share(terms)
    if share >= 1:
        return counts.join(terms.drop("df"), "term")
    # Few frequencies differ: their sum is at most the number of rows in ``counts``.
    sizes = sorted(terms.groupBy("df").count().collect(), reverse=True)
    room = max(share * sum(n for _, n in sizes), 1 / FREQUENT)
    least = next((df for (df, _), n in zip(sizes, accumulate(n for _, n in sizes)) if n > room), 0)
    frequent = F.broadcast(terms.where(F.col("df") > least).drop("df"))
    rare = counts.join(frequent.select("term"), "term", "left_anti").join(terms.where(F.col("df") <= least).drop("df"), "term")
    return counts.join(frequent, "term").unionByName(rare)


def term_counts(docs: DataFrame, id_col: str, text_col: str,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, *keep, term, count`` for every term occurring in a document.

    Exploding keeps a document's rows in its partition, so the map-side
    partial aggregation collapses repeats before the shuffle.
    """
    exploded = docs.select(id_col, *keep, F.explode(extract_terms(F.col(text_col))).alias("term"))
    return exploded.groupBy(id_col, *keep, "term").agg(F.count(F.lit(1)).alias("count"))


def vocabulary(counts: DataFrame) -> DataFrame:
    """``term, term_id``: distinct terms numbered in code-point order."""
    return sorted_positions(counts.select("term").distinct(), ["term"], "term_id")


def require_terms(vocab_size: int) -> None:
    if vocab_size == 0:
        raise ValueError("empty vocabulary: no training document has a term")


def restrict_to_vocabulary(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Drop terms that are not in the fitted vocabulary."""
    return lookup_join(counts, idf.select("term"), "term", "left_semi")


def idf_fit(train_counts: DataFrame, n_docs: int) -> DataFrame:
    """``term, df, idf`` from the training counts and the training row count."""
    return (train_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .withColumn("idf", F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + F.col("df")))
                        + F.lit(1.0)))


def tfidf(counts: DataFrame, idf: DataFrame, id_col: str) -> DataFrame:
    """L2-normalised TF-IDF weights; terms missing from ``idf`` drop out first."""
    joined = lookup_join(counts, idf.select("term", "idf"), "term")
    raw = F.col("count") * F.col("idf")
    per_doc = Window.partitionBy(id_col)
    return (joined.withColumn("_raw", raw)
            .withColumn("weight", F.col("_raw") / F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(per_doc)))
            .drop("_raw", "idf", "count"))


def tfidf_norms(counts: DataFrame, idf: DataFrame, id_col: str) -> DataFrame:
    """``id, norm``: the L2 norm of each document's ``count * idf``; terms missing from ``idf`` drop out first."""
    raw = F.col("count") * F.col("idf")
    known = lookup_terms(counts.select(id_col, "term", "count"), idf.select("term", "df", "idf"))
    return known.groupBy(id_col).agg(F.sqrt(F.sum(raw * raw)).alias("norm"))
