"""Mix sources to target weights by systematic sampling.

Each source gets a share of the mix by weight, but no more than ``most_copies``
times its own size; what a source cannot take is shared among the others.  A
source's documents are then laid side by side, each as wide as its expected
number of copies, and a document is emitted once for every whole number its
stretch covers, counted from one offset per source.  So a document expected
1.3 times comes once or twice, and the totals are exact to about one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators.ranking import row_positions, utf8_prefix_bucket
from lexiflow.session import materialize
from lexiflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
DRAWS = 64


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_copies: int) -> DataFrame:
    """(source, source_size, target) for a table of ``source`` and ``size``.

    Sources are taken in code-point order, null last, and weigh ``weights`` in
    turn.  The mix aims at ``share`` times the size of all documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    last = F.col("source").isNull()
    ranked = row_positions(totals, [last, F.col("source")],
                           F.when(last, 1 << 20).otherwise(utf8_prefix_bucket(F.col("source"))), name="place")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = ranked.select("source", "source_size", weight.alias("weight"),
                            (F.col("source_size") * most_copies).alias("limit")).checkpoint()
    everything = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:  # the level only rises, and each new one fixes another source at its limit
        before = level
        full = F.col("limit") <= F.col("weight") * level
        fixed, free = sources.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        if free:
            level = (share * everything - (fixed or 0)) / free
    return sources.select("source", "source_size",
                          F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(documents: DataFrame, size: Column, weights: Sequence[int] = (3, 1, 2), share: float = 1.5,
                most_copies: int = 2, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (0 to most_copies) to every row.

    Needs ``doc_id`` and ``source``; null is a source like any other.  Documents
    lie in order of size, so every stretch of the line has the mix of lengths
    of its source, whichever offset is drawn.  Of DRAWS offsets the one whose
    total comes closest to the target is used: a source of a few
    documents with a very long one among them would miss it by far otherwise.
    The same rows and seed give the same mix.  Documents without a word have
    size 0 and are drawn like the others; an empty table gives an empty mix.
    """
    rows = materialize(documents.withColumn("size", size.cast("long")), "mix-rows")
    targets = source_targets(rows, weights, share, most_copies)
    order = F.xxhash64("doc_id", F.lit(seed))
    # Sizes within a tenth of each other may lie in any order, so they can be split over many tasks.
    bucket = F.floor(F.log2(F.col("size") + 1) * 8).cast("long") * 256 + F.pmod(order, F.lit(256))
    lined = row_positions(rows.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))),
                          [order, F.col("doc_id")], bucket, ["source_key"], "place")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    keyed = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
                           "source_size", "target", rate.alias("rate"))
    lined = materialize(lined.join(keyed, "source_key"), "mix-line")

    def copies(offset: Column) -> Column:
        return (F.floor((F.col("place") + 1) * F.col("rate") + offset)
                - F.floor(F.col("place") * F.col("rate") + offset)).cast("long")

    offsets = [F.pmod(F.xxhash64("source_key", F.lit(seed), F.lit(k)), F.lit(1 << 30)) / float(1 << 30)
               for k in range(DRAWS)]
    totals = lined.groupBy("source_key", "target").agg(*[
        F.sum(copies(o) * F.col("size")).alias(f"sum{k}") for k, o in enumerate(offsets)])
    closest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"sum{k}") - F.col("target")), o.alias("offset")) for k, o in enumerate(offsets)]))
    chosen = totals.select("source_key", closest["offset"].alias("offset"))
    return (lined.join(chosen, "source_key").withColumn("copies", copies(F.col("offset")))
            .drop("source_key", "place", "rate", "offset"))


def word_count(text: str = "text") -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def repeat_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as it is drawn, with its own columns.

    Rows without a doc_id cannot be drawn and come once.
    """
    drawn = mix_sources(documents.where("doc_id is not null").select(
        "doc_id", "source", word_count().alias("words")), F.col("words")).select(
        F.col("doc_id").alias("_drawn"), F.col("copies").alias("_times")).dropDuplicates(["_drawn"])
    times = F.coalesce(F.col("_times"), F.lit(1)).cast("int")
    return (documents.join(drawn, F.col("doc_id") == F.col("_drawn"), "left")
            .select(*[documents[c] for c in documents.columns], F.explode(F.array_repeat(F.lit(0), times)).alias("_copy"))
            .drop("_copy"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    mixed = mix_sources(documents.select("doc_id", "source", word_count().alias("words")), F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")
