"""Even shards that keep linked documents together, by balanced label propagation.

Documents with the same link (here: equal texts) should share a shard, so
that a shard can be de-duplicated, filtered or re-read on its own.  Linked
documents start in shards given by a hash.  In each round every link names the
shard that holds most of its documents and still has room; its other documents
move there as far as the shard's quota allows.  Documents without a partner have
no preference: they are dealt out last and make the shards exactly even.

Everything is DataFrame work.  A link's votes are counted before the shuffle,
so a link that holds a third of all documents costs a few rows per task.  Only
counts per shard come to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators.ranking import row_positions
from lexiflow.session import materialize
from lexiflow.sources.tables import read_table

ROUNDS = 12
SETTLED = 0.001  # stop when fewer than this share of the linked documents move


def _share(*keys: Column) -> Column:
    """A repeatable number in [0, 1) for each combination of keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / float(1 << 30)


def _propagate(linked: DataFrame, quota: list[int]) -> DataFrame:
    """Move linked documents (columns ``link`` and ``tie``) until few still want to."""
    shards = len(quota)
    held = [F.count(F.when(F.col("shard") == s, 1)) for s in range(shards)]
    placed = linked.withColumn("shard", F.pmod(F.xxhash64("tie", F.lit(1)), F.lit(shards)).cast("int")).checkpoint()
    total = placed.count()
    for turn in range(ROUNDS if total else 0):
        load = placed.agg(*held).first()
        room = [quota[s] - load[s] for s in range(shards)]
        # A full shard keeps what it has but attracts no more.
        choices = [F.struct(
            F.when(F.lit(room[s] > 0), held[s]).otherwise(-1).alias("votes"),
            F.xxhash64(F.col("link"), F.lit(s)).alias("tie"), F.lit(s).alias("shard")) for s in range(shards)]
        wanted = placed.groupBy("link").agg(F.array_max(F.array(*choices)).alias("best"), *[
            h.alias(f"held{s}") for s, h in enumerate(held)])
        here = F.array(*[F.col(f"held{s}") for s in range(shards)])
        wanted = materialize(wanted.select("link", F.col("best.shard").alias("target"), F.col("best.votes").alias("votes"),
                                           here.alias("here")), "shard-wishes")
        # Documents leave a full shard only for one that holds as many of their link.
        asked = placed.join(wanted, "link").withColumn(
            "moves", (F.col("target") != F.col("shard"))
            & (F.col("votes") >= F.element_at("here", F.col("shard") + 1))).drop("here", "votes")
        asked = asked.checkpoint()
        demand = {r["target"]: r["count"] for r in asked.where("moves").groupBy("target").count().collect()}
        if sum(demand.values()) <= SETTLED * total:
            break
        grant = F.element_at(F.array(*[
            F.lit(min(1.0, max(0, room[s]) / demand.get(s, 1))) for s in range(shards)]), F.col("target") + 1)
        go = F.col("moves") & (_share(F.col("tie"), F.lit(turn + 2)) < grant)
        placed = asked.withColumn("shard", F.when(go, F.col("target")).otherwise(F.col("shard"))).drop(
            "moves", "target").checkpoint()
    return placed


def balanced_shards(documents: DataFrame, link: Column, tie: Column, shards: int = 8) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    ``link`` is equal for documents that belong together; a null link or one
    that no other row has leaves the row free.  ``tie`` orders rows repeatably.
    Row counts of any two shards differ by one at most, whatever the links are:
    a link with more documents than a shard holds is split over as few shards
    as there is room in.  Rows may be equal; an empty table stays empty.
    """
    rows = materialize(documents.select("*", F.xxhash64(tie).alias("tie"), link.alias("link")), "shard-rows")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    # Written tables of links join without a shuffle if small, and by split partitions if a link is very large.
    partners = materialize(rows.where("link is not null").groupBy("link").agg(
        F.count("*").alias("partners")).where("partners > 1"), "shard-partners")
    marked = materialize(rows.join(partners, "link", "left"), "shard-links")
    placed = _propagate(marked.where("partners is not null"), quota)

    # Neighbouring places go to one link, so that an overfull shard cuts one link only.
    bucket = F.pmod(F.xxhash64("link"), F.lit(1024)) * 64 + F.pmod("tie", F.lit(64))
    sizes = F.array(*[F.lit(q).cast("long") for q in quota])
    ranked = materialize(row_positions(placed, [F.col("link"), F.col("tie")], bucket, ["shard"], "slot"), "shard-slots")
    kept = ranked.where(F.col("slot") < F.element_at(sizes, F.col("shard") + 1))
    counts = {r["shard"]: r["count"] for r in kept.groupBy("shard").count().collect()}
    over = ranked.where(F.col("slot") >= F.element_at(sizes, F.col("shard") + 1)).drop("shard", "slot")
    free = row_positions(marked.where("partners is null").unionByName(over), [F.col("tie")],
                         F.pmod("tie", F.lit(4096)), name="place")
    # Free rows fill the gaps: places 0, 1, ... run through shard 0's gap, then shard 1's.
    start, shard, slot = 0, F.lit(None).cast("int"), F.lit(None).cast("long")
    for s in range(shards):
        taken = counts.get(s, 0)
        inside = (F.col("place") >= start) & (F.col("place") < start + quota[s] - taken)
        shard = F.when(inside, F.lit(s)).otherwise(shard)
        slot = F.when(inside, F.col("place") - start + taken).otherwise(slot)
        start += quota[s] - taken
    free = free.withColumn("shard", shard).withColumn("slot", slot)
    columns = [*documents.columns, "shard", "slot"]
    return kept.select(*columns).unionByName(free.select(*columns))


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document with its shard; equal texts stay together.

    Reads ``doc_id`` and ``text``.  ``size`` is the text's UTF-8 bytes plus 1
    (1 for a null text), ``text_crc32`` its checksum (null for a null text).
    """
    sizes = documents.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), F.md5(F.encode("text", "UTF-8")).alias("digest"))
    placed = balanced_shards(sizes, F.col("digest"), F.struct("doc_id", "digest"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, equal texts together."""
    return shard_documents(read_table(spark, data_dir, "documents"))
