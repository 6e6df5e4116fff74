"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles.  Register i of its
sketch is the smallest of exponential random numbers, one for each shingle, on
a logarithmic scale: ``floor(1 - log_base(minimum))``, cut to 16 bits.  Equal
sets have equal registers, the registers of a union are the element-wise
maxima, and two sets agree in a register about as often as their Jaccard
similarity says.  The steps:

1. Documents with equal sets form one class, represented by its smallest id.
2. Bands of registers put similar classes into common buckets.  Each bucket's
   members are compared with its smallest member only, so a bucket of n
   members costs n comparisons, not n squared.
3. Links give components.  Members of a bucket that stayed out of the bucket's
   largest component are compared with all its members by their registers,
   block by block inside the tasks, and only pairs that may reach the threshold
   leave the task.
4. Every link is confirmed on both full sets.  Only within a bucket does a likelihood estimate
   from the registers choose the pairs to confirm, with a wide margin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.components import connected_components
from lexiflow.llm.words import mix64, shingle_sets, slices
from lexiflow.session import materialize
from lexiflow.sources.tables import read_table

REGISTERS = 160
BAND_ROWS = 5  # 32 bands: a pair at similarity 0.8 shares none with a probability of 3e-6
FINE_REGISTERS = 640  # for members of the same bucket: the first REGISTERS of them are the common sketch
BASE = 1.001
RATE = 20.0
BLOCK = 256
DOUBT = 18.0  # log-likelihood ratio beyond which an estimate rules a link out (six standard deviations)


def registers(sets: list[np.ndarray], count: int = REGISTERS) -> np.ndarray:
    """The SetSketch registers (one row of uint16 each) of sets of 64-bit hashes; 0 for the empty set."""
    seeds = mix64(np.arange(1, count + 1, dtype=np.uint64))
    factor, shift = seeds.astype(np.uint32) | np.uint32(1), (seeds >> np.uint64(32)).astype(np.uint32)
    least = np.full((len(sets), count), 0xFFFFFFFF, np.uint32)
    for row, shingles in zip(least, sets):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), 128):
            np.minimum(row, (short[i:i + 128, None] * factor + shift).min(axis=0), out=row)
    # The smallest uniform number gives the smallest exponential one.
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    values = np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype(np.uint16)
    values[[len(s) == 0 for s in sets]] = 0
    return values


def may_link(greater: np.ndarray, smaller: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
             threshold: float, count: int = REGISTERS) -> np.ndarray:
    """Whether the joint likelihood of the registers leaves a similarity of ``threshold`` possible.

    ``greater`` and ``smaller`` count the registers in which a is above and
    below b.  The likelihood has one peak in the similarity, found by bisection.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    equal = count - greater - smaller
    scale = (BASE - 1) / BASE

    def parts(j):
        above = -np.log1p(-np.clip(u - v * j, 1e-12, 1) * scale) / np.log(BASE)
        below = -np.log1p(-np.clip(v - u * j, 1e-12, 1) * scale) / np.log(BASE)
        return above, below, np.clip(1 - above - below, 1e-12, 1)

    def likelihood(j):
        above, below, same = parts(j)
        return greater * np.log(above) + smaller * np.log(below) + equal * np.log(same)

    highest = np.minimum(u / v, v / u)
    low, high = np.zeros(len(u)), highest.copy()
    for _ in range(20):
        middle, step = (low + high) / 2, 1e-5
        rising = likelihood(middle + step) > likelihood(middle - step)
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    at_threshold = likelihood(np.minimum(threshold, highest))
    possible = highest >= threshold - 1e-9
    return possible & ((low >= threshold) | (likelihood(low) - at_threshold <= DOUBT))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = list(shingle_sets(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                 pa.array(np.array([mix64(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                 pa.array([x.tobytes() for x in registers(sets)], pa.binary())],
                ["doc_id", "n_shingles", "sum1", "sum2", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = list(shingle_sets(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("rep"), pa.array([x.tobytes() for x in registers(sets, FINE_REGISTERS)], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                ["rep", "sketch", "shingles"])


def _confirm(threshold: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            a, b = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("set_a", "set_b"))
            least = round(100 * threshold)
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                if 100 * min(len(a[i]), len(b[i])) < least * max(len(a[i]), len(b[i])):
                    continue  # too different in size
                common = len(np.intersect1d(a[i], b[i], assume_unique=True))
                # In whole percent the test is exact, with no rounding at the threshold.
                keep[i] = 100 * common >= least * (len(a[i]) + len(b[i]) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return confirm


def _cross_pairs(threshold: float):
    """Pairs in different components within each cell (bucket, two blocks of members), judged by their registers."""
    def meet(group: dict[str, np.ndarray], start: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Row numbers of the pairs, and in how many registers the first is above and below the second."""
        sketches, part = group["sketch"], group["component"]
        other = np.flatnonzero(group["answers"])
        for i in np.flatnonzero(group["asks"]):
            # Two members that both ask meet twice, in different cells or in one.
            rest = other[(part[other] != part[i]) & (~group["apart"][other] | (group["rep"][other] > group["rep"][i]))]
            # A pair that shares several bands is reported for the first of them only.
            same = (sketches[i, :REGISTERS] == sketches[rest, :REGISTERS]).reshape(
                len(rest), REGISTERS // BAND_ROWS, BAND_ROWS).all(axis=2)
            rest = rest[same.argmax(axis=1) == group["number"][i]]
            if len(rest):
                yield (np.full(len(rest), start + i), start + rest, (sketches[i] > sketches[rest]).sum(1),
                       (sketches[i] < sketches[rest]).sum(1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last group seen, which the next batch may continue
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            if table.num_rows == 0:
                continue
            keys = table.column("key").to_numpy()
            last = int(np.flatnonzero(np.append(True, keys != keys[-1]))[-1])
            held = table.slice(last)
            yield from groups(table.slice(0, last))
        if held is not None:
            yield from groups(held)

    def groups(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows == 0:
            return
        data = {c: table.column(c).to_numpy() for c in ("key", "rep", "component", "n", "apart", "asks", "answers", "number")}
        data["sketch"] = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(
            -1, FINE_REGISTERS)
        cuts = [0, *(np.flatnonzero(np.diff(data["key"])) + 1).tolist(), table.num_rows]
        found = [x for i, j in zip(cuts, cuts[1:]) for x in meet({c: x[i:j] for c, x in data.items()}, i)]
        if found:
            one, two, greater, smaller = (np.concatenate(x) for x in zip(*found))
            maybe = may_link(greater, smaller, data["n"][one].astype(float), data["n"][two].astype(float), threshold,
                             FINE_REGISTERS)
            one, two = data["rep"][one[maybe]], data["rep"][two[maybe]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], ["a", "b"])
    return run


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each document's shingle count, component and whether it is kept.

    ``documents`` needs ``doc_id`` (long, unique, not null) and ``text``; other
    columns are ignored.  Two documents are linked if their sets' Jaccard
    similarity is at least ``threshold`` (a whole percentage).  Returns
    doc_id, n_shingles, component_id (smallest doc_id that links reach) and
    kept (doc_id is component_id).  A null, empty or blank text has no shingle
    and is a component of its own.  A row without a doc_id can only be a copy of
    another document; if it is none, it has no component and is kept.
    """
    docs = documents.select("doc_id", "text")
    sketches = materialize(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, sum1 long, sum2 long, sketch binary"), "sketches")
    # Equal sets have equal sizes and equal sums of two independent hashes.
    key = ["n_shingles", "sum1", "sum2"]
    classes = materialize(sketches.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch")), "classes")

    width = 2 * BAND_ROWS
    bands = classes.select("rep", F.posexplode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width))
        for i in range(REGISTERS // BAND_ROWS)])).alias("number", "band"))
    # A written table joins without a shuffle if it is small, and by split partitions if a bucket is very large.
    buckets = materialize(bands.groupBy("band").agg(
        F.min("rep").alias("pivot"), F.count("*").alias("members")).where("members > 1"), "bucket-sizes")
    members = materialize(bands.join(buckets, "band"), "buckets")
    involved = members.select("rep").distinct()
    texts = docs.join(classes.join(involved, "rep").select(F.col("rep").alias("doc_id"), "rep"), "doc_id")
    sets = materialize(texts.select("rep", "text").mapInArrow(
        _sets, "rep long, sketch binary, shingles binary"), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("rep").alias(side), F.col("shingles").alias(f"set_{side}")), side)
        return pairs.mapInArrow(_confirm(threshold), "a long, b long")

    star = members.where("rep <> pivot").select(F.col("pivot").alias("a"), F.col("rep").alias("b")).distinct()
    links = materialize(confirmed(star), "links")
    components = materialize(connected_components(links), "components")

    # What the smallest member did not join: buckets that still span several components.
    placed = members.join(components.withColumnRenamed("id", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    parts = placed.where("members > 2").groupBy("band", "component").agg(F.count("*").alias("held"))
    open_buckets = materialize(parts.groupBy("band").agg(
        F.max_by("component", "held").alias("main"), F.max("held").alias("most"), F.count("*").alias("parts")).where(
        "parts > 1").drop("parts"), "open-buckets")
    # Cells of a grid: members apart from the main component ask along its rows, all members answer down its columns.
    sized = placed.join(open_buckets, "band").select(
        "band", "rep", "component", "number", (F.col("component") != F.col("main")).alias("apart"),
        F.ceil((F.col("members") - F.col("most")) / BLOCK).cast("int").alias("height"),
        F.ceil(F.col("members") / BLOCK).cast("int").alias("width"))
    grid = sized.withColumn("row", F.pmod(F.xxhash64("rep", F.lit(1)), "height").cast("int")).withColumn(
        "column", F.pmod(F.xxhash64("rep", F.lit(2)), "width").cast("int"))
    down = F.transform(F.sequence(F.lit(0), F.col("height") - 1), lambda y: F.struct(y.alias("y"), F.col("column").alias("x")))
    across = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda x: F.struct(F.col("row").alias("y"), x.alias("x")))
    rows = (grid.withColumn("cell", F.explode(F.when(F.col("apart"), F.array_union(down, across)).otherwise(down)))
            .select(F.xxhash64("band", "cell.y", "cell.x").alias("key"), "rep", "component", "number", "apart",
                    (F.col("apart") & (F.col("cell.y") == F.col("row"))).alias("asks"),
                    (F.col("cell.x") == F.col("column")).alias("answers"))
            .join(sets.select("rep", (F.octet_length("shingles") / 8).cast("long").alias("n"), "sketch"), "rep"))
    pairs = (rows.repartition("key").sortWithinPartitions("key")
             .select("key", "rep", "component", "number", "n", "apart", "asks", "answers", "sketch")
             .mapInArrow(_cross_pairs(threshold), "a long, b long").distinct())
    more = confirmed(pairs.join(star, ["a", "b"], "left_anti"))
    components = connected_components(links.union(more))

    final = (sketches.join(classes.select(*key, "rep"), key, "left")
             .join(components.withColumnRenamed("id", "rep"), "rep", "left"))
    component = F.coalesce("component", "rep", "doc_id")
    return final.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, at a similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 0.85)


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each component, the one with the smallest doc_id, unchanged.

    Of rows with equal doc_id one stays.  Rows without a doc_id cannot be told
    apart and all stay.
    """
    named = documents.where("doc_id is not null")
    kept = near_duplicates(named, threshold).where("kept").select("doc_id").distinct()
    return named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns).union(
        documents.where("doc_id is null"))
