"""Near-duplicate documents by SimHash fingerprints, found through an index of byte positions.

Each bit of a document's 64-bit fingerprint is the majority of that bit over the hashes of its
three-word shingles.  Two fingerprints with at most DIFFERING (3) different
bits have at least SHARED (5) of their eight bytes in common, each at its own position.

An inverted index lists the fingerprints by the bytes they hold at four positions at
once.  Fourteen foursomes of positions are enough for any five common bytes to
contain one of them, so all partners meet in a list, and lists stay short however large the table
is.  Within a list the common positional bytes of each pair are counted; pairs that reach SHARED are
verified bit by bit.  Only links that connect something new leave the task, never all pairs of a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexiflow.llm.components import connected_components
from lexiflow.llm.words import slices, utf8_bytes, word_spans
from lexiflow.session import materialize
from lexiflow.sources.tables import read_table

SEED = 42
WIDTH = 3
DIFFERING = 3
SHARED = 8 - DIFFERING
# Foursomes of positions 0 to 7 that cancel out under exclusive or: any five positions contain one.
FOURSOMES = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
LONG_LIST = 1 << 14  # longer lists are divided by a fifth common byte; 2**24 fingerprints at most share five
HASHED_AT_ONCE = 1 << 16


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of every text (A-Z folded); 0 for a text without words."""
    data, bounds = utf8_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, first = word_spans(data, bounds)
    words = np.diff(first)
    shingles = np.where(words > 0, np.maximum(words - WIDTH + 1, 1), 0)
    text = np.repeat(np.arange(len(words)), shingles)
    head = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[text]
    tail = np.minimum(head + WIDTH, first[text + 1]) - 1
    ones = np.zeros((len(words), 64), np.int64)
    for i in range(0, len(text), HASHED_AT_ONCE):
        part = slice(i, i + HASHED_AT_ONCE)
        low, high = head[i], tail[part][-1] + 1
        # The words of these shingles with exactly one space between them.
        size = ends[low:high] - starts[low:high] + 1
        end = np.cumsum(size)
        source = np.repeat(starts[low:high] - end + size, size) + np.arange(end[-1])
        joined = data[np.minimum(source, len(data) - 1)]
        joined[end - 1] = 32
        joined = joined.tobytes()
        spans = zip((end - size)[head[part] - low].tolist(), (end - 1)[tail[part] - low].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        at = np.flatnonzero(np.diff(text[part], prepend=-1))
        ones[text[part][at]] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(fingerprints(part.column("text")).view(np.int64))], ["doc_id", "fingerprint"])


def linked(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which pairs of fingerprints differ in DIFFERING bits at most: common bytes are counted first."""
    different = np.bitwise_xor(one, others)
    near = (different.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= SHARED
    near[near] = np.bitwise_count(different[near]) <= DIFFERING
    return near


def reached(prints: np.ndarray) -> tuple[list[int], list[int]]:
    """For every member of a list that links connect to an earlier one: both row numbers."""
    one, two, rest = [], [], np.arange(len(prints))
    while len(rest):
        start, rest = int(rest[0]), rest[1:]
        waiting = [start]
        while waiting and len(rest):
            near = linked(prints[waiting.pop()], prints[rest])
            waiting += rest[near].tolist()
            one += [start] * int(near.sum())
            two += rest[near].tolist()
            rest = rest[~near]
    return one, two


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each list; rows arrive sorted by list, and a list may span batches."""
    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        prints, ids = table.column("fingerprint").to_numpy().view(np.uint64), table.column("rep").to_numpy()
        starts = np.flatnonzero(np.diff(table.column("list").to_numpy(), prepend=0) != 0) if len(ids) else np.zeros(0, int)
        starts = np.union1d(starts, [0])
        sizes = np.diff(np.append(starts, len(ids)))
        first = np.repeat(starts, sizes)
        near = linked(prints[first], prints)
        one, two = [first[near]], [np.flatnonzero(near)]
        # Where some members are not next to the first one, links may still chain them.
        for i in np.flatnonzero((np.add.reduceat(~near, starts) > 0) & (sizes > 2)).tolist():
            a, b = reached(prints[starts[i]:starts[i] + sizes[i]])
            one.append(np.array(a, np.int64) + starts[i])
            two.append(np.array(b, np.int64) + starts[i])
        a, b = ids[np.concatenate(one)], ids[np.concatenate(two)]
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        key = batch.column("list").to_numpy()
        last = int(np.searchsorted(key, key[-1]))  # where the list begins that the next batch may continue
        if held and (last > 0 or held[-1].column("list")[-1].as_py() != key[0]):
            yield links([*held, batch.slice(0, last)])
            held = []
        elif last > 0:
            yield links([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield links(held)


def _bytes_at(*positions: int) -> Column:
    mask = sum(255 << 8 * p for p in positions)
    return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def similar_fingerprints(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint and component.

    ``documents`` needs doc_id (long) and text; other columns are ignored.  Returns
    doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    that links reach.  A null, empty or blank text has fingerprint zero and is linked like
    any other.  A row without a doc_id belongs to the component of its fingerprint; if only such rows hold it, to none.
    """
    prints = materialize(documents.select("doc_id", "text").mapInArrow(
        _fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies")).where("rep is not null"), "distinct-fingerprints")
    index = classes.select("fingerprint", "rep", F.explode(F.array(*[
        F.struct(F.xxhash64(F.lit(i), _bytes_at(*four)).alias("list"),
                 F.array(*[_bytes_at(p) for p in range(8) if p not in four]).alias("others"))
        for i, four in enumerate(FOURSOMES)])).alias("entry")).select("fingerprint", "rep", "entry.*")
    # Lists of one fingerprint link nothing.  What is left is small, so the join moves only that.
    lists = materialize(index.groupBy("list").agg(F.count("*").alias("length")).where("length > 1"), "shared-lists")
    shared = index.join(lists, "list").select(
        "fingerprint", "rep", F.explode(F.when(F.col("length") <= LONG_LIST, F.array("list")).otherwise(
            F.transform("others", lambda byte, i: F.xxhash64("list", i, byte)))).alias("list"))
    links = materialize(shared.repartition("list").sortWithinPartitions("list").select("list", "fingerprint", "rep").mapInArrow(
        _links, "a long, b long").distinct(), "fingerprint-links")
    components = connected_components(links).withColumnRenamed("id", "rep")
    # A fingerprint that one document holds and no link touches needs no row here.
    joined = materialize(classes.join(components, "rep", "left").where("copies > 1 or component is not null").select(
        "fingerprint", F.coalesce("component", "rep").alias("component")), "fingerprint-components")
    return prints.join(joined, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("component", "doc_id").alias("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and the components that they form."""
    return similar_fingerprints(read_table(spark, data_dir, "documents"))
