"""Vectors as short codes: each of four parts is replaced by the number of its nearest codebook entry.

The codebooks come from k-means in whole numbers, so every run and every partitioning gives the same.
Each task sorts the parts of its vectors along a Hilbert curve and cuts them into flat blocks of
neighbours, stored with their bounding box and sum.  In every round the distances between a box and the
entries leave a shortlist for the whole block: an entry whose nearest point of the box is
farther than another's farthest point can be nobody's nearest.  A shortlist of one takes the block's sum as it
is; others are compared point by point.  Only sums per entry are shuffled, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.session import materialize
from lexiflow.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK = 64
BLOCKS = "part int, points binary, low binary, high binary, total binary"


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, one row per vector, cut into PARTS (rows x parts x components).

    Shorter vectors are filled up with zeros.  Numbers too large for 64-bit distances count as the
    largest that are not.
    """
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    limit = isqrt((1 << 60) // width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.clip(values, -limit, limit)
    return out.reshape(len(sizes), PARTS, width // PARTS)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Row numbers in the order in which a Hilbert curve visits the points (Skilling's transform, 2004)."""
    points = points[:, :64]
    n, dims = points.shape
    bits = max(1, 64 // dims)
    low, high = points.min(axis=0), points.max(axis=0)
    x = np.ascontiguousarray(((points - low) * (min(1 << bits, 1 << 16) - 1) // np.maximum(high - low, 1)).T)
    top = min(bits, 16) - 1
    for b in range(top, 0, -1):
        below = (1 << b) - 1
        for i in range(dims):
            turned = (x[i] >> b & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros(n, np.int64)
    for b in range(top, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros(n, np.uint64)
    for b in range(top, -1, -1):
        for i in range(dims):
            key = key << np.uint64(1) | (x[i] >> b & 1).astype(np.uint64)
    return np.argsort(key, kind="stable")


def cut_blocks(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The points' order, where each block starts in it, and each block's lowest and highest corner and sum."""
    order = hilbert_order(points)
    starts = np.arange(0, len(points), BLOCK)
    points = points[order]
    return (order, starts, np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts),
            np.add.reduceat(points, starts))


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each block and entry, whether the entry may be the nearest of some point in the block's box."""
    kept = np.empty((len(low), len(entries)), bool)
    for i in range(0, len(low), BLOCK):
        below, above = low[i:i + BLOCK, None] - entries, entries - high[i:i + BLOCK, None]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(-below, -above) ** 2).sum(axis=2)  # to the farther face in every direction
        kept[i:i + BLOCK] = least <= most.min(axis=1, keepdims=True)
    return kept


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, the first of equals, and the squared distance; exact."""
    largest = int(max(np.abs(points).max(), np.abs(entries).max()))
    # Doubles multiply faster and are exact below 2**53.
    kind = np.float64 if 4 * largest * largest * points.shape[1] < 1 << 53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    distance = (entries * entries).sum(axis=1) - 2 * (points @ entries.T)
    best = distance.argmin(axis=1)
    return best, (distance[np.arange(len(points)), best] + (points * points).sum(axis=1)).astype(np.int64)


def _blocks(width: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vectors = whole_numbers(batch.column("vector"), width)
            for part in range(PARTS):
                order, starts, low, high, total = cut_blocks(vectors[:, part])
                points = vectors[order, part].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(starts), pa.int32()), pa.array([points[i:i + BLOCK].tobytes() for i in starts]),
                     *[pa.array([row.tobytes() for row in rows]) for rows in (low, high, total)]],
                    ["part", "points", "low", "high", "total"])
    return blocks


def _sums(codebooks: np.ndarray):
    """Count and sum of the points nearest to each entry, added up over the task."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        size = codebooks.shape[2]
        for batch in batches:
            if batch.num_rows == 0:
                continue
            parts = batch.column("part").to_numpy()
            low, high, whole = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int64).reshape(-1, size)
                                for c in ("low", "high", "total"))
            for part in np.unique(parts).tolist():
                rows = np.flatnonzero(parts == part)
                for i, kept in zip(rows.tolist(), shortlists(low[rows], high[rows], codebooks[part])):
                    points, few = batch.column("points")[i].as_buffer(), np.flatnonzero(kept)
                    points = np.frombuffer(points, np.int32).reshape(-1, size)
                    if len(few) == 1:
                        count[part, few[0]] += len(points)
                        total[part, few[0]] += whole[i]
                    else:
                        points = points.astype(np.int64)
                        best = few[nearest(points, codebooks[part, few])[0]]
                        count[part] += np.bincount(best, minlength=codebooks.shape[1])
                        np.add.at(total[part], best, points)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])
    return sums


def _codes(codebooks: np.ndarray, width: int):
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vectors = whole_numbers(batch.column("vector"), width)
            code, error = np.zeros((len(vectors), PARTS), np.uint8), np.zeros(len(vectors), np.int64)
            for part in range(PARTS):
                order, starts, low, high, _ = cut_blocks(vectors[:, part])
                for i, kept in zip(starts.tolist(), shortlists(low, high, codebooks[part])):
                    rows, few = order[i:i + BLOCK], np.flatnonzero(kept)
                    best, distance = nearest(vectors[rows, part], codebooks[part, few])
                    code[rows, part] = few[best]
                    error[rows] += distance
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([row.tobytes().hex() for row in code]), pa.array(error),
                 batch.column("label")], ["vec_id", "code", "error", "label"])
    return codes


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector, label`` of the rows whose vector has only finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.col("embedding").alias("vector"), "label")


def learn_codebooks(kept: DataFrame) -> tuple[np.ndarray, int]:
    """Codebooks (parts x entries x components) and the common width of the vectors ``kept``.

    The first ENTRIES vectors by vec_id (fewer if there are fewer) start the codebooks; ROUNDS rounds of
    k-means follow.  An entry becomes the rounded-down mean of its points; without points it stays.
    """
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // PARTS) * PARTS
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(ENTRIES).collect()
    codebooks = whole_numbers(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), width).swapaxes(0, 1).copy()
    if not first:
        return codebooks, width
    blocks = materialize(kept.select("vector").mapInArrow(_blocks(width), BLOCKS), "vector-blocks")
    for _ in range(ROUNDS):
        sums = blocks.mapInArrow(_sums(codebooks), "part int, entry int, n long, total array<long>")
        means = sums.groupBy("part", "entry").agg(F.sum("n"), F.array(*[
            F.sum(F.col("total")[i]) for i in range(width // PARTS)])).collect()
        codebooks = codebooks.copy()
        for part, entry, n, total in means:
            codebooks[part, entry] = np.array(total, np.int64) // n
    return codebooks, width


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """The code of every usable vector, with its error.

    ``vectors`` needs vec_id, embedding (an array of numbers) and label.  Rows whose embedding is null or
    holds a null or a number that is not finite are left out.  Returns vec_id, code (two hexadecimal digits
    per part), error (squared distance to the code's entries), label_error (summed over equal labels; nulls are equal) and
    codebooks_sha256 (of all entries' components).  An empty table gives an empty result.
    """
    kept = usable_vectors(vectors)
    codebooks, width = learn_codebooks(kept)
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    label = kept.schema["label"].dataType.simpleString()
    codes = materialize(kept.mapInArrow(_codes(codebooks, width), f"vec_id long, code string, error long, label {label}"), "codes")
    sums = materialize(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the whole table of embeddings."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))
