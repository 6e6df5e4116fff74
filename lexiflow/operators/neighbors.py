"""Exact cosine top-k search between two vector tables, blocked on both sides.

Every query must be scored against every candidate, so the work is split
into (query block, candidate block) pairs: queries are replicated once per
candidate block and candidates once per query block, the pairs meet in a
``cogroup``, and each group screens its pairs by products in single precision.
Only pairs that may be among the k best, given how far such a product can be
off, are ranked by their exact similarity.  A final ``row_number() <= k`` per
query merges the at most ``k`` x (candidate blocks) local winners.

Nothing is broadcast and no group grows with the data: blocks hold a fixed
number of vector components, the number of blocks grows instead.  The larger the
blocks, the fewer copies of the tables are shuffled.  Exclusions and the tie-break
(similarity descending, then the candidate order key ascending) are applied
before the local cut, so the merged result equals a brute-force ranking.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

# Vector components per block, and rows per block of short vectors.
BLOCK_NUMBERS = 1 << 24
QUERY_BLOCK = CANDIDATE_BLOCK = 1 << 18
# Pairs that are worth a group of their own; more groups than GROUPS_PER_CORE only where blocks are full.
GROUP_PAIRS = 1 << 26
GROUPS_PER_CORE = 8
# Queries x candidates multiplied at once inside a task, and pairs held before they are ranked exactly.
QUERY_TILE, CANDIDATE_TILE = 512, 4096
HELD_PAIRS = 1 << 20
ROUNDING = 2.0 ** -24  # of single precision


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as rows."""
    flat = pc.list_flatten(column.combine_chunks())
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def true_cells(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the true cells of a matrix that has few."""
    if mask.size % 8 or not mask.flags.c_contiguous:
        return np.nonzero(mask)
    eights = np.flatnonzero(mask.reshape(-1).view(np.uint64))
    which, place = np.nonzero(mask.reshape(-1, 8)[eights])
    return np.divmod(eights[which] * 8 + place, mask.shape[1])


def places(groups: np.ndarray) -> np.ndarray:
    """The place of each element within its run of equal values; ``groups`` is sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


class Candidates:
    """A block of candidates in order of their ids, without all-zero vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        length = np.concatenate([np.linalg.norm(vectors[i:i + CANDIDATE_TILE].astype(np.float64), axis=1)
                                 for i in range(0, len(vectors), CANDIDATE_TILE)] or [np.zeros(0)])
        order = np.argsort(ids, kind="stable")
        order = order[length[order] > 0]
        self.rows = order[self._needed(vectors, order, k)]
        self.ids, self.vectors, self.length = ids[self.rows], vectors, length
        self.units = np.empty((len(self.rows), vectors.shape[1]), np.float32)
        for i in range(0, len(self.rows), CANDIDATE_TILE):
            self.units[i:i + CANDIDATE_TILE] = self.exact(np.arange(i, min(i + CANDIDATE_TILE, len(self.rows))))

    @staticmethod
    def _needed(vectors: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
        """Which of ``order`` can be among the k best: of equal vectors only the first k."""
        odd = np.random.default_rng(1).integers(1 << 62, size=vectors.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        bits = np.uint32 if vectors.dtype == np.float32 else np.uint64
        digest = np.concatenate([(np.ascontiguousarray(vectors[order[i:i + CANDIDATE_TILE]]).view(bits) * odd).sum(axis=1, dtype=np.uint64)
                                 for i in range(0, len(order), CANDIDATE_TILE)] or [np.zeros(0, np.uint64)])
        by_digest = np.argsort(digest, kind="stable")
        place = places(digest[by_digest])
        late = np.flatnonzero(place >= k)
        first = order[by_digest[late - place[late]]]
        needed = np.ones(len(order), bool)
        for i in range(0, len(late), CANDIDATE_TILE):
            own = by_digest[late[i:i + CANDIDATE_TILE]]
            needed[own] = (vectors[order[own]] != vectors[first[i:i + CANDIDATE_TILE]]).any(axis=1)
        return needed

    def exact(self, columns: np.ndarray) -> np.ndarray:
        """Unit vectors in double precision."""
        rows = self.rows[columns]
        return self.vectors[rows].astype(np.float64) / self.length[rows][:, None]

    def best(self, queries: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, candidate and similarity of the k best candidates of each query (unit vectors), best first."""
        screen = queries.astype(np.float32)
        least = np.full(len(queries), -np.inf, np.float32)
        row, column, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
        found, held, tiles, ranked_at = [], 0, 0, 1
        for start in range(0, len(self.units), CANDIDATE_TILE):
            product = screen @ self.units[start:start + CANDIDATE_TILE].T
            if start == 0 and product.shape[1] > k:
                least = np.partition(product, product.shape[1] - k, axis=1)[:, product.shape[1] - k] - np.float32(slack)
            r, c = true_cells(product >= least[:, None])
            found.append((r, c + start, product[r, c]))
            held, tiles = held + len(r), tiles + 1
            if tiles == ranked_at or held > HELD_PAIRS:
                row, column, score = (np.concatenate(part) for part in zip((row, column, score), *found))
                order = np.lexsort((-score, row))
                row, column, score = row[order], column[order], score[order]
                last = np.flatnonzero(places(row) == k - 1)
                least[row[last]] = np.maximum(least[row[last]], score[last] - np.float32(slack))
                near = score >= least[row]
                row, column, score = row[near], column[near], score[near]
                if len(row) > HELD_PAIRS:  # very many nearly equal vectors
                    row, column, exact = self._ranked(queries, row, column, k)
                    score = exact.astype(np.float32)
                found, held, ranked_at = [], len(row), max(ranked_at, 2 * tiles)
        row, column, score = (np.concatenate(part) for part in zip((row, column, score), *found))
        near = score >= least[row]
        return self._ranked(queries, row[near], column[near], k)

    def _ranked(self, queries: np.ndarray, row: np.ndarray, column: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        step = 1 << 16
        similarity = np.concatenate([(queries[row[i:i + step]] * self.exact(column[i:i + step])).sum(axis=1)
                                     for i in range(0, len(row), step)] or [np.zeros(0)])
        order = np.lexsort((column, -similarity, row))
        order = order[places(row[order]) < k]
        return row[order], column[order], similarity[order]


def _search_block(q: pa.Table, c: pa.Table, *, columns: list[str], k: int, precision: str,
                  has_excl: bool, exclude_self: bool) -> pa.Table:
    names = [*columns, "rank", "neighbor_id", "neighbor", "similarity"]
    if len(q) == 0 or len(c) == 0:
        return pa.table([*q.select(columns).slice(0, 0).columns, pa.array([], pa.int32()), pa.array([], pa.int64()),
                         pa.array([], pa.string()), pa.array([], pa.float64())], names)
    # Excluded candidates take places among the best until they are dropped.
    excluded = q["_excl"].to_pylist() if has_excl else [None] * len(q)
    most = k + max((len(e) for e in excluded if e), default=0) + exclude_self
    block = Candidates(c["_cid"].to_numpy(), matrix(c["_cvec"]), most)
    vectors = matrix(q["_qvec"])
    own = q["_qid"].to_numpy() if exclude_self else None
    # Two products of unit vectors, each off by at most this many roundings; far fewer in practice.
    slack = 2 * ROUNDING * ((vectors.shape[1] if precision == "float64" else 8) + 4)
    found = []
    for start in range(0, len(q), QUERY_TILE):
        part = vectors[start:start + QUERY_TILE].astype(np.float64)
        length = np.linalg.norm(part, axis=1)
        rows = np.flatnonzero(length > 0)
        row, column, similarity = block.best(part[rows] / length[rows][:, None], most, slack)
        row = rows[row] + start
        keep = np.ones(len(row), bool)
        if exclude_self:
            keep &= block.ids[column] != own[row]
        if has_excl:
            keep &= [not excluded[r] or i not in excluded[r] for r, i in zip(row.tolist(), block.ids[column].tolist())]
        row, column, similarity = row[keep], column[keep], similarity[keep]
        rank = places(row)
        found.append([a[rank < k] for a in (row, column, similarity, rank + 1)])
    row, column, similarity, rank = (np.concatenate(part) for part in zip(*found))
    return pa.table([*q.select(columns).take(pa.array(row)).columns, pa.array(rank, pa.int32()), pa.array(block.ids[column], pa.int64()),
                     c["_cname"].take(pa.array(block.rows[column])), pa.array(similarity)], names)


def _blocks(nq: int, nc: int, query_rows: int, candidate_rows: int, groups: int) -> tuple[int, int]:
    """How many blocks of queries and of candidates: at least ``groups`` pairs of them, with the fewest rows copied."""
    b_q = max(1, math.ceil(nq / query_rows), round(math.sqrt(groups * nq / max(1, nc))))
    return b_q, max(1, math.ceil(nc / candidate_rows), math.ceil(groups / b_q))


def cosine_top_k(queries: DataFrame, candidates: DataFrame, k: int, *, key_cols: list[str],
                 query_vec: str, cand_id: str, cand_vec: str, cand_name: str | None = None,
                 carry_cols: tuple[str, ...] = (), exclude_col: str | None = None,
                 exclude_self_col: str | None = None, precision: str = "float64",
                 query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK,
                 target_tasks: int | None = None, n_queries: int | None = None,
                 n_candidates: int | None = None) -> DataFrame:
    """For each query row, the ``k`` candidates with the highest cosine similarity.

    * ``key_cols`` identify a query; ``carry_cols`` are copied to its output.
    * Candidates with an all-zero vector never match; a zero query has no rows.
    * ``cand_id`` (a long) is the tie-break order: equal similarities go to the
      smaller id.  ``exclude_col`` (array<long> of candidate ids) and
      ``exclude_self_col`` (the query's own candidate id) remove candidates.
    * ``precision='float32'`` ranks exactly only what usual rounding errors of the
      screening can hide, not what the largest possible ones can (the returned
      similarities are exact, the neighbour set may rarely differ near ties).

    Output: key columns, carry columns, ``rank`` (1..k), ``neighbor_id``,
    ``neighbor`` (``cand_name`` or NULL), ``similarity``.  ``n_queries`` and
    ``n_candidates`` (row counts, used to size the blocks) are counted when
    not given.
    """
    spark = queries.sparkSession
    nq = queries.count() if n_queries is None else n_queries
    nc = candidates.count() if n_candidates is None else n_candidates
    width = candidates.select(F.size(cand_vec)).first()
    rows = max(1, BLOCK_NUMBERS // max(1, width[0] if width else 1))
    tasks = target_tasks or GROUPS_PER_CORE * spark.sparkContext.defaultParallelism
    b_q, b_c = _blocks(nq, nc, min(query_block, rows), min(candidate_block, rows), min(tasks, math.ceil(nq * nc / GROUP_PAIRS)))

    qsel = [*key_cols, *carry_cols, F.col(query_vec).alias("_qvec")]
    if exclude_col:
        qsel.append(F.col(exclude_col).alias("_excl"))
    if exclude_self_col:
        qsel.append(F.col(exclude_self_col).cast("long").alias("_qid"))
    q = queries.select(*qsel).withColumn(
        "_qb", F.pmod(F.xxhash64(*key_cols), F.lit(b_q)).cast("int"))
    q = q.withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(b_c - 1))))
    c = candidates.select(F.col(cand_id).cast("long").alias("_cid"), F.col(cand_vec).alias("_cvec"),
                          (F.col(cand_name) if cand_name else F.lit(None).cast("string")).alias("_cname"))
    c = c.withColumn("_cb", F.pmod(F.col("_cid"), F.lit(b_c)).cast("int"))
    c = c.withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(b_q - 1))))

    return search_groups(q, c, ["_qb", "_cb"], k, key_cols=key_cols, carry_cols=carry_cols, precision=precision,
                         has_excl=bool(exclude_col), exclude_self=bool(exclude_self_col), merge=b_c > 1)


def search_groups(q: DataFrame, c: DataFrame, groups: list[str], k: int, *, key_cols: list[str],
                  carry_cols: tuple[str, ...] = (), precision: str = "float64", has_excl: bool = False,
                  exclude_self: bool = False, merge: bool = True) -> DataFrame:
    """Search the queries and candidates that share the values of ``groups``; ``merge`` the winners of several groups.

    ``q`` holds the key and carry columns and ``_qvec`` (``_excl``, ``_qid``); ``c`` holds ``_cid``, ``_cvec`` and ``_cname``.
    """
    columns = [*key_cols, *carry_cols]
    out_schema = StructType([*q.select(*columns).schema.fields,
                             StructField("rank", IntegerType()), StructField("neighbor_id", LongType()),
                             StructField("neighbor", StringType()), StructField("similarity", DoubleType())])

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_block(queries, candidates, columns=columns, k=k, precision=precision,
                             has_excl=has_excl, exclude_self=exclude_self)

    local = q.groupBy(*groups).cogroup(c.groupBy(*groups)).applyInArrow(run, out_schema)
    if not merge:
        return local
    w = Window.partitionBy(*key_cols).orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    return (local.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))
