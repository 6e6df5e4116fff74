"""How far a metric could be off by chance: its spread over many resamples, from one pass over the rows.

A resample draws as many rows as there are, with replacement.  Instead of drawing, every row gets a
Poisson-distributed number for each resample, computed from its key, so any task can do it alone.  Resamples whose
total strays from the number of rows by over a tenth are left out.  Rows that count alike are drawn together.  The tasks add up arrays with one number per resample; only
those sums are shuffled.

Values are ranked in BINS classes.  What that changes is measured on the rows themselves (resample 0
takes each row once) and taken off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 2000
BINS = 256
ROWS_AT_ONCE = LINES_AT_ONCE = 1024
# Chances of a Poisson number (mean 1) of at most 0, 1, 2, ...
CHANCES = np.exp(-1) * np.cumsum(1 / np.cumprod([1.0, *range(1, 9)]))

Sums = Iterator[tuple[str, np.ndarray]]


def draws(keys: np.ndarray) -> np.ndarray:
    """How often each resample (column) takes each row; ``keys`` are 64-bit hashes.  Column 0 takes every row once."""
    turn = np.arange(1, RESAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = keys.view(np.uint64)[:, None] ^ turn
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    chance = ((x ^ (x >> np.uint64(31))) >> np.uint64(32)).astype(np.uint32)
    taken = np.zeros(x.shape, np.float64)
    for limit in CHANCES:
        taken += chance >= np.uint32(min(limit * 2**32, 2**32 - 1))
    taken[:, 0] = 1
    return taken


def draws_once(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``draws`` of the distinct keys, and which of them each key is."""
    distinct, which = np.unique(keys, return_inverse=True)
    return draws(distinct), which


def sum_up(rows: DataFrame, terms: Callable[[pa.RecordBatch], Sums]) -> dict[str, np.ndarray]:
    """Add up, by name, the arrays (a number for each resample) that ``terms`` makes of every batch of rows."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                for name, values in terms(batch.slice(i, ROWS_AT_ONCE)):
                    sums[name] = sums[name] + values if name in sums else values
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["name", "sums"])

    def whole(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s) for s in table.column("sums").to_pylist())
        return pa.table([table.column("name").slice(0, 1), pa.array([total.tobytes()], pa.binary())], ["name", "sums"])

    schema = "name string, sums binary"
    return {r["name"]: np.frombuffer(r["sums"]) for r in rows.mapInArrow(part, schema).groupBy("name").applyInArrow(whole, schema).collect()}


def by_class(name: str, classes: np.ndarray, taken: np.ndarray) -> Sums:
    """The rows taken of each class, named ``<name> <class>``."""
    order = np.argsort(classes, kind="stable")
    starts = np.flatnonzero(np.diff(classes[order], prepend=-1))
    for c, total in zip(classes[order][starts].tolist(), np.add.reduceat(taken[order], starts, axis=0)):
        yield f"{name} {c}", total


def bins(rows: DataFrame, column: str) -> np.ndarray:
    """Where the classes of a column begin: each distinct value if there are few, else approximate quantiles."""
    return np.unique(rows.approxQuantile(column, [i / BINS for i in range(BINS + 1)], 0.1 / BINS))


def _table(sums: dict[str, np.ndarray], name: str, edges: np.ndarray) -> np.ndarray:
    """Rows taken of each class, one row per class."""
    return np.stack([sums.get(f"{name} {c}", np.zeros(RESAMPLES)) for c in range(len(edges) + 1)])


def spread(value: float | None, resampled: np.ndarray, size: np.ndarray) -> tuple[float | None, float | None]:
    """The 2.5% and 97.5% quantiles over the resamples in which the metric is defined; None without any."""
    kept = resampled[1:][(np.abs(size[1:] - size[0]) <= 0.1 * size[0]) & np.isfinite(resampled[1:])]
    if value is None or len(kept) == 0:
        return None, None
    low, high = np.quantile(kept, [0.025, 0.975]) + (value - resampled[0] if np.isfinite(resampled[0]) else 0.0)
    return float(low), float(high)


def auc_range(scored: DataFrame, key: str, score: str, positive: str, value: float | None) -> tuple[float | None, float | None]:
    """Range of the area under the ROC curve; ``positive`` is a boolean column."""
    rows = scored.select(F.xxhash64(key).alias("key"), F.col(score).alias("x"), F.col(positive).alias("positive"))
    edges = bins(rows, "x")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seed = np.zeros(2 * (len(edges) + 1), np.int64), np.int64(0)
        for batch in batches:
            positive = batch.column("positive").to_numpy(zero_copy_only=False).astype(bool)
            held += np.bincount(2 * np.searchsorted(edges, batch.column("x").to_numpy(), side="right") + positive, minlength=len(held))
            seed ^= np.bitwise_xor.reduce(batch.column("key").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held), pa.array(np.full(len(held), seed))],
                                         ["cell", "n", "seed"])

    cells = rows.mapInArrow(count, "cell long, n long, seed long").groupBy("cell").agg(
        F.sum("n").alias("n"), F.bit_xor("seed").alias("seed")).orderBy("cell").collect()
    held = np.array([c["n"] for c in cells] or [0, 0], np.int64)
    # Rows of a class and side are alike here, and their Poisson numbers add up to one with their number as its mean.
    taken = np.random.default_rng(cells[0]["seed"] % 2**63 if cells else 0).poisson(held[:, None], (len(held), RESAMPLES)).astype(np.float64)
    taken[:, 0] = held
    below, above = taken[::2], taken[1::2]
    with np.errstate(invalid="ignore", divide="ignore"):
        area = (above * (np.cumsum(below, axis=0) - below / 2)).sum(axis=0) / (above.sum(axis=0) * below.sum(axis=0))
    return spread(value, area, above.sum(axis=0) + below.sum(axis=0))


def spearman_range(rows: DataFrame, key: str, x: str, y: str, value: float | None) -> tuple[float | None, float | None]:
    """Range of the rank correlation of two columns; rows with a null in either do not count."""
    rows = rows.select(F.xxhash64(key).alias("key"), F.col(x).alias("x"), F.col(y).alias("y")).where("x is not null and y is not null")
    edges = {c: bins(rows, c) for c in ("x", "y")}

    def classes(batch: pa.RecordBatch, c: str) -> np.ndarray:
        return np.searchsorted(edges[c], batch.column(c).to_numpy(), side="right")

    def counts(batch: pa.RecordBatch) -> Sums:
        taken = draws(batch.column("key").to_numpy())
        for c in ("x", "y"):
            yield from by_class(c, classes(batch, c), taken)

    sums = sum_up(rows, counts)
    ranks = {}
    for c in ("x", "y"):
        held = _table(sums, c, edges[c])
        ranks[c] = np.cumsum(held, axis=0) - held / 2 - held.sum(axis=0) / 2  # centred, so that all means are 0
    size = _table(sums, "x", edges["x"]).sum(axis=0)

    def products(batch: pa.RecordBatch) -> Sums:
        taken = draws(batch.column("key").to_numpy())
        a, b = ranks["x"][classes(batch, "x")], ranks["y"][classes(batch, "y")]
        yield from {"xy": (taken * a * b).sum(axis=0), "xx": (taken * a * a).sum(axis=0), "yy": (taken * b * b).sum(axis=0)}.items()

    found = sum_up(rows, products) if size.any() else {}
    with np.errstate(invalid="ignore", divide="ignore"):
        rho = found["xy"] / np.sqrt(found["xx"] * found["yy"]) if found else np.full(RESAMPLES, np.nan)
    return spread(value, rho, size)


def accuracy_ranges(lines: DataFrame, ranks: DataFrame, values: dict[int, float]) -> dict[int, tuple[float | None, float | None]]:
    """Ranges of the analogy accuracy at each k of ``values``, when relation lines are drawn anew.

    ``lines`` comes from ``analogy.line_vectors`` and ``ranks`` from ``analogy_search.answer_ranks``.  A question counts as
    often as both of its lines together.
    """
    drawn = lines.select("relation", F.xxhash64("relation", "pair_idx").alias("key"), F.col("s_idx").isNotNull().alias("source"),
                         (F.col("s_idx").isNotNull() & F.col("t_idx").isNotNull()).alias("full"))

    def per_relation(batch: pa.RecordBatch) -> Sums:
        taken = draws(batch.column("key").to_numpy())
        source, full = (batch.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("source", "full"))
        relation = np.array(batch.column("relation").to_pylist(), object)
        yield "lines", taken.sum(axis=0)
        for name in set(relation.tolist()):
            own = relation == name
            yield f"source {name}", taken[own & source].sum(axis=0)
            yield f"full {name}", taken[own & full].sum(axis=0)
            yield f"self {name}", (taken[own & full] ** 2).sum(axis=0)

    def hits(batch: pa.RecordBatch) -> Sums:
        (one, i), (two, j) = (draws_once(batch.column(c).to_numpy()) for c in ("one", "two"))
        rank = batch.column("rank").to_numpy()
        for k in values:
            right = np.zeros((len(one), len(two)))
            np.add.at(right, (i[rank <= k], j[rank <= k]), 1)
            yield str(k), (one * (right @ two)).sum(axis=0)

    sums = sum_up(drawn, per_relation)
    names = [n.split(" ", 1)[1] for n in sums if n.startswith("full ")]
    # A line asks about every other known one, so it is taken off once for each time it is drawn with itself.
    asked = sum((sums[f"full {n}"] * sums[f"source {n}"] - sums[f"self {n}"] for n in names), np.zeros(RESAMPLES))
    # Questions of a line stand together, so that each batch has few lines to draw.
    sorted_ranks = ranks.repartition("relation", F.floor(F.col("i") / LINES_AT_ONCE)).sortWithinPartitions("relation", "i", "j")
    right = sum_up(sorted_ranks.select(F.xxhash64("relation", "i").alias("one"), F.xxhash64("relation", "j").alias("two"), F.col("rank")), hits)
    with np.errstate(invalid="ignore", divide="ignore"):
        return {k: spread(v, right.get(str(k), np.zeros(RESAMPLES)) / np.where(asked > 0, asked, np.nan),
                          sums.get("lines", np.zeros(RESAMPLES))) for k, v in values.items()}
