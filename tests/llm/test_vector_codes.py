"""Vector codes against plain k-means over small tables made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from lexiflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows: list[tuple]) -> dict[int, tuple]:
    """vec_id -> (code, error, label_error, digest), every point compared with every entry."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.array([[int(np.floor(1024 * float(np.float32(x)))) for x in r[1]] for r in rows], np.int64)
    points = points.reshape(len(rows), 4, -1).swapaxes(0, 1)
    books = points[:, :256].copy()

    def assign():
        distance = ((points[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2)

    for _ in range(4):
        best, _ = assign()
        for part, entry in np.ndindex(books.shape[:2]):
            own = points[part, best[part] == entry]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    best, distance = assign()
    error = distance.sum(axis=0).tolist()
    by_label: dict = {}
    for r, e in zip(rows, error):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    digest = sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return {r[0]: ("".join(f"{b:02x}" for b in best[:, i]), error[i], by_label[r[2]], digest) for i, r in enumerate(rows)}


def test_codes_equal_plain_k_means(spark):
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(9)]
    rows = [(i * 5 - 700, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)], rng.choice([None, 1, 2]), "x") for i in range(900)]
    rows += [(10_000 + i, [0.25] * 12, 7, "x") for i in range(300)]  # one very common vector
    rows += [(-900, None, 1, "x"), (-901, [0.0] * 11 + [None], 1, "x"), (-902, [float("nan")] * 12, 1, "x"),
             (-903, [float("inf")] + [0.0] * 11, 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_codes.compress_vectors(table).collect()}
    assert got == plain_codes(rows)


def test_few_empty_and_large_vectors(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    few = [(3, [0.0, 1.0, 2.0, 1e30, 5.0], None, None), (1, [0.5], 2, None), (1, [0.5], 2, None), (9, [], 2, None)]
    got = vector_codes.compress_vectors(spark.createDataFrame(few, SCHEMA)).collect()
    assert {(r["vec_id"], r["error"]) for r in got} == {(3, 0), (1, 0), (9, 0)} and len(got) == 4


@pytest.mark.parametrize("largest", [600, 1 << 27])
def test_shortlists_lose_no_nearest_entry(largest):
    rng = np.random.default_rng(2)
    points, entries = (rng.integers(-largest, largest, (n, 6)) for n in (500, 90))
    points[:250] //= 50
    order, starts, low, high, total = vector_codes.cut_blocks(points)
    assert sorted(order.tolist()) == list(range(500)) and (total.sum(axis=0) == points.sum(axis=0)).all()
    distance = ((points[:, None] - entries) ** 2).sum(axis=2)
    for start, kept in zip(starts, vector_codes.shortlists(low, high, entries)):
        rows, few = order[start:start + vector_codes.BLOCK], np.flatnonzero(kept)
        best, error = vector_codes.nearest(points[rows], entries[few])
        assert (few[best] == distance[rows].argmin(axis=1)).all() and (error == distance[rows].min(axis=1)).all()


def test_neighbours_on_the_curve_are_neighbours():
    grid = np.stack(np.meshgrid(np.arange(16), np.arange(16)), axis=2).reshape(-1, 2)
    steps = np.abs(np.diff(grid[vector_codes.hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 1).all()
