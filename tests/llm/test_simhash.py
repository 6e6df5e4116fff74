"""Fingerprints and their components against brute force, on small tables made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from lexiflow.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    component = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and component[a] != component[b]:
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = {i: new if c == old else c for i, c in component.items()}
    return component


def test_any_five_bytes_share_a_list():
    assert all(any(set(four) <= set(five) for four in simhash.FOURSOMES) for five in combinations(range(8), 5))


@pytest.mark.parametrize("at_once", [1 << 16, 3])
def test_fingerprints_of_odd_texts(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "HASHED_AT_ONCE", at_once)
    texts = ["One two  THREE\tfour one two three", None, "", " \n", "x", "a B", "É é É\r\nx y", "w " * 500, "end", "z z z z"]
    assert simhash.fingerprints(pa.array(texts)).tolist() == [plain_fingerprint(t) for t in texts]
    assert simhash.fingerprints(pa.array([None, ""], pa.string())).tolist() == [0, 0]


@pytest.mark.parametrize("long_list", [1 << 14, 4])
def test_components_equal_brute_force(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(500)]
    texts: list[str | None] = [None, "", "  ", "one", "one", "One"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(300)]
        for _ in range(25):  # copies drift away from the first text, so that links chain
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i * 3 - 50, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: r for r in simhash.similar_fingerprints(docs).collect()}
    prints = {i * 3 - 50: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    components = plain_components(prints)
    assert {i: r["component_id"] for i, r in got.items()} == components
    assert 12 <= len(set(components.values())) < 250


def test_lists_that_span_batches_are_whole():
    rng = random.Random(6)
    rows = sorted((rng.choice([-5, 0, 7, 8]), rng.getrandbits(4) << 60 | 1 << rng.randrange(50), i) for i in range(60))
    batch = pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows]), pa.array(np.array([r[1] for r in rows], np.uint64).view(np.int64)),
         pa.array([r[2] for r in rows])], ["list", "fingerprint", "rep"])

    def groups(size):
        parts = [batch.slice(i, size) for i in range(0, 60, size)]
        found = [set(p) for b in simhash._links(iter(parts)) for p in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
        joined: list[set[int]] = []
        for pair in found:
            touching = [g for g in joined if g & pair]
            joined = [g for g in joined if not g & pair] + [pair.union(*touching)]
        return sorted(map(sorted, joined))

    assert groups(60) == groups(7) == groups(1) and groups(60)


def test_rows_without_an_id_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert simhash.similar_fingerprints(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (None, "something else"), (9, "a b c")]
    got = simhash.similar_fingerprints(spark.createDataFrame(rows, schema)).collect()
    assert sorted(str(r["component_id"]) for r in got) == ["4", "4", "4", "None"]
