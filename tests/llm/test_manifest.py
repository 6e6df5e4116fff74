"""The manifest against a plain tree built in memory, over small tables made up for the tests."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from lexiflow.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars, _ = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and for each leaf the siblings left and right of its ancestors."""
    paths, nodes, own = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for path, i in zip(paths, own):
            start = i - i % 8
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 8])))
        nodes, own = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in own]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, tmp_path, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    rng = random.Random(1)
    langs = ["en"] * 140 + ["de"] * 64 + ["én"] * 9 + ["fr"] + [None] * 8 + ["", "z"]
    rows = [(i * 7 - 300, rng.choice([None, "", "Some Text", "none", "É " * 500]), lang, rng.choice(["a", None]),
             rng.choice([None, 5]), "its own column") for i, lang in enumerate(langs)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)

    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf(r) for r in groups[lang]]) for lang in order}
    root, upper = plain_tree([trees[lang][0] for lang in order])
    changed = 0
    for lang, above in zip(order, upper):
        for row, path in zip(groups[lang], trees[lang][1]):
            r, path = got[row[0]], path + above
            assert (r["leaf"], r["subroot"], r["root"]) == (leaf(row), trees[lang][0], root)
            assert r["proof_sha256"] == digest(*[left + right for left, right in path])
            text = row[1]
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and text:
                text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
            folded = leaf((row[0], text, *row[2:]))
            for left, right in path:
                folded = digest(left, folded, right)
            assert r["folded_root"] == folded and r["verified"] == (text == row[1])
            changed += text != row[1]
    assert changed > 5


def test_odd_leaves(spark):
    schema = "tree string, key long, leaf string, changed string"
    assert manifest.prove_rows(spark.createDataFrame([], schema)).count() == 0
    only = manifest.prove_rows(spark.createDataFrame([(None, None, "ab", "cd")], schema)).first()
    assert (only["root"], only["folded_root"], only["verified"], only["copied"]) == ("ab", "cd", False, [])
    same = manifest.prove_rows(spark.createDataFrame([("x", 1, "ab", None)] * 3 + [("x", 1, "aa", "ff")], schema)).collect()
    assert {r["root"] for r in same} == {digest("aa", "ab", "ab", "ab")} and len({r["proof_sha256"] for r in same}) == 2
    assert [r["copied"] for r in same if r["leaf"] == "aa"] == [[digest("ff", "ab", "ab", "ab")]]
