"""File sources: relation files from a folder, rated pairs from CSV, vector text."""

from __future__ import annotations

import os

from lexiflow.operators import analogy as A
from lexiflow.sources import text_files


def test_relation_files_folder(spark, scratch):
    root = os.path.join(scratch, "relations")
    os.makedirs(os.path.join(root, "archive"))
    files = {"R1 [a - b].txt": "Man woman\n\n  king\tqueen  \none two three\nman woman\n",
             "R2+x.txt": "apple pear/pears\n",
             "readme.md": "not a relation file\n",
             os.path.join("archive", "R3.txt"): "old pair\n"}
    for name, body in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write(body)
    lines = text_files.read_relation_files(spark, root)
    got = sorted((r["file_path"], r["line_no"], r["line"]) for r in lines.collect())
    assert ("archive/R3.txt", 1, "old pair") in got
    assert ("R1 [a - b].txt", 3, "  king\tqueen  ") in got
    assert not any(p == "readme.md" for p, _, _ in got)
    pairs = sorted((r["relation"], r["pair_idx"], r["source"], r["target"])
                   for r in A.relation_pairs(lines).collect())
    assert pairs == [("R1 [a - b].txt", 0, "man", "woman"), ("R1 [a - b].txt", 1, "king", "queen"),
                     ("R1 [a - b].txt", 2, "man", "woman"), ("R2+x.txt", 0, "apple", "pear/pears")]


def test_word_pairs_csv_positional(spark, scratch):
    path = os.path.join(scratch, "pairs.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Word 1,Word 2,Human (mean),extra\nTiger,cat,7.35,x\n money, cash,9.15\nA,B,\n")
    rows = sorted(text_files.read_word_pairs_csv(spark, path).collect(), key=lambda r: r["row_no"])
    assert [(r["word1"], r["word2"], r["score"]) for r in rows] == [
        ("Tiger", "cat", 7.35), (" money", " cash", 9.15), ("A", "B", None)]


def test_vector_lines_keep_file_order(spark, scratch):
    path = os.path.join(scratch, "vectors")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write("the 0.1 0.2\n\nof 1e-05 -3\nthe 7 8\n")
    with open(os.path.join(path, "part-1.txt"), "w") as f:
        f.write("and 1 2\n")
    rows = sorted(text_files.read_vector_lines(spark, path).collect(), key=lambda r: r["line_no"])
    assert [(r["word"], [round(x, 6) for x in r["vector"]]) for r in rows] == [
        ("the", [0.1, 0.2]), ("of", [0.00001, -3.0]), ("the", [7.0, 8.0]), ("and", [1.0, 2.0])]
