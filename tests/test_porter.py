"""Porter stemmer goldens: published examples and the extended rules."""

import os
import subprocess
import sys

import pytest

from lexiflow.functions.porter import stem

CASES = [
    # published algorithm
    ("caresses", "caress"), ("ponies", "poni"), ("agreed", "agre"), ("hopping", "hop"),
    ("filing", "file"), ("happy", "happi"), ("relational", "relat"),
    ("generalizations", "gener"), ("running", "run"), ("cats", "cat"), ("hopeful", "hope"),
    ("connection", "connect"),
    # extensions
    ("ties", "tie"), ("died", "die"), ("dying", "die"), ("skies", "sky"), ("news", "news"),
    ("enjoy", "enjoy"), ("as", "as"), ("lying", "lie"), ("tying", "tie"), ("innings", "inning"),
    ("outings", "outing"), ("cannings", "canning"), ("howe", "howe"), ("proceed", "proceed"),
    ("exceed", "exceed"), ("succeed", "succeed"), ("sky", "sky"),
    ("cried", "cri"), ("by", "by"), ("a", "a"),
]


@pytest.mark.parametrize("word,expected", CASES)
def test_stem(word, expected):
    assert stem(word) == expected


def test_step1c_needs_consonant_not_first_letter():
    assert stem("say") == "say"   # y after a vowel stays
    assert stem("enjoy") == "enjoy"
    assert stem("cry") == "cri"


def test_non_ascii_letters_are_consonants():
    assert stem("cafés") == "café"


def test_long_runs_of_y():
    assert stem("he" + "y" * 20_000).startswith("hey")
    assert stem("y" * 3 + "s") == "yyy"


def test_functions_load_without_the_package(tmp_path):
    """Executors get the functions by value, so they need not have the package."""
    from pyspark import cloudpickle
    from lexiflow.functions import text
    (tmp_path / "f").write_bytes(cloudpickle.dumps((stem, text.stem_tokens.func)))
    code = ("import pickle; stem, tokens = pickle.load(open('f', 'rb')); import pandas as pd;"
            "print(stem('ponies'), *next(tokens(iter([pd.Series([['cats', 'running']])])))[0])")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    got = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert got.stdout.split() == ["poni", "cat", "run"], got.stderr
