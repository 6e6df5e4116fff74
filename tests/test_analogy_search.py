"""How the search for analogy answers is divided."""

from __future__ import annotations

import numpy as np

from lexiflow.operators import analogy_search as search


def test_lines_are_cut_before_words():
    """Each group of words finds answers of its own to every question, so there are no more than memory demands."""
    lines, words = search._groups(20_000, 820_000, 48)
    assert words == 7 and lines * words >= 48
    assert search._groups(100, 82_000, 48) == (1, 6)
    assert search._groups(0, 0, 48) == (1, 1)


def test_reached_products_are_reached():
    rng = np.random.default_rng(3)
    one, two = (rng.normal(size=(n, 500)).astype(np.float32).reshape(n, 20, 25) for n in (4, 6))
    reached = search._reached(one, two, 5)
    products = np.sort((one[:, None] + two).reshape(4, 6, -1), axis=2)
    assert (reached <= products[:, :, -5]).all() and (reached > products[:, :, -65]).all()
