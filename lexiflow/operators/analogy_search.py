"""Analogy questions answered over the whole vocabulary, without a vector for each question.

A question's target is ``(b - a) + c``, the first part from one relation line and
the second from another.  Its product with a word is therefore the sum of two
numbers that depend on one line each: every line is multiplied with the vocabulary
once, and the questions themselves, a relation's lines squared, only add and
compare.  A word can only be close to a target if its product with one of the two lines is large, so a question
looks at few words.
Products are in single precision; what they cannot decide is computed exactly.  Blocks of lines meet blocks of words
in a cogroup.  Depending on what is asked, the best words of each
question leave the tasks, or only how many words come before the right answer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.operators.neighbors import ROUNDING, places, true_cells

LINE_BLOCK = 512
WORD_BLOCK = 1 << 17
LEAST_WORDS = 1 << 14  # that are worth a task of their own
LINES_PER_TASK = 1 << 15
LEAST_LINES = 1 << 10
WORDS_PER_MAXIMUM = 8  # of the first words, whose maxima give the questions a bound
LINES_AT_ONCE = 96  # lines x lines are the questions that a task works on at a time
FIRST_WORDS, MOST_WORDS = 256, 1 << 12  # words looked at in a step: few until the questions have a bound, then more
PAIRS_AT_ONCE, CELLS_AT_ONCE = 1 << 16, 1 << 16
WHOLE = 32_000  # products as whole numbers of two bytes
SAME = 1e-9  # cosines this close are equal; the smaller word_idx comes first then


class Words:
    """A block of the vocabulary in order of word_idx, without all-zero vectors."""

    def __init__(self, words: pd.DataFrame, width: int):
        words = words.sort_values("word_idx")
        vectors = np.stack(words["vector"].to_numpy()) if len(words) else np.zeros((0, width))
        length = np.concatenate([np.linalg.norm(vectors[i:i + PAIRS_AT_ONCE].astype(np.float64), axis=1)
                                 for i in range(0, len(vectors), PAIRS_AT_ONCE)] or [np.zeros(0)])
        self.vectors, self.length = vectors[length > 0], length[length > 0]
        self.ids, self.names = words["word_idx"].to_numpy()[length > 0], words["word"].to_numpy()[length > 0]
        self.screen = np.empty(self.vectors.shape, np.float32)  # unit vectors in single precision
        for i in range(0, len(self.ids), PAIRS_AT_ONCE):
            self.screen[i:i + PAIRS_AT_ONCE] = self.units(slice(i, i + PAIRS_AT_ONCE))

    def units(self, columns: np.ndarray | slice) -> np.ndarray:
        """Unit vectors in double precision."""
        return self.vectors[columns].astype(np.float64) / self.length[columns][:, None]

    def steps(self, size: int = FIRST_WORDS) -> Iterator[tuple[int, int]]:
        start = 0
        while start < len(self.ids):
            yield start, min(start + size, len(self.ids))
            start, size = start + size, min(4 * size, MOST_WORDS)


def _vectors(column: pd.Series, width: int) -> np.ndarray:
    """Vectors of a column, one row each; zeros where there is none."""
    return np.stack([np.zeros(width) if v is None else v for v in column]).astype(np.float64)


class Questions:
    """Every line ``a : b`` of ``left`` with every partner ``c : d`` of ``right``; ``asked`` where that is a question."""

    def __init__(self, left: pd.DataFrame, right: pd.DataFrame, width: int):
        self.left, self.right = left, right
        self.step, self.start = _vectors(left["t_vec"], width) - _vectors(left["s_vec"], width), _vectors(right["s_vec"], width)
        self.length = np.stack([np.linalg.norm(step + self.start, axis=1) for step in self.step])
        self.asked = (self.length > 0) & (left["pair_idx"].to_numpy()[:, None] != right["pair_idx"].to_numpy())
        # How far a sum of two products in single precision can be off.
        step, start = np.linalg.norm(self.step, axis=1)[:, None], np.linalg.norm(self.start, axis=1)
        self.size = step + start
        self.slack = (width + 12) * ROUNDING * self.size + SAME * self.length
        self.share = (start / np.where(self.size > 0, self.size, 1)).astype(np.float32)  # of a product that c is likely to bring
        self.screen = np.concatenate([self.step, self.start]).astype(np.float32)

    def products(self, words: Words, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Of both parts of the targets with words (columns)."""
        product = self.screen @ words.screen[start:end].T
        return product[:len(self.step)], product[len(self.step):]

    def exact(self, i: np.ndarray, j: np.ndarray, words: Words, column: np.ndarray) -> np.ndarray:
        """Cosines of targets and words."""
        return np.concatenate([((self.step[i[n]] + self.start[j[n]]) / self.length[i[n], j[n]][:, None] * words.units(column[n])).sum(axis=1)
                               for n in (slice(m, m + PAIRS_AT_ONCE) for m in range(0, len(i), PAIRS_AT_ONCE))] or [np.zeros(0)])

    def is_input(self, i: np.ndarray, j: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Whether a word is the question's a, b or c."""
        return ((word == self.left["s_idx"].to_numpy()[i]) | (word == self.left["t_idx"].to_numpy()[i])
                | (word == self.right["s_idx"].to_numpy()[j]))


def _questions(lines: pd.DataFrame, width: int) -> Iterator[Questions]:
    for _, block in lines.groupby(["relation", "left_block", "right_block"]):
        left, right = block[~block["is_right"]], block[block["is_right"]]
        for i in range(0, len(left), LINES_AT_ONCE):
            for j in range(0, len(right), LINES_AT_ONCE):
                yield Questions(left.iloc[i:i + LINES_AT_ONCE], right.iloc[j:j + LINES_AT_ONCE], width)


def _reaching(one: np.ndarray, two: np.ndarray, least: np.ndarray, share: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Questions (i, j), words and their products where these are at least ``least[i, j]``; infinite where nothing is asked.

    Such a word brings more than a partner's ``share`` or at least what is left to the line.  Few words do either, and
    only these meet the questions of that partner or line.
    """
    asked = least < np.inf
    much = np.where(asked, least * share, np.inf).min(axis=0)
    left = np.where(asked, least - np.where(much < np.inf, much, 0), np.inf).min(axis=1)
    at_once = max(1, CELLS_AT_ONCE // max(least.shape))
    j, word = true_cells(two > much[:, None])
    for n in range(0, len(word), at_once):
        w, of = word[n:n + at_once], j[n:n + at_once]
        product = one[:, w]
        product += two[of, w]
        i, cell = np.nonzero(product >= least[:, of])
        yield i, of[cell], w[cell], product[i, cell]
    i, word = true_cells(one >= left[:, None])
    for n in range(0, len(word), at_once):
        w, of = word[n:n + at_once], i[n:n + at_once]
        brought = two[:, w]
        product = brought + one[of, w]
        j, cell = np.nonzero((product >= least.T[:, of]) & (brought <= much[:, None]))
        yield of[cell], j, w[cell], product[j, cell]


def _reached(one: np.ndarray, two: np.ndarray, most: int) -> np.ndarray:
    """A product that at least ``most`` words reach, for every question: as many as groups of words whose maximum does."""
    one, two = one.reshape(len(one), -1), two.reshape(len(two), -1)
    groups = one.shape[1] // WORDS_PER_MAXIMUM
    reached = np.full((len(one), len(two)), -np.inf, np.float32)
    for i in range(len(one) if groups >= most else 0):
        product = (two + one[i])[:, :groups * WORDS_PER_MAXIMUM]
        maxima = product.reshape(len(two), WORDS_PER_MAXIMUM, groups).max(axis=1)
        reached[i] = np.partition(maxima, groups - most, axis=1)[:, groups - most]
    return reached


def _best(k: int, exclude_inputs: bool):
    """The k words of a block that are most similar to each question's target."""
    most = k + 3 * exclude_inputs

    def best(key: tuple, lines: pd.DataFrame, words: Words, width: int) -> pd.DataFrame:
        found = []
        for q in _questions(lines, width):
            slack = (2 * q.slack).astype(np.float32)
            least = np.where(q.asked, -2 * q.size - 1, np.inf).astype(np.float32)  # no product is smaller
            held = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.float32)]
            for start, end in words.steps():
                one, two = q.products(words, start, end)
                if start == 0:
                    least = np.maximum(least, _reached(one, two, most) - slack)
                new = []
                for i, j, column, product in _reaching(one, two, least, q.share):
                    column = column + start
                    if exclude_inputs:
                        other = ~q.is_input(i, j, words.ids[column])
                        i, j, column, product = i[other], j[other], column[other], product[other]
                    new.append((i, j, column, product))
                if not any(len(part[0]) for part in new):
                    continue
                i, j, column, product = (np.concatenate(part) for part in zip(held, *new))
                question = i * len(q.right) + j
                order = np.lexsort((-product, question))
                i, j, column, product = i[order], j[order], column[order], product[order]
                last = places(question[order]) == k - 1
                least[i[last], j[last]] = np.maximum(least[i[last], j[last]], product[last] - slack[i[last], j[last]])
                near = product >= least[i, j]
                held = [i[near], j[near], column[near], product[near]]
            i, j, column, _ = held
            # Rounded, so that equal directions tie exactly whatever their length.
            similarity = np.round(q.exact(i, j, words, column), 12)
            order = np.lexsort((column, -similarity, j, i))
            order = order[places((i * len(q.right) + j)[order]) < k]
            i, j, column = i[order], j[order], column[order]
            found.append(pd.DataFrame({
                "relation": q.left["relation"].to_numpy()[i], "i": q.left["pair_idx"].to_numpy()[i], "j": q.right["pair_idx"].to_numpy()[j],
                "word_idx": words.ids[column], "word": words.names[column], "similarity": similarity[order]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["relation", "i", "j", "word_idx", "word", "similarity"])
    return best


def _answers(q: Questions, width: int, exclude_inputs: bool) -> tuple[np.ndarray, np.ndarray]:
    """Products of targets and unit vectors of the right answers, and where these have a place among the words."""
    answer = _vectors(q.right["t_vec"], width)
    length = np.linalg.norm(answer, axis=1)
    ranked = q.asked & (length > 0)
    if exclude_inputs:  # an answer that repeats a question word is no candidate
        i, j = np.nonzero(ranked)
        ranked[i, j] = ~q.is_input(i, j, q.right["t_idx"].to_numpy()[j])
    answer = answer / np.where(length > 0, length, 1)[:, None]
    return np.stack([((step + q.start) * answer).sum(axis=1) for step in q.step]), ranked


def _before(q: Questions, i: np.ndarray, j: np.ndarray, words: Words, column: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether words come before the right answers."""
    gap = q.exact(i, j, words, column) - wanted[i, j] / q.length[i, j]
    return (gap > SAME) | ((gap >= -SAME) & (words.ids[column] < q.right["t_idx"].to_numpy()[j]))


def _near_answers(most: int, exclude_inputs: bool):
    """How many words of a block come before each right answer, while these are fewer than ``most``."""
    inputs = 3 * exclude_inputs

    def near(key: tuple, lines: pd.DataFrame, words: Words, width: int) -> pd.DataFrame:
        found = []
        for q in _questions(lines, width):
            wanted, open_ = _answers(q, width, exclude_inputs)
            above, below = (wanted + q.slack).astype(np.float32), (wanted - q.slack).astype(np.float32)
            ahead = np.zeros(wanted.shape, np.int64)
            for start, end in words.steps():
                one, two = q.products(words, start, end)
                if start == 0:  # most wrong answers are far behind, which a few words show
                    for i in range(len(open_)):
                        open_[i] &= np.count_nonzero(two + one[i] > above[i][:, None], axis=1) < most + inputs
                for i, j, column, product in _reaching(one, two, np.where(open_, below, np.float32(np.inf)), q.share):
                    column = column + start
                    counts = product > above[i, j]
                    close = np.flatnonzero(~counts)
                    counts[close] = _before(q, i[close], j[close], words, column[close], wanted)
                    if exclude_inputs:
                        counts &= ~q.is_input(i, j, words.ids[column])
                    ahead += np.bincount((i * len(q.right) + j)[counts], minlength=ahead.size).reshape(ahead.shape)
                open_ &= ahead < most
                if not open_.any():
                    break
            i, j = np.nonzero(open_)
            found.append(pd.DataFrame({"relation": q.left["relation"].to_numpy()[i], "i": q.left["pair_idx"].to_numpy()[i],
                                       "j": q.right["pair_idx"].to_numpy()[j], "ahead": ahead[i, j]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["relation", "i", "j", "ahead"])
    return near


def _whole(products: np.ndarray, scale: float) -> np.ndarray:
    """Products as whole numbers; words are filled up to a multiple of eight with such that come last."""
    whole = np.full((len(products), -(-products.shape[1] // 8) * 8), -(1 << 14), np.int16)
    whole[:, :products.shape[1]] = np.rint(products * np.float32(scale))
    return whole


def _words_before(q: Questions, ranked: np.ndarray, wanted: np.ndarray, words: Words) -> int:
    """How many words come before the right answers that are ``ranked``: every word is held against each of these.

    Whole numbers of two bytes decide nearly all of these comparisons, single precision most of the others.
    """
    above, below = (wanted + side * q.slack for side in (1, -1))
    scale = WHOLE / q.size.max()
    # Both parts are rounded, so a sum is off by one at most.
    surely_at, perhaps_at = (np.floor(bound * scale + side).clip(-WHOLE - 2, WHOLE + 2).astype(np.int16)[:, :, None]
                             for bound, side in ((above, 2.1), (below, -1.1)))
    partners = [(i, np.flatnonzero(ranked[i])) for i in np.flatnonzero(ranked.any(axis=1))]
    before = 0
    for start, end in words.steps(MOST_WORDS):
        one, two = q.products(words, start, end)
        whole_one, whole_two = _whole(one, scale), _whole(two, scale)
        close = []
        for i, of in partners:
            total = whole_two.take(of, axis=0)
            total += whole_one[i]
            surely = total >= surely_at[i, of]
            before += np.count_nonzero(surely)
            eights = (surely != (total >= perhaps_at[i, of])).view(np.uint64)
            some = np.flatnonzero(np.bitwise_or.reduce(eights, axis=0))
            j, place = np.nonzero(eights.take(some, axis=1).view(bool))
            close.append((np.full(len(j), i), of[j], some[place // 8] * 8 + place % 8))
        i, j, column = (np.concatenate(part) for part in zip(*close))
        before += _count_before(q, i, j, words, column + start, one[i, column] + two[j, column], wanted)
    return before


def _count_before(q: Questions, i: np.ndarray, j: np.ndarray, words: Words, column: np.ndarray, product: np.ndarray,
                  wanted: np.ndarray) -> int:
    """How many of the words come before the right answers, given products in single precision."""
    gap = product - wanted[i, j]
    close = np.flatnonzero(np.abs(gap) <= 2 * q.slack[i, j])
    surely = np.count_nonzero(gap > 2 * q.slack[i, j])
    return surely + np.count_nonzero(_before(q, i[close], j[close], words, column[close], wanted))


def _rank_sums(key: tuple, lines: pd.DataFrame, words: Words, width: int) -> pd.DataFrame:
    rows = []
    for q in _questions(lines, width):
        wanted, ranked = _answers(q, width, False)
        before = _words_before(q, ranked, wanted, words) if ranked.any() else 0
        rows.append((q.left["relation"].iat[0], int(ranked.sum()), int(before)))
    sums = pd.DataFrame(rows, columns=["relation", "n_ranked", "n_before"]).groupby("relation", as_index=False).sum()
    # Every word block sees the same questions; the first one counts them.
    return sums if key[1] == 0 else sums.assign(n_ranked=0)


def _groups(n_lines: int, n_words: int, tasks: int) -> tuple[int, int]:
    """How many groups of lines and of words meet, at least ``tasks`` pairs of them where that is worthwhile.

    Every group of words finds answers of its own to every question, so words are cut only as far as memory demands
    and lines are cut first; a small input is cut on both sides, so that all cores have work.
    """
    words = max(1, math.ceil(n_words / WORD_BLOCK))
    lines = max(1, math.ceil(n_lines / LINES_PER_TASK), min(math.ceil(tasks / words), n_lines // LEAST_LINES))
    return lines, max(words, min(math.ceil(tasks / lines), math.ceil(n_words / LEAST_WORDS)))


def _meet(lines: DataFrame, vocab: DataFrame, vocab_size: int, run: Callable, schema: str) -> tuple[DataFrame, int]:
    """Bring every two blocks of lines of a relation together with every block of words; also the number of word blocks.

    ``lines`` holds relation, pair_idx and, for both words of the line, index and
    vector in the vocabulary (s_idx, s_vec, t_idx, t_vec).  Lines whose source is unknown ask nothing.
    """
    lines = lines.where("s_idx is not null")
    block = F.floor(F.col("pair_idx") / LINE_BLOCK).cast("int")
    last = lines.groupBy("relation").agg(F.max(block).alias("last_block"))
    blocked = lines.withColumn("own", block).join(last, "relation")
    others = F.explode(F.sequence(F.lit(0), "last_block"))
    columns = ["relation", "pair_idx", "s_vec", "t_vec", "s_idx", "t_idx"]
    asking = F.col("t_idx").isNotNull() if "asks" not in lines.columns else F.col("t_idx").isNotNull() & F.col("asks")
    sides = (blocked.where(asking).select(*columns, F.col("own").alias("left_block"), others.alias("right_block"), F.lit(False).alias("is_right"))
             .unionByName(blocked.select(*columns, F.col("own").alias("right_block"), others.alias("left_block"),
                                         F.lit(True).alias("is_right"))))
    line_groups, word_groups = _groups(sides.count(), vocab_size, 4 * lines.sparkSession.sparkContext.defaultParallelism)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sides = sides.withColumn("line_group", F.pmod(F.xxhash64("relation", "left_block", "right_block"), F.lit(line_groups)).cast("int"))
    words = vocab.select("word_idx", "word", "vector", F.pmod("word_idx", F.lit(word_groups)).cast("int").alias("word_group"))

    def task(key: tuple, lines: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        width = len(lines["s_vec"].iat[0]) if len(lines) else 0
        return run(key, lines, Words(words, width), width)

    return (sides.withColumn("word_group", every(word_groups)).groupBy("line_group", "word_group")
            .cogroup(words.withColumn("line_group", every(line_groups)).groupBy("line_group", "word_group"))
            .applyInPandas(task, schema)), word_groups


def best_words(lines: DataFrame, vocab: DataFrame, vocab_size: int, k: int, exclude_inputs: bool) -> DataFrame:
    """``relation, i, j, rank, word, similarity``: the k words closest to each question's target.

    A question asks for the word that relates to line j's source as line i's target does to its source.  Ties go to the
    smaller word_idx.  With ``exclude_inputs`` a, b and c are no candidates.  An all-zero target has no rows.
    """
    found, groups = _meet(lines, vocab, vocab_size, _best(k, exclude_inputs),
                          "relation string, i long, j long, word_idx long, word string, similarity double")
    order = Window.partitionBy("relation", "i", "j").orderBy(F.desc("similarity"), "word_idx")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "relation", "i", "j", "rank", "word", "similarity")


def answer_ranks(lines: DataFrame, vocab: DataFrame, vocab_size: int, most: int, exclude_inputs: bool) -> DataFrame:
    """``relation, i, j, rank`` of the right answer, for questions where it is among the first ``most`` words.

    A question leaves a task only while its answer may still be among them, as one number.
    """
    found, groups = _meet(lines, vocab, vocab_size, _near_answers(most, exclude_inputs), "relation string, i long, j long, ahead long")
    return found.groupBy("relation", "i", "j").agg((F.sum("ahead") + 1).alias("rank"), F.count("*").alias("seen")).where(
        (F.col("seen") == groups) & (F.col("rank") <= most)).drop("seen")


def mean_answer_ranks(lines: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """``relation, n_ranked, mean_rank``: the mean place of d among all words by cosine to the target.

    Words and answers with an all-zero vector have no place, nor has the answer to
    an all-zero target.
    """
    counts, _ = _meet(lines, vocab, vocab_size, _rank_sums, "relation string, n_ranked long, n_before long")
    sums = counts.groupBy("relation").agg(F.sum("n_ranked").alias("n_ranked"), F.sum("n_before").alias("n_before"))
    return sums.select("relation", "n_ranked", F.when(
        F.col("n_ranked") > 0, 1 + F.col("n_before") / F.col("n_ranked")).alias("mean_rank"))
