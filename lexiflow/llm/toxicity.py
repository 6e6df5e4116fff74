"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over all words of the examples, toxic and harmless ones.
A word counts the more, the more its presence says about the label; without that,
neighbours would share a topic rather than a tone.  A document's score is the
vote of its most similar examples by exact cosine, nearer ones counting more; the
examples themselves are the evidence.

The examples lie in an inverted index: for each word, the examples that have it, in
blocks.  For each word and block the largest weight is known, which bounds the
similarity of all the block's examples at once; blocks whose bound is below the
nearest examples found so far are never opened, and the result is the same as if they
were.  The most common words would open every block; their values are kept as whole
rows instead, and multiplied for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.samples import about, fold
from lexiflow.llm.words import slices, spread, word_hashes
from lexiflow.session import materialize
from lexiflow.sources.tables import read_table

EXAMPLES = 20_000  # labelled documents to learn from
NEAREST = 25
BLOCK = 64
COMMON = 0.05  # share of the examples from which a word's values are a whole row
TEXTS = 128  # multiplied with these rows at once


class Blocks(NamedTuple):
    """Whole rows for the common words; the other words' postings, parted where a block of examples ends."""
    column: np.ndarray  # each word's row in common_values, or -1
    common_values: np.ndarray  # common words x examples
    parts: np.ndarray  # each word's first part (one more at the end)
    block: np.ndarray  # of each part
    largest: np.ndarray  # value in each part
    first: np.ndarray  # posting of each part (one more at the end)
    rows: np.ndarray
    values: np.ndarray


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, stored by word.  Tasks get this and work out the blocks themselves."""
    words: np.ndarray  # sorted word hashes
    weights: np.ndarray  # of each word
    starts: np.ndarray  # each word's first posting (one more at the end)
    rows: np.ndarray  # example of each posting
    values: np.ndarray  # of each posting
    ids: np.ndarray
    toxic: np.ndarray
    toxic_rate: float

    @cached_property
    def blocks(self) -> Blocks:
        n = np.diff(self.starts)
        word = np.repeat(np.arange(len(n), dtype=np.int32), n)
        often = n > COMMON * len(self.ids)
        column = np.where(often, np.cumsum(often) - 1, -1)
        common, rest = np.flatnonzero(often[word]), np.flatnonzero(~often[word])
        whole = np.zeros((int(often.sum()), len(self.ids)), np.float32)
        whole[column[word[common]], self.rows[common]] = self.values[common]
        word, rows, values = word[rest], self.rows[rest], self.values[rest]
        block = rows // BLOCK
        new = np.ones(len(rows), bool)
        new[1:] = (word[1:] != word[:-1]) | (block[1:] != block[:-1])
        first = np.flatnonzero(new)
        return Blocks(column, whole, np.searchsorted(word[first], np.arange(len(n) + 1, dtype=np.int32)), block[first],
                      np.maximum.reduceat(values, first) if len(first) else values,
                      np.append(first, len(rows)).astype(np.int32), rows, values)

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors of texts: the text, the word's place in the index and the value of each entry that is not 0."""
        text, words, counts = distinct_words(texts)
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        text, at = text[known], at[known]
        values = np.log1p(counts[known]) * self.weights[at]
        return text, at, values / np.sqrt(np.bincount(text, values**2, len(texts)))[text]

    def nearest(self, texts: pa.Array, k: int = NEAREST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, rows and cosines of the k most similar examples; none for a text without a known word.

        Cosines are exact to single precision; the smaller row wins a tie.
        """
        column, common_values = self.blocks[:2]
        for start in range(0, len(texts), TEXTS):
            part = texts.slice(start, TEXTS)
            text, words, values = self.vectors(part)
            often = column[words] >= 0
            known = np.zeros((len(part), len(common_values)), np.float32)
            known[text[often], column[words[often]]] = values[often]
            similar = known @ common_values
            seen = np.bincount(text, minlength=len(part))
            text, words, values = text[~often], words[~often], values[~often]
            cuts = np.searchsorted(text, np.arange(len(part) + 1)).tolist()
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                yield self._nearest(similar[i], words[a:b], values[a:b], k) if seen[i] else (
                    np.zeros(0, np.int64), np.zeros(0))

    def _nearest(self, common: np.ndarray, words: np.ndarray, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best examples, given their similarity by common words and the text's other words."""
        held = self.blocks
        value, part = spread(values, held.parts[words], held.parts[words + 1])
        block = held.block[part]
        bounds = np.maximum.reduceat(common, np.arange(0, len(common), BLOCK)) + np.bincount(
            block, value * held.largest[part], -(-len(common) // BLOCK))
        order = np.argsort(-bounds, kind="stable")
        rows, similar = np.zeros(0, np.int64), np.zeros(0)
        start, size = 0, 8
        while start < len(order):
            opened = order[start:start + size]
            if len(rows) == k:
                opened = opened[bounds[opened] >= similar[-1] - 1e-6]
                if len(opened) == 0:
                    break
            inside = np.zeros(len(order), bool)
            inside[opened] = True
            chosen = np.flatnonzero(inside[block])
            weight, posting = spread(value[chosen], held.first[part[chosen]], held.first[part[chosen] + 1])
            cosines = common + np.bincount(held.rows[posting], weight * held.values[posting], len(common))
            own = np.flatnonzero(np.repeat(inside, BLOCK)[:len(common)])
            rows, similar = np.concatenate([rows, own]), np.concatenate([similar, cosines[own]])
            if len(rows) > k:  # most rows are far below the k-th
                near = similar >= np.partition(similar, -k)[-k] - 1e-6
                rows, similar = rows[near], similar[near]
            best = np.lexsort((rows, -np.round(similar, 6)))[:k]
            rows, similar = rows[best], similar[best]
            start, size = start + size, size * 8
        return rows, similar


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's distinct words: the text's index, the word's hash and how often it occurs there."""
    words, first = word_hashes(texts, lower=True, plain=True)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((words, text))
    text, words = text[order], words[order]
    new = np.ones(len(words), bool)
    new[1:] = (text[1:] != text[:-1]) | (words[1:] != words[:-1])
    starts = np.flatnonzero(new)
    return text[starts], words[starts], np.diff(np.append(starts, len(words)))


def _example_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            text, words, counts = distinct_words(part.column("text"))
            cuts = np.searchsorted(text, np.arange(part.num_rows + 1)).tolist()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic").cast(pa.int32()),
                 *(pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                   for x in (words, counts.astype(np.int32)))], ["doc_id", "toxic", "words", "counts"])


def build_index(labelled: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """Index about ``examples`` rows of doc_id, text and toxic (0 or 1) by all their words."""
    rows = about(labelled.where("toxic is not null"), examples).select("doc_id", "toxic", "text")
    # The driver holds every example's words at once, hence narrow types and few copies.
    table = rows.mapInArrow(_example_words, "doc_id long, toxic int, words binary, counts binary").toArrow()
    ids, toxic = table["doc_id"].to_numpy(), table["toxic"].to_numpy().astype(np.int64)
    rate = (toxic.sum() + 0.5) / (len(ids) + 1)
    size = pc.binary_length(table["words"]).to_numpy().astype(np.int64) // 8
    ids, toxic, size = ids[size > 0], toxic[size > 0], size[size > 0]
    hashes, counts = (np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_py(), kind) for x in table[name])])
                      for name, kind in (("words", np.uint64), ("counts", np.int32)))
    del table
    words, word = np.unique(hashes, return_inverse=True)
    del hashes
    word, row = word.astype(np.int32), np.repeat(np.arange(len(ids), dtype=np.int32), size)

    # Chi-square of the two-by-two table: has the word or not, is toxic or not.
    total, bad = float(len(ids)), float(toxic.sum())
    n, t = np.bincount(word, minlength=len(words)).astype(float), np.bincount(word, toxic[row], len(words))
    scale = n * (total - n) * bad * (total - bad)
    evidence = np.where(scale > 0, total * (t * (total - bad) - (n - t) * bad)**2 / np.maximum(scale, 1), 0)
    weights = (np.log((total + 1) / (n + 1)) + 1) * np.sqrt(1 + evidence)
    values = np.log1p(counts, dtype=np.float32) * weights.astype(np.float32)[word]
    values /= np.sqrt(np.bincount(row, values**2, len(ids))).astype(np.float32)[row]

    # Examples with the same label and most frequent word (hence language) share a block, which keeps its bounds tight.
    starts = np.cumsum(size) - size
    main = np.maximum.reduceat((counts.astype(np.int64) << 32) | word, starts) & 0xFFFFFFFF if len(ids) else starts
    del counts
    order = np.lexsort((ids, main, toxic))
    place = np.empty(len(ids), np.int32)
    place[order] = np.arange(len(ids))
    row = place[row]
    by_word = np.argsort(word.astype(np.int64) * len(ids) + row)
    word, row, values = word[by_word], row[by_word], values[by_word]
    del by_word
    return ExampleIndex(words, weights, np.searchsorted(word, np.arange(len(words) + 1, dtype=np.int32)),
                        row.astype(np.min_scalar_type(len(ids))), values, ids[order], toxic[order], float(rate))


def score_toxicity(documents: DataFrame, index: ExampleIndex, threshold: float = 0.7) -> DataFrame:
    """doc_id, score, predicted and evidence (the nearest examples' ids and cosines) of every document.

    Reads doc_id and text.  A text without any word of the examples, such as an
    empty or null one, has no neighbours; its score is the examples' share of toxic ones.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())]))
        for batch in batches:
            for part in slices(batch, "text"):
                scores, shown = [], []
                for rows, similar in index.nearest(part.column("text")):
                    if len(rows) == 0:
                        scores.append(index.toxic_rate)
                        shown.append([])
                        continue
                    # Each label's votes count by its share of the examples: harmless ones are many.
                    weight = 1 / (1.05 - np.minimum(similar, 1.0))
                    bad = weight @ index.toxic[rows] * (1 - index.toxic_rate)
                    good = weight @ (1 - index.toxic[rows]) * index.toxic_rate
                    scores.append(float(bad / (bad + good)))
                    shown.append([{"doc_id": int(index.ids[r]), "cosine": float(s)} for r, s in zip(rows[:3], similar)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores, pa.float64()),
                     pa.array([int(s >= threshold) for s in scores], pa.int32()), pa.array(shown, evidence)],
                    ["doc_id", "score", "predicted", "evidence"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, predicted int, evidence array<struct<doc_id:long,cosine:double>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by examples that leave out the held-out third."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    examples = materialize(about(labels.where("toxic is not null").select("doc_id", "toxic"), EXAMPLES), "examples")
    index = build_index(documents.select("doc_id", "text").join(examples, "doc_id"))
    scored = score_toxicity(documents, index)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted", "evidence")
