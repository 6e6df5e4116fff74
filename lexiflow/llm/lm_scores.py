"""Language-model scores of documents, from a two-word model with stupid backoff.

The model is the corpus itself, as tables: how often each word occurs, and how
often each pair of neighbouring words.  A word after its predecessor scores
``pair count / predecessor count`` if other documents have the pair, and
``BACKOFF * word count / all words`` if not.  The counts are partitioned by pair
and joined to each document's own pairs; the logarithms are summed per document.

A document's own occurrences of a pair do not count in its favour, so a text that
exists once is judged by the rest of the corpus, and a copied text by its copies.

Every word has a negative 64-bit code; the most frequent ones get small positive
numbers instead, which makes most rows short.  Pairs of the very most frequent
words are counted beforehand and looked up within the tasks.  So no pair that is
shuffled occurs more often than the word ranked ``COMMON`` does, and no task gets
an overfull group.  The scores do not depend on either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.llm.words import slices, word_hashes
from lexiflow.session import materialize
from lexiflow.sources.tables import read_table

NUMBERED = 262_143
COMMON = 1023
BACKOFF = 0.4
HELD_KEYS = 1 << 21


def _distinct(*keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct combinations of the keys, and how often each occurs."""
    order = np.lexsort(keys)
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    starts = np.flatnonzero(new)
    return [k[starts] for k in keys], np.diff(np.append(starts, len(order)))


def _codes(texts: pa.Array, numbered: pd.Index | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number if it has one, else its code, and the index of each text's first word."""
    words, first = word_hashes(texts, lower=True)
    codes = words.view(np.int64) | np.int64(-1 << 63)
    if numbered is not None:
        number = numbered.get_indexer(codes)
        codes = np.where(number >= 0, number + 1, codes)
    return codes, first


def _pairs(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring words of each text, and the text's index."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[1:] == text[:-1]
    return codes[:-1][inside], codes[1:][inside], text[1:][inside]


def _counted(parts: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each key, added up over as much text as HELD_KEYS allows before they leave the task."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= HELD_KEYS:
            keys, n = _distinct(*map(np.concatenate, zip(*held)))
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(n)], [*names, "times"])
            held, size = [], 0
    if held:
        keys, n = _distinct(*map(np.concatenate, zip(*held)))
        yield pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(n)], [*names, "times"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _counted((_codes(part.column("text"))[:1] for batch in batches for part in slices(batch, "text")), ["word"])


def _count_common_pairs(common: np.ndarray):
    """Occurrences of neighbouring ``common`` words; the pair (a, b) of their numbers is a * (len(common) + 1) + b."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered, side = pd.Index(common), len(common) + 1
        times = np.zeros(side * side, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                a, b, _ = _pairs(*_codes(part.column("text"), numbered))
                near = (a > 0) & (b > 0)
                times += np.bincount(a[near] * side + b[near], minlength=len(times))
        found = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times[found])], ["pair", "times"])
    return count


def _document_rows(known: np.ndarray, logs: np.ndarray, common: np.ndarray, side: int, lone: float):
    """Each document's distinct pairs, its words without a number, and one row for itself.

    A pair of numbered words is one number, (a * (len(known) + 1) + b, 0), any
    other pair (a, b), a word (0, b).  The document's own row has its word count and, as ``base``, the part
    of its score that needs no other row: ``logs`` holds the logarithms of the
    numbered words' counts, ``common`` the counts of pairs of the first ``side``.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = pd.Index(known)
        for batch in batches:
            for part in slices(batch, "text"):
                codes, first = _codes(part.column("text"), numbered)
                ids, length = part.column("doc_id"), np.diff(first)
                owner = np.repeat(np.arange(len(ids)), length)
                (a, b, text), n = _distinct(*_pairs(codes, first))
                near = (a > 0) & (a < side) & (b > 0) & (b < side)
                times = common[np.where(near, a * side + b, 0)]
                seen = times > n
                gain = n[seen] * (np.log(times[seen] - n[seen]) - logs[a[seen]] - logs[b[seen]] - lone)
                rare = codes < 0
                base = (length * lone + np.bincount(owner, logs[np.where(rare, 0, codes)], len(ids))
                        + np.bincount(text[seen], gain, len(ids)))
                a, b, text, n = a[~near], b[~near], text[~near], n[~near]
                short = (a > 0) & (b > 0)
                a, b = np.where(short, a * len(logs) + b, a), np.where(short, 0, b)
                (word, holder), m = _distinct(codes[rare], owner[rare])
                # A document's own row meets no other; its id spreads such rows over the partitions.
                spread = pc.fill_null(ids, 0).to_numpy() & np.int64((1 << 63) - 1)
                # In this order of columns, shuffled rows compress best.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([n, m, length])),
                     pa.array(np.concatenate([a, np.zeros(len(word) + len(ids), np.int64)])),
                     pa.array(np.concatenate([b, word, spread])),
                     pa.concat_arrays([ids.take(pa.array(np.concatenate([text, holder]))), ids]),
                     pa.concat_arrays([pa.nulls(len(a) + len(word), pa.float64()), pa.array(base)])],
                    ["n", "a", "b", "doc_id", "base"])
    return explode


def score_documents(documents: DataFrame, numbered: int = NUMBERED) -> DataFrame:
    """doc_id, n_words, log_score (sum of natural logarithms), mean_log_score and perplexity of every document.

    Needs doc_id (unique) and text.  Words are runs of other characters than
    white space, with A-Z folded; every word and pair of the corpus counts.
    ``numbered`` words are looked up within the tasks.  A text without words has
    log_score 0 and no mean or perplexity.
    """
    docs = documents.select("doc_id", "text")
    words = materialize(docs.select("text").mapInArrow(_count_words, "word long, times long").groupBy("word").agg(
        F.sum("times").alias("times")), "word-counts")
    everything = max(words.agg(F.sum("times")).first()[0] or 0, 1)
    top = words.orderBy(F.desc("times"), "word").limit(numbered).toPandas()
    known, lone = top["word"].to_numpy(np.int64), float(np.log(BACKOFF / everything))
    logs = np.append(0.0, np.log(top["times"].to_numpy(np.int64)))
    side = min(COMMON, len(known)) + 1
    pairs = docs.select("text").mapInArrow(_count_common_pairs(known[:side - 1]), "pair long, times long").groupBy(
        "pair").agg(F.sum("times").alias("times")).toPandas()
    common = np.zeros(side * side, np.int64)
    common[pairs["pair"].to_numpy(np.int64)] = pairs["times"].to_numpy(np.int64)

    # The documents' pairs are shuffled once: a pair's rows meet in one partition, and their total is its count.
    own = docs.mapInArrow(_document_rows(known, logs, common, side, lone),
                          "n long, a long, b long, doc_id long, base double")
    counted = materialize(own.withColumn("times", F.sum("n").over(Window.partitionBy("a", "b"))).where(
        (F.col("a") == 0) | (F.col("times") > F.col("n"))), "shared-pairs")
    alone, short = F.col("a") == 0, F.col("b") == 0
    one = F.when(alone, 0).when(short, F.floor(F.col("a") / len(logs))).otherwise(F.col("a"))
    two = F.when(alone, 0).when(short, F.col("a") % len(logs)).otherwise(F.col("b"))
    sides = counted.select("doc_id", "n", "base", "times", alone.alias("alone"), one.alias("one"), two.alias("two"))

    frequent = documents.sparkSession.createDataFrame(
        pd.DataFrame({"word": np.arange(1, len(known) + 1), "log": logs[1:]}), "word long, log double")
    for side_name in ("one", "two"):
        sides = sides.join(F.broadcast(frequent.select(F.col("word").alias(side_name), F.col("log").alias(f"log_{side_name}"))),
                           side_name, "left")
    gain = F.when(F.col("base").isNotNull(), F.col("base")).when(F.col("alone"), F.col("n") * F.log("times")).otherwise(
        F.col("n") * (F.log(F.col("times") - F.col("n")) - lone
                      - F.coalesce("log_one", F.lit(0.0)) - F.coalesce("log_two", F.lit(0.0))))
    local = sides.select("doc_id", F.when(F.col("base").isNotNull(), F.col("n")).alias("n_words"), gain.alias("gain"))
    # Words without a number have their counts in the table of words only.
    rare = counted.where((F.col("a") < 0) | (F.col("a") > 0) & (F.col("b") < 0)).select(
        "doc_id", "n", F.explode(F.filter(F.array("a", "b"), lambda word: word < 0)).alias("word")).join(words, "word").select(
        "doc_id", F.lit(None).cast("long").alias("n_words"), (-F.col("n") * F.log("times")).alias("gain"))
    scored = local.unionByName(rare).groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.sum("gain").alias("log_score"))
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scored.select("doc_id", "n_words", "log_score", mean.alias("mean_log_score"),
                         F.exp(-mean).alias("perplexity"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents against the whole corpus."""
    return score_documents(read_table(spark, data_dir, "documents"))
