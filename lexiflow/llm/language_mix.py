"""Which languages a document is written in, and in what proportions.

Each language is a distribution over byte trigrams, learned from labelled
documents.  A document is taken for a mixture of languages; expectation
maximisation finds the proportions under which its trigrams are likeliest.  A
further language always raises the likelihood a little, so a larger set of
languages is accepted only if the gain exceeds a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.samples import about, fold
from lexiflow.llm.words import slices, utf8_bytes
from lexiflow.sources.tables import read_table

BUCKETS = 1 << 14
LEARNED_DOCUMENTS = 4000  # for each language
PENALTY = 3.0  # times half the logarithm of the length: trigrams overlap, so they say less than they seem to
UNKNOWN = "und"


def letters(text: str) -> Column:
    """The text with symbols, digits and spaces beyond ASCII blanked; null if it has no letter."""
    return F.when(F.col(text).rlike(r"\p{L}"), F.regexp_replace(text, r"[^\p{L}\p{M}\x00-\x7F]+", " "))


def trigram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its trigrams' buckets and how often each occurs.

    A-Z is folded, and everything in ASCII that is no letter counts as a space (``letters`` does
    the same for other characters).  Trigrams of spaces only are left out.
    """
    data, bounds = utf8_bytes(texts)
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    # A space stands before, between and after the texts: no trigram reaches into a neighbour.
    bounds = bounds + np.arange(1, len(bounds) + 1)
    letters = np.full(bounds[-1], 32, np.uint32)
    letters[np.arange(len(data)) + np.repeat(np.arange(1, len(bounds)), np.diff(bounds) - 1)] = table[data]
    grams = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    buckets = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int64)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = slice(a - 1, b - 2)  # one trigram around each byte
        counts = np.bincount(buckets[own][grams[own] != 0x202020], minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield found, counts[found]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batch, "text"):
            for lang, (found, n) in zip(part.column("lang").to_pylist(), trigram_counts(part.column("text"))):
                np.add.at(totals.setdefault(lang, np.zeros(BUCKETS, np.int64)), found, n)
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts[found])],
                ["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame, documents: int = LEARNED_DOCUMENTS) -> pd.DataFrame:
    """Trigram probabilities, one column per language, from about ``documents`` texts of each.

    Needs text, lang (null: not used) and doc_id.
    """
    rows = about(labelled.where("lang is not null").select("doc_id", "lang", "text"), documents, by="lang")
    counts = (rows.select("lang", letters("text").alias("text")).mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = counts.pivot_table(index="bucket", columns="lang", values="n", aggfunc="sum")
    table = table.reindex(range(BUCKETS)).fillna(0.0) + 0.5
    return table / table.sum()


def proportions(chances: np.ndarray, n: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Language proportions of a text by expectation maximisation, and the log-likelihood they reach.

    ``chances`` has a row for each distinct trigram and a column for each language.
    """
    share = np.full(chances.shape[1], 1 / chances.shape[1])
    total = n.sum()
    if len(share) > 1:
        for _ in range(rounds):
            joint = chances * share
            new = (n / joint.sum(axis=1)) @ joint / total
            settled = np.abs(new - share).max() < 1e-3
            share = new
            if settled:
                break
    return share, float(n @ np.log(chances @ share))


def choose_languages(chances: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns of the accepted languages, the largest proportion first, and those proportions."""
    everything, _ = proportions(chances, n)
    order = np.argsort(-everything, kind="stable")
    penalty = PENALTY * np.log(n.sum() + 1) / 2
    best, (share, reached) = order[:1], proportions(chances[:, order[:1]], n)
    for size in range(2, len(order) + 1):
        larger, likelihood = proportions(chances[:, order[:size]], n)
        if likelihood - reached <= penalty:
            break
        best, share, reached = order[:size], larger, likelihood
    ranked = np.argsort(-share, kind="stable")
    return best[ranked], share[ranked]


def language_of(model: pd.DataFrame):
    """A column function: the ``letters`` of a text to lang_pred, score and mixture."""
    names, chances = [str(c) for c in model.columns], model.to_numpy()
    mixtures = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def identify(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            for buckets, n in trigram_counts(part.column("text")):
                chosen, share = choose_languages(chances[buckets], n) if len(n) and names else ((), ())
                found.append([{"lang": names[k], "share": min(1.0, float(s))} for k, s in zip(chosen, share)])
        return pa.StructArray.from_arrays(
            [pa.array([f[0]["lang"] if f else UNKNOWN for f in found], pa.string()),
             pa.array([f[0]["share"] if f else 0.0 for f in found], pa.float64()), pa.array(found, mixtures)],
            ["lang_pred", "score", "mixture"])

    return F.arrow_udf(identify, "lang_pred string, score double, mixture array<struct<lang:string,share:double>>")


def identify_languages(documents: DataFrame, model: pd.DataFrame) -> DataFrame:
    """Add lang_pred, score and mixture (the accepted languages with their proportions) to every row.

    Reads ``text`` only; columns that already have one of these names are
    replaced.  ``score`` is the first language's proportion.  A null text or one
    without a letter is ``und`` with score 0 and an empty mixture, as is every
    text if the model knows no language.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score", "mixture")]
    found = documents.select(*kept, language_of(model)(letters("text")).alias("_found"))
    return found.select(*kept, "_found.lang_pred", "_found.score", "_found.mixture")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = fold("doc_id", 4) == 2
    model = learn_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language can be told, unchanged; the languages are learned from ``lang``.

    Only texts without a letter go.  If no row has a ``lang``, no language is
    known and every text with a letter stays.
    """
    model = learn_languages(documents)
    if model.empty:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    return documents.where(language_of(model)(letters("text"))["score"] > 0)
