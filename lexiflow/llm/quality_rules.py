"""Quality rules: how far a text's characters and common words are from its language's.

The reference of a language is made of all documents that carry it: the shares
of character classes, and the shares of its most frequent words with one bin for
all other words.  A document is compared with its language's reference by the
Jensen-Shannon distance (0: same shares, 1: nothing in common).  Short texts have
ragged histograms, so they are compared only from a minimum length on.  Shouting,
symbol litter, tables and word lists stand out; unusual topics do not.

All of it is column expressions, joins and groupings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.session import materialize
from lexiflow.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
SIGNS = r"[!-/:-@\[-`{-~]"  # ASCII punctuation, symbols included
COMMON_WORDS = 40  # a language's most frequent words
TRACKED_WORDS = 8192  # counters of the frequent-word sketch: any word above 1/2000 of a language is found
LEAST_WORDS = 50
LEAST_CHARACTERS = 200
MOST_CHARACTER_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.45
CLASSES = ("letters", "capitals", "digits", "symbols", "marks", "spaces")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES + "+"), "")


def _divergence(p: Column, q: Column) -> Column:
    """A bin's part of the Jensen-Shannon divergence (base 2)."""
    middle = (p + q) / 2
    part = lambda x: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
    return (part(p) + part(q)) / 2


def common_words(documents: DataFrame) -> DataFrame:
    """(lang, word): the COMMON_WORDS most frequent words of each language, from all its documents."""
    words = documents.select("lang", F.explode(_words(F.col("text"))).alias("word"))
    top = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, {TRACKED_WORDS})").alias("top"))
    return materialize(top.select("lang", F.explode("top.item").alias("word")), "common-words")


def text_measures(documents: DataFrame, common: list[str]) -> DataFrame:
    """doc_id, lang, the counts that need one document only, and how often it has each of the ``common`` words."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "lang", text.alias("text"), _words(text).alias("words"))
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1))),
        lambda i: F.xxhash64(F.element_at("words", i), F.element_at("words", i + 1), F.element_at("words", i + 2))))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    rows = rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), F.length("text").cast("long").alias("length"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), count(SYMBOLS).alias("symbols"),
        count("[A-Z]").alias("capitals"), count("[0-9]").alias("digits"), count(SIGNS).alias("signs"),
        lines.alias("lines"), windows.alias("windows"),
        F.sort_array(F.filter("words", lambda w: w.isin(common))).alias("common"))
    # Few texts repeat a window; only those pay for finding out where.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda hash, at: F.struct(hash.alias("hash"), at.alias("at")))))
    rows = rows.withColumn("placed", placed).withColumn("kinds", F.array_distinct("common"))
    # Equal windows are neighbours now; get(i) is null beyond either end.
    repeated = F.filter("placed", lambda x, i: F.coalesce(F.get("placed", i + 1)["hash"] == x["hash"], F.lit(False))
                        | (F.when(i > 0, F.get("placed", i - 1)["hash"]) == x["hash"]))
    rows = rows.withColumn("repeated", F.sort_array(F.transform(repeated, lambda x: x["at"]))).withColumn(
        "starts", F.transform("kinds", lambda word: F.array_position("common", word)))
    covered = F.aggregate("repeated", F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")), lambda s, at: F.struct(
        at.alias("last"), (s["n"] + F.least(at - s["last"], F.lit(3))).alias("n")))["n"]
    following = lambda i: F.coalesce(F.get("starts", i + 1), F.size("common") + 1)
    return rows.select(
        "doc_id", "lang", "n_words", "word_chars", F.col("symbols").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "capitals", "digits", "symbols", "length",
        (F.col("length") - F.col("word_chars")).alias("spaces"), (F.col("signs") - F.col("symbols")).alias("marks"),
        (F.col("word_chars") - F.col("signs") - F.col("capitals") - F.col("digits")).alias("letters"),
        F.transform("kinds", lambda word, i: F.struct(
            word.alias("word"), (following(i) - F.get("starts", i)).alias("n"))).alias("common"))


def _character_distance(measures: DataFrame) -> DataFrame:
    totals = measures.groupBy("lang").agg(*[F.sum(c).alias(f"all_{c}") for c in (*CLASSES, "length")])
    part = [_divergence(F.col(c) / F.greatest("length", F.lit(1)), F.col(f"all_{c}") / F.greatest("all_length", F.lit(1)))
            for c in CLASSES]
    return (measures.join(totals.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))
            .withColumn("character_distance", F.sqrt(F.greatest(sum(part[1:], part[0]), F.lit(0.0))))
            .drop("of", *totals.columns[1:]))


def _word_distance(measures: DataFrame, common: DataFrame) -> DataFrame:
    """(doc_id, word_distance) for documents with a word that is common in their language."""
    common = common.toDF("of", "common_word")
    counts = measures.select("doc_id", "lang", "n_words", F.inline("common")).join(
        common, F.col("lang").eqNullSafe(F.col("of")) & (F.col("word") == F.col("common_word"))).drop("of", "common_word")
    totals = measures.groupBy(F.col("lang").alias("of")).agg(F.sum("n_words").alias("all_words"))
    shares = (counts.groupBy("lang", "word").agg(F.sum("n").alias("all_n"))
              .join(totals, F.col("lang").eqNullSafe(F.col("of")))
              .select("of", F.col("word").alias("common_word"), (F.col("all_n") / F.col("all_words")).alias("q")))
    rest = shares.groupBy(F.col("of").alias("of2")).agg(F.sum("q").alias("all_q"))
    shares = materialize(shares.join(rest, F.col("of").eqNullSafe(F.col("of2"))).drop("of2"), "word-shares")
    # Common words that a document lacks add half their share each, so only those it has need a row.
    p = F.col("n") / F.col("n_words")
    found = counts.join(shares, F.col("lang").eqNullSafe(F.col("of")) & (F.col("word") == F.col("common_word"))).groupBy(
        "doc_id").agg(F.sum(_divergence(p, F.col("q"))).alias("found"), F.sum("q").alias("found_q"),
                      F.sum(p).alias("found_p"), F.first("all_q").alias("all_q"))
    total = (F.col("found") + (F.col("all_q") - F.col("found_q")) / 2
             + _divergence(F.greatest(1 - F.col("found_p"), F.lit(0.0)), F.greatest(1 - F.col("all_q"), F.lit(0.0))))
    return found.select(F.col("doc_id").alias("id"), F.sqrt(F.greatest(total, F.lit(0.0))).alias("word_distance"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Measures, distances and verdict of every document.

    Needs doc_id, text and lang; documents without a lang share a reference.
    ``base_failed``: fewer than 50 words, or more than half of the words lie in
    three-word windows found twice or more.  ``kept`` is false for those, and if
    a distance is above its limit.  Distances are null where the text is too
    short to compare; a text without any common word has word distance 1.
    Rows with equal doc_id count as one text for the word distance.
    """
    common = common_words(documents)
    listed = [r["word"] for r in common.select("word").distinct().collect()]
    measures = materialize(text_measures(documents, listed), "text-measures")
    judged = _character_distance(measures).join(
        _word_distance(measures, common), F.col("doc_id").eqNullSafe(F.col("id")), "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(F.col("length") >= LEAST_CHARACTERS, F.col("character_distance")).alias("character_distance"),
        F.when(F.col("n_words") >= LEAST_WORDS, F.coalesce("word_distance", F.lit(1.0))).alias("word_distance"))
    far = (F.coalesce(F.col("character_distance") > MOST_CHARACTER_DISTANCE, F.lit(False))
           | F.coalesce(F.col("word_distance") > MOST_WORD_DISTANCE, F.lit(False)))
    return judged.select(*judged.columns[:7], (~F.col("base_failed") & ~far).alias("kept"), *judged.columns[7:])


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules over all documents."""
    return judge_quality(read_table(spark, data_dir, "documents"))
