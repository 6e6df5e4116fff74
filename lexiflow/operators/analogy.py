"""Word-analogy evaluation: relation pairs, questions, targets and accuracy.

A relation file holds ``source target`` lines.  Every ordered pair of
different lines (i, j) of one file is a question ``a : b :: c : d`` with
``a, b`` from line i and ``c, d`` from line j, answered by searching the
vocabulary for the word closest (cosine) to ``b - a + c``.

Three accuracy variants exist: top-1 over all questions counting missing
words as wrong (``exclude`` a, b, c as answers), accuracy at k with a, b, c
excluded, and accuracy at k with a, b, c kept as candidates; the last two
leave out questions whose a, b or c has no vector.  A ``d`` without a vector
is simply never found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions import text as T
from lexiflow.functions import vectors as V
from lexiflow.operators import analogy_search
from lexiflow.operators.embeddings import lookup_vectors
from lexiflow.operators.neighbors import cosine_top_k
from lexiflow.operators.ranking import row_positions, shift_bucket

QUESTION_KEY = ["relation", "i", "j"]
# Lines per block of the pairing self-join; a relation larger than this is
# split so that no task pairs more than BLOCK x BLOCK lines.
PAIR_BLOCK = 1024


def relation_pairs(lines: DataFrame, top_level_only: bool = True) -> DataFrame:
    """``relation, pair_idx, source, target, line_no`` from raw relation-file lines.

    Files must end in '.txt' (and sit at the top level unless
    ``top_level_only`` is False).  A line is trimmed, lower-cased and split on
    white space; only two-token lines are kept.  ``pair_idx`` numbers the kept
    lines of a file from 0 in line order.
    """
    keep = F.col("file_path").endswith(".txt")
    if top_level_only:
        keep = keep & ~F.col("file_path").contains("/")
    tokens = T.tokenize(F.lower(F.col("line")))
    kept = (lines.where(keep).select(F.col("file_path").alias("relation"), "line_no", "line_id",
                                     tokens.alias("_t"))
            .where(F.size("_t") == 2)
            .select("relation", "line_no", "line_id", F.col("_t")[0].alias("source"),
                    F.col("_t")[1].alias("target")))
    numbered = row_positions(kept, [F.col("line_no"), F.col("line_id")],
                             shift_bucket(F.col("line_no"), 12), partition_by=["relation"],
                             name="pair_idx")
    return numbered.select("relation", "pair_idx", "source", "target", F.col("line_no").cast("int"))


def _blocked(pairs: DataFrame, block: int) -> DataFrame:
    sizes = pairs.groupBy("relation").agg(F.count(F.lit(1)).alias("_n"))
    # one row per relation file
    with_n = pairs.join(sizes, "relation")
    return with_n.withColumn("_nb", F.expr(f"cast((_n + {block - 1}) div {block} as int)"))


def question_pairs(pairs: DataFrame, left_cols: Sequence, right_cols: Sequence,
                   block: int = PAIR_BLOCK) -> DataFrame:
    """Every ordered pair (i, j), i != j, of lines of the same relation.

    Lines are grouped in blocks of ``block``; each (left block, right block)
    pair of a relation meets in its own join partition, so a huge relation
    is spread over many tasks instead of one.
    """
    b = _blocked(pairs, block)
    left = b.select("relation", F.col("pair_idx").alias("i"), *left_cols,
                    F.expr(f"cast(pair_idx div {block} as int)").alias("_lb"),
                    F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_rb"))
    right = b.select("relation", F.col("pair_idx").alias("j"), *right_cols,
                     F.expr(f"cast(pair_idx div {block} as int)").alias("_rb"),
                     F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_lb"))
    return (left.join(right, ["relation", "_lb", "_rb"]).where(F.col("i") != F.col("j"))
            .drop("_lb", "_rb"))


def questions(pairs: DataFrame) -> DataFrame:
    """``relation, i, j, a, b, c, d``: n(n-1) questions per relation of n lines."""
    q = question_pairs(pairs, [F.col("source").alias("a"), F.col("target").alias("b")],
                       [F.col("source").alias("c"), F.col("target").alias("d")])
    return q.select("relation", "i", "j", "a", "b", "c", "d")


def line_vectors(pairs: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """Relation lines with index and vector of their source (s_idx, s_vec) and target (t_idx, t_vec), null if unknown."""
    s = lookup_vectors(pairs, "source", vocab, vocab_size, "s", "left")
    return lookup_vectors(s, "target", vocab, vocab_size, "t", "left")


def targets(pairs: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """In-vocabulary questions with ``target = b - a + c`` (double precision).

    Vectors are looked up once per relation line, before the pairing join;
    the left line carries ``b - a`` and the right line ``c``.
    Columns: relation, i, j, a, b, c, d, a_idx, b_idx, c_idx, target.
    """
    lv = line_vectors(pairs, vocab, vocab_size)
    delta = F.when(F.col("s_vec").isNotNull() & F.col("t_vec").isNotNull(),
                   F.zip_with("t_vec", "s_vec", lambda x, y: x.cast("double") - y.cast("double")))
    q = question_pairs(
        lv.where(F.col("s_idx").isNotNull()),
        [F.col("source").alias("a"), F.col("target").alias("b"), F.col("s_idx").alias("a_idx"),
         F.col("t_idx").alias("b_idx"), delta.alias("_delta")],
        [F.col("source").alias("c"), F.col("target").alias("d"), F.col("s_idx").alias("c_idx"),
         F.col("s_vec").alias("_cvec")])
    q = q.where(F.col("b_idx").isNotNull() & F.col("c_idx").isNotNull())
    return q.select("relation", "i", "j", "a", "b", "c", "d", "a_idx", "b_idx", "c_idx",
                    F.zip_with("_delta", "_cvec", lambda x, y: x + y.cast("double")).alias("target"))


def question_totals(lines: DataFrame) -> DataFrame:
    """``relation, total``: questions whose a, b and c have vectors, counted from the lines of ``line_vectors``.

    Each line with both words asks about every other line with a known source.
    """
    full, source = F.count_if(F.col("s_idx").isNotNull() & F.col("t_idx").isNotNull()), F.count("s_idx")
    return lines.groupBy("relation").agg((full * F.greatest(source - 1, F.lit(0))).cast("long").alias("total"))


def hits_at_k(ranks: DataFrame, ks: Sequence[int] = (1, 3, 5), group: Sequence[str] = ()) -> DataFrame:
    """``*group, k, correct`` from the ranks of right answers: how many are within the first k."""
    per_k = ranks.select(*group, "rank", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
    return per_k.groupBy(*group, "k").agg(F.count_if(F.col("rank") <= F.col("k")).alias("correct"))


def accuracy_at_k(lines: DataFrame, vocab: DataFrame, vocab_size: int, exclude_inputs: bool,
                  ks: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """``k, correct, total, accuracy`` over the questions of ``lines`` (from ``line_vectors``); 0.0 when there is none."""
    return accuracy_of_ranks(lines, analogy_search.answer_ranks(lines, vocab, vocab_size, max(ks), exclude_inputs), ks)


def accuracy_of_ranks(lines: DataFrame, ranks: DataFrame, ks: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """``accuracy_at_k`` from the ranks of the right answers that are among the first ``max(ks)``."""
    total = question_totals(lines).agg(F.sum("total")).first()[0] or 0
    want = lines.sparkSession.createDataFrame([(k,) for k in ks], "k int")
    return (want.join(hits_at_k(ranks, ks), "k", "left")
            .select(F.col("k").cast("int"), F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
                    F.lit(total).cast("long").alias("total"),
                    (F.coalesce("correct", F.lit(0)) / F.lit(total) if total > 0 else F.lit(0.0)).alias("accuracy"))
            .orderBy("k"))


def predictions(all_questions: DataFrame, lines: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """Best answer per question other than a, b and c (NULL when an input is missing or nothing beats -1)."""
    best = (analogy_search.best_words(lines, vocab, vocab_size, 1, exclude_inputs=True).where(F.col("similarity") > -1.0)
            .select(*QUESTION_KEY, F.col("word").alias("prediction"), "similarity"))
    return (all_questions.select(*QUESTION_KEY, "d").join(best, QUESTION_KEY, "left")
            .withColumn("correct", F.coalesce(F.col("prediction") == F.col("d"), F.lit(False))))


def answer(asked: DataFrame, vocab: DataFrame, vocab_size: int, k: int = 5) -> DataFrame:
    """The ``k`` best words for each question 'a is to b as c is to what?'.

    ``asked`` holds question_no (unique), a, b and c; their case does not matter.
    Returns question_no, a, b, c, rank, word, similarity.  A question with a
    missing or unknown word has one row with rank 1 and no word.
    """
    asked = asked.select("question_no", *[F.lower(w).alias(w) for w in ("a", "b", "c")])
    found = asked
    for w in ("a", "b", "c"):
        found = lookup_vectors(found, w, vocab, vocab_size, f"_{w}")
    step = F.zip_with("_b_vec", "_a_vec", lambda x, y: x.cast("double") - y.cast("double"))
    t = found.select("question_no", F.zip_with(step, "_c_vec", lambda x, y: x + y.cast("double")).alias("target"),
                     F.array("_a_idx", "_b_idx", "_c_idx").cast("array<long>").alias("_excl"))
    top = cosine_top_k(t, vocab, k, key_cols=["question_no"], query_vec="target", cand_id="word_idx",
                       cand_vec="vector", cand_name="word", exclude_col="_excl", n_candidates=vocab_size)
    return asked.join(top, "question_no", "left").select(
        "question_no", "a", "b", "c", F.coalesce("rank", F.lit(1)).cast("int").alias("rank"),
        F.col("neighbor").alias("word"), "similarity")


def relation_difficulty(pairs: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """``relation, n_questions, n_ranked, mean_rank`` of the right answer among all words."""
    known = line_vectors(pairs, vocab, vocab_size)
    sizes = pairs.groupBy("relation").agg(F.count(F.lit(1)).alias("n"))
    return sizes.join(analogy_search.mean_answer_ranks(known, vocab, vocab_size), "relation", "left").select(
        "relation", (F.col("n") * (F.col("n") - 1)).cast("long").alias("n_questions"),
        F.coalesce("n_ranked", F.lit(0)).cast("long").alias("n_ranked"), "mean_rank")


def oov_words(pairs: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """``word, n_lines, n_questions_skipped`` for relation words without a vector.

    Counted per relation without building the questions: with n lines, L
    lines holding the word and M lines having it as source (M within L), the
    questions using it as a, b or c number ``L (n - 1) + M (n - L)``.
    """
    sizes = pairs.groupBy("relation").agg(F.count(F.lit(1)).alias("n"))
    per_line = pairs.select("relation", "pair_idx", "source",
                            F.explode(F.array_distinct(F.array("source", "target"))).alias("word"))
    missing = per_line.join(vocab.select("word"), "word", "left_anti")
    per_rel = missing.groupBy("relation", "word").agg(
        F.count(F.lit(1)).alias("L"), F.count_if(F.col("source") == F.col("word")).alias("M"))
    joined = per_rel.join(sizes, "relation")
    skipped = F.col("L") * (F.col("n") - 1) + F.col("M") * (F.col("n") - F.col("L"))
    return joined.groupBy("word").agg(F.sum("L").cast("long").alias("n_lines"),
                                      F.sum(skipped).cast("long").alias("n_questions_skipped"))


def pair_cosines(pairs: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """Cosine of source and target of every relation line with both words in the vocabulary."""
    lv = line_vectors(pairs, vocab, vocab_size).where(F.col("s_idx").isNotNull() & F.col("t_idx").isNotNull())
    return lv.select("relation", F.col("pair_idx").cast("long"), "source", "target",
                     V.cosine(F.col("s_vec"), F.col("t_vec")).alias("cosine"))


def relation_coverage(pairs: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """Per relation: lines, lines fully in the vocabulary, questions and answerable questions.

    With n lines, F lines whose two words have vectors and S lines whose
    source has one (F within S): n(n-1) questions, F(S-1) with a, b and c in
    the vocabulary, F(F-1) with d as well.  Counted per line, without
    building the questions.
    """
    lv = line_vectors(pairs, vocab, vocab_size)
    per = lv.groupBy("relation").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("s_idx").isNotNull() & F.col("t_idx").isNotNull()).alias("n_full"),
        F.count_if(F.col("s_idx").isNotNull()).alias("n_source"))
    n, full, src = F.col("n_lines"), F.col("n_full"), F.col("n_source")
    return per.select("relation", n.cast("long").alias("n_lines"), full.cast("long").alias("n_lines_in_vocabulary"),
                      (n * (n - 1)).cast("long").alias("n_questions"),
                      F.when(full > 0, full * (src - 1)).otherwise(0).cast("long").alias("n_answerable"),
                      (full * (full - 1)).cast("long").alias("n_answer_in_vocabulary"))
