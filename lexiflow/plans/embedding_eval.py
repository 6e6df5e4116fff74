"""Word-embedding evaluation jobs (``word_vectors``, ``word_pairs``,
``analogy_lines``, ``embeddings``).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.functions import vectors as V
from lexiflow.operators import analogy as A
from lexiflow.operators import embeddings as E
from lexiflow.operators import neighbors as N
from lexiflow.operators.analogy_search import answer_ranks, best_words
from lexiflow.operators.vector_index import COPIES, WORTHWHILE, build_index, search_index
from lexiflow.session import materialize, new_run_dir, stable_run_dir
from lexiflow.sources import vector_text
from lexiflow.sources.tables import read_table
from lexiflow.sources.text_files import read_relation_files, read_word_pairs_csv


# ------------------------------------------------------------------ loading

def _lines(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors")


def vocabulary_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Validated, indexed vocabulary (persisted) and its size."""
    lines = _lines(spark, data_dir)
    E.vector_width(lines)
    vocab = E.index_vocabulary(lines).persist(StorageLevel.MEMORY_AND_DISK)
    return vocab, vocab.count()


def load_word_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate widths, merge repeated words (first position, last vector), write the vocabulary."""
    lines = _lines(spark, data_dir)
    E.vector_width(lines)
    target = out_dir or new_run_dir(spark, "load_word_vectors")
    E.index_vocabulary(lines).select("word", "word_idx", "vector").write.parquet(target)
    return spark.read.parquet(target)


def embedding_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words numbered from 0 in first-seen order, with first line and line count."""
    return E.index_vocabulary(_lines(spark, data_dir)).select(
        "word", "word_idx", F.col("first_line_no").cast("long"), F.col("n_lines").cast("long"))


def embedding_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size, line count and the common vector width (fails on ragged vectors)."""
    lines = _lines(spark, data_dir)
    width = E.vector_width(lines)
    return lines.agg(F.countDistinct("word").alias("n_words"), F.count(F.lit(1)).alias("n_lines")).select(
        F.col("n_words").cast("long"), F.col("n_lines").cast("long"), F.lit(width).cast("int").alias("dimension"))


def vector_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated words, zero vectors and capitalised twins of the vector file."""
    return E.quality_issues(_lines(spark, data_dir)).select("word", "issue", F.col("n_lines").cast("long"))


def normalize_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write unit-length copies of the vocabulary vectors."""
    vocab, _ = vocabulary_table(spark, data_dir)
    target = out_dir or new_run_dir(spark, "normalize_vectors")
    E.normalize(vocab).write.parquet(target)
    return spark.read.parquet(target)


# ----------------------------------------------------------------- rated pairs

def word_pairs(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rated pairs, lower-cased, records with a NULL field written to a quarantine."""
    return complete_pairs(read_table(spark, data_dir, "word_pairs"), quarantine_dir)


def complete_pairs(raw: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """The usable records of a table of rated pairs (row_no, word1, word2, score)."""
    bad = F.col("word1").isNull() | F.col("word2").isNull() | F.col("score").isNull()
    if quarantine_dir:
        raw.where(bad).write.parquet(quarantine_dir)
    return raw.where(~bad).select("row_no", F.lower("word1").alias("word1"), F.lower("word2").alias("word2"),
                                  F.col("score").alias("gold"))


def load_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rated pairs and set aside records with a missing field."""
    return word_pairs(spark, data_dir, new_run_dir(spark, "load_word_pairs") + "/quarantine")


def word_pairs_oov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair words without a vector and how many records they cost."""
    vocab, n = vocabulary_table(spark, data_dir)
    return E.oov_pair_words(word_pairs(spark, data_dir), vocab, n).select(
        "word", F.col("n_records").cast("long"))


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model cosine and human rating of each pair found in the vocabulary."""
    vocab, n = vocabulary_table(spark, data_dir)
    return E.pair_similarity(word_pairs(spark, data_dir), vocab, n)


def spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation between model cosines and human ratings."""
    return E.spearman(pair_similarity(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


# ------------------------------------------------------------------ relations

def relations_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word lines of top-level relation files, lower-cased and numbered per file."""
    return A.relation_pairs(read_table(spark, data_dir, "analogy_lines"))


def _pairs(spark, data_dir) -> DataFrame:
    return relations_read(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def analogy_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered pairs of different lines within each relation."""
    return A.questions(_pairs(spark, data_dir))


def load_analogy_questions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the questions of the top-level relation files and write them as a table."""
    target = out_dir or new_run_dir(spark, "load_analogy_questions")
    A.questions(_pairs(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between source and target of every in-vocabulary relation line."""
    vocab, n = vocabulary_table(spark, data_dir)
    return A.pair_cosines(_pairs(spark, data_dir), vocab, n)


def _analogies(spark, data_dir) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Relation pairs, the same with vectors, the vocabulary and its size; all used more than once."""
    vocab, n = vocabulary_table(spark, data_dir)
    pairs = _pairs(spark, data_dir)
    return pairs, A.line_vectors(pairs, vocab, n).persist(StorageLevel.MEMORY_AND_DISK), vocab, n


def analogy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target vector b - a + c of every in-vocabulary question."""
    vocab, n = vocabulary_table(spark, data_dir)
    return A.targets(_pairs(spark, data_dir), vocab, n).select("relation", "i", "j", "target")


def cosine_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five closest vocabulary words per in-vocabulary question, inputs kept."""
    _, lines, vocab, n = _analogies(spark, data_dir)
    return best_words(lines, vocab, n, k, exclude_inputs=False)


def analogy_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best answer other than a, b, c for every question (NULL when none)."""
    pairs, lines, vocab, n = _analogies(spark, data_dir)
    return A.predictions(A.questions(pairs), lines, vocab, n).select(
        "relation", "i", "j", "d", "prediction", "similarity", "correct")


def analogy_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1 accuracy over all questions; missing words count as wrong."""
    pairs, lines, vocab, n = _analogies(spark, data_dir)
    correct = A.accuracy_at_k(lines, vocab, n, True, ks=(1,)).select("correct")
    sizes = pairs.groupBy("relation").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.coalesce(F.sum(F.col("n") * (F.col("n") - 1)), F.lit(0)).cast("long").alias("total"))
    return correct.crossJoin(total).select(  # one row each
        "correct", "total", F.when(F.col("total") > 0, F.col("correct") / F.col("total")).otherwise(0.0).alias("accuracy"))


def analogy_accuracy_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy at 1, 3, 5 with a, b, c excluded; questions with missing inputs skipped."""
    _, lines, vocab, n = _analogies(spark, data_dir)
    return A.accuracy_at_k(lines, vocab, n, exclude_inputs=True)


def analogy_accuracy_at_k_with_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy at 1, 3, 5 with a, b, c kept as candidates."""
    _, lines, vocab, n = _analogies(spark, data_dir)
    return A.accuracy_at_k(lines, vocab, n, exclude_inputs=False)


def analogy_accuracy_by_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy at 1, 3, 5 per relation file, inputs kept."""
    pairs, lines, vocab, n = _analogies(spark, data_dir)
    hits = A.hits_at_k(answer_ranks(lines, vocab, n, 5, exclude_inputs=False), group=["relation"])
    sizes = pairs.groupBy("relation").agg(F.count(F.lit(1)).alias("_n"))
    ks = F.explode(F.array(F.lit(1), F.lit(3), F.lit(5))).alias("k")
    grid = sizes.select("relation", (F.col("_n") * (F.col("_n") - 1)).alias("n_questions"), ks)
    out = (grid.join(A.question_totals(lines), "relation", "left").join(hits, ["relation", "k"], "left")
           .fillna(0, ["total", "correct"]))
    return out.select("relation", F.col("k").cast("int"), F.col("n_questions").cast("long"),
                      F.col("total").cast("long"), F.col("correct").cast("long"),
                      F.when(F.col("total") > 0, F.col("correct") / F.col("total")).otherwise(0.0).alias("accuracy"))


def relation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relation file: lines, in-vocabulary lines, questions and answerable questions."""
    vocab, n = vocabulary_table(spark, data_dir)
    return A.relation_coverage(_pairs(spark, data_dir), vocab, n)


def analogy_oov_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relation words without a vector, with the lines and questions they cost."""
    vocab, n = vocabulary_table(spark, data_dir)
    return A.oov_words(_pairs(spark, data_dir), vocab, n)


def _input_fingerprint(spark, data_dir) -> str:
    """A digest of the inputs, so that resumed progress never mixes data sets."""
    v = _lines(spark, data_dir).agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("line_no", "word", "vector"), F.lit(1 << 31)))).collect()[0]
    a = read_table(spark, data_dir, "analogy_lines").agg(
        F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("line_id", "file_path", "line"), F.lit(1 << 31)))).collect()[0]
    return hashlib.sha1(repr((tuple(v), tuple(a))).encode()).hexdigest()[:16]


def _finished_chunks(spark: SparkSession, state: str) -> set[int]:
    try:
        return {r["chunk"] for r in spark.read.parquet(state).select("chunk").distinct().collect()}
    except AnalysisException:  # no chunk has been written yet
        return set()


def _chunked(lines: DataFrame, n_chunks: int, chunk_questions: int) -> DataFrame:
    """Lines with ``known`` (lines of the relation with a known source) and ``chunk``.

    A relation stays in one chunk unless it has more than ``chunk_questions`` questions, because a chunk searches with
    all lines of its relations.
    """
    section = F.floor(F.col("pair_idx") * F.col("known") / chunk_questions)
    return lines.withColumn("known", F.count("s_idx").over(Window.partitionBy("relation"))).withColumn(
        "chunk", F.pmod(F.xxhash64("relation", section), F.lit(n_chunks)))


def analogy_evaluation_resumable(spark: SparkSession, data_dir: str, chunk_questions: int = 50_000,
                                 state_dir: str | None = None, max_chunks: int | None = None) -> DataFrame:
    """Accuracy at 1, 3, 5 (inputs kept), computed in chunks that a restarted run does not repeat.

    Relations, or sections of large ones, are spread over chunks whose questions number about ``chunk_questions``.  Each
    finished chunk is a partition of the table in ``state_dir``, with its hits; a chunk
    appears there as a whole or not at all.  ``max_chunks`` stops after that many new chunks
    (a deliberate stop).  The final result fails unless every chunk is
    present and the chunk totals add up to the number of questions.
    """
    _, lines, vocab, n = _analogies(spark, data_dir)
    expected = A.question_totals(lines).agg(F.sum("total")).first()[0] or 0
    n_chunks = max(1, -(-expected // chunk_questions))
    key = f"{_input_fingerprint(spark, data_dir)}-{n_chunks}"
    state = state_dir or stable_run_dir(spark, "analogy_relations", key)
    chunked = _chunked(lines, n_chunks, chunk_questions)
    done = _finished_chunks(spark, state)
    for c in [c for c in range(n_chunks) if c not in done][:max_chunks]:
        asking = F.max("asks").over(Window.partitionBy("relation"))
        part = chunked.withColumn("asks", F.col("chunk") == c).withColumn("asking", asking).where("asking")
        total = part.where("asks and s_idx is not null and t_idx is not null").agg(
            F.coalesce(F.sum(F.col("known") - 1), F.lit(0)).alias("total"))
        hits = A.hits_at_k(answer_ranks(part, vocab, n, 5, exclude_inputs=False))
        rows = (total.select(F.explode(F.array(F.lit(1), F.lit(3), F.lit(5))).alias("k"), "total")
                .join(hits, "k", "left").fillna(0, ["correct"])
                .select(F.col("k").cast("int"), F.col("correct").cast("long"), F.col("total").cast("long")))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{state}/chunk={c}")
    missing = sorted(set(range(n_chunks)) - _finished_chunks(spark, state))
    if missing:
        raise RuntimeError(f"analogy evaluation incomplete: chunks {missing} not finished; rerun to resume")
    result = spark.read.parquet(state).groupBy("k").agg(F.sum("correct").alias("correct"), F.sum("total").alias("total"))
    got = result.agg(F.max("total")).collect()[0][0] or 0
    if got != expected:
        raise RuntimeError(f"analogy evaluation lost questions: {got} counted, {expected} expected")
    return result.select(F.col("k").cast("int"), F.col("correct").cast("long"), F.col("total").cast("long"),
                         F.when(F.col("total") > 0, F.col("correct") / F.col("total")).otherwise(0.0)
                         .alias("accuracy")).orderBy("k")


def evaluate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size, dimension, Spearman and accuracy at 1, 3, 5 as metric rows."""
    return embedding_metrics(_lines(spark, data_dir), word_pairs(spark, data_dir),
                             read_table(spark, data_dir, "analogy_lines"))


def embedding_metrics(lines: DataFrame, rated: DataFrame, relation_lines: DataFrame,
                      ks: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """``metric, value`` of word vectors against rated pairs and analogy relations.

    Accuracy at each k of ``ks`` keeps a, b and c as candidates.  Fails if vectors
    differ in length.
    """
    width = E.vector_width(lines)
    vocab = E.index_vocabulary(lines).persist(StorageLevel.MEMORY_AND_DISK)
    n = vocab.count()
    rho = E.spearman(E.pair_similarity(rated, vocab, n)).collect()[0]["spearman"]
    questions = A.line_vectors(A.relation_pairs(relation_lines), vocab, n).persist(StorageLevel.MEMORY_AND_DISK)
    accuracy = [(f"top{r['k']}_accuracy", r["accuracy"]) for r in A.accuracy_at_k(questions, vocab, n, False, ks).collect()]
    questions.unpersist()
    vocab.unpersist()
    rows = [("vocabulary_size", float(n)), ("dimension", float(width)), ("spearman", rho), *accuracy]
    return lines.sparkSession.createDataFrame(rows, "metric string, value double")


def evaluate_embedding_files(spark: SparkSession, vectors: str, rated_pairs: str, relations: str,
                             ks: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """``embedding_metrics`` of a vector text file, a CSV of rated pairs and a folder of relation files."""
    lines = materialize(vector_text.read_vector_text(spark, vectors), "vector-lines")
    return embedding_metrics(lines, complete_pairs(read_word_pairs_csv(spark, rated_pairs)),
                             read_relation_files(spark, relations), ks)


def relation_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relation file, the mean rank of the right answer among all words: what the vectors do not encode."""
    vocab, n = vocabulary_table(spark, data_dir)
    return A.relation_difficulty(_pairs(spark, data_dir), vocab, n)


def answer_analogies(spark: SparkSession, data_dir: str, asked: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best answers to each question of ``asked`` (question_no, a, b, c)."""
    vocab, n = vocabulary_table(spark, data_dir)
    return A.answer(asked, vocab, n, k)


# ------------------------------------------------------------ neighbour graphs

def _nonzero_vocab(spark, data_dir):
    vocab, _ = vocabulary_table(spark, data_dir)
    return vocab.where(~V.is_zero(F.col("vector")))


def vocabulary_knn_graph(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Exact ten nearest neighbours of every vocabulary word."""
    v = _nonzero_vocab(spark, data_dir)
    top = N.cosine_top_k(v, v, k, key_cols=["word"], query_vec="vector", cand_id="word_idx",
                       cand_vec="vector", cand_name="word", exclude_self_col="word_idx",
                       carry_cols=("word_idx",))
    return top.select("word", "rank", "neighbor", "similarity")


def approx_nearest_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """About 95% of the ten nearest neighbours of every word (0.9 at least), with exact similarities.

    Words search the nearest cells of an index.  Where the vectors have no clusters, cells would not spare enough
    comparisons or need too many copies of the vectors, and all pairs are screened in single precision instead.
    """
    v = _nonzero_vocab(spark, data_dir).select("word", F.col("word_idx").cast("long").alias("word_idx"), "vector")
    index, share = build_index(v, "word_idx", "vector", k)
    if share <= WORTHWHILE and index.probes <= COPIES:
        top = search_index(index, v, v, k, key="word_idx", vector="vector", carry_cols=("word",), cand_name="word")
    else:
        top = N.cosine_top_k(v, v, k, key_cols=["word"], query_vec="vector", cand_id="word_idx",
                             cand_vec="vector", cand_name="word", exclude_self_col="word_idx",
                             carry_cols=("word_idx",), precision="float32")
    return top.select("word", "rank", "neighbor", "similarity")


def _embedding_rows(spark, data_dir) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    E.vector_width(emb.where(F.col("embedding").isNotNull()), "embedding")
    return emb.where(F.col("embedding").isNotNull() & ~V.is_zero(F.col("embedding")))


def embedding_table_knn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact five nearest neighbours of every vector of the shared embedding table."""
    emb = _embedding_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    top = N.cosine_top_k(emb, emb, k, key_cols=["vec_id"], query_vec="embedding", cand_id="vec_id",
                       cand_vec="embedding", exclude_self_col="vec_id")
    labelled = E.knn_label_agreement(top, emb.select("vec_id", "label"), "vec_id")
    return labelled.select("vec_id", "rank", "neighbor_id", "similarity", "same_label")


def embedding_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a vector's five nearest neighbours share its label, per label."""
    emb = _embedding_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    top = N.cosine_top_k(emb, emb, 5, key_cols=["vec_id"], query_vec="embedding", cand_id="vec_id",
                       cand_vec="embedding", exclude_self_col="vec_id")
    labelled = E.knn_label_agreement(top, emb.select("vec_id", "label"), "vec_id")
    return E.label_purity(labelled, "vec_id").select(
        "label", F.col("n_vectors").cast("long"), F.col("n_pairs").cast("long"), "purity")


def vector_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vector file as text lines, load it back into the indexed vocabulary."""
    path =new_run_dir(spark, "vector_text") + "/vectors"
    vector_text.write_vector_text(_lines(spark, data_dir), path)
    lines = vector_text.read_vector_text(spark, path).persist(StorageLevel.MEMORY_AND_DISK)
    E.vector_width(lines)
    return E.index_vocabulary(lines, bucket_bits=20).select("word", "word_idx", "vector")
