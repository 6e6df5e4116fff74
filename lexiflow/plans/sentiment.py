"""Sentiment jobs over the labelled post feed (``tweets`` + ``stop_words``).

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame.  Jobs that write tables put them
in a fresh folder under the session's shared checkpoint root.

Posts delivered twice are exact copies, so every job works on one row per
``tweet_id``.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.functions import text as T
from lexiflow.operators import features, metrics
from lexiflow.operators import split as S
from lexiflow.operators import text_classifier as TC
from lexiflow.operators.grouped_split import grouped_split
from lexiflow.session import materialize, new_run_dir
from lexiflow.sources import csv_files
from lexiflow.sources.tables import distinct_tweets, read_distinct_tweets, read_table

ID, LABEL = "tweet_id", "sentiment"


# ---------------------------------------------------------------- cleaning steps

def _tweets(spark, data_dir) -> DataFrame:
    return read_distinct_tweets(spark, data_dir)


def _stopwords(spark, data_dir) -> list[str]:
    return T.load_stopword_list(read_table(spark, data_dir, "stop_words"))


def text_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full Unicode lower-casing of each post."""
    return _tweets(spark, data_dir).select(ID, T.lowercase(F.col("sentiment_text")).alias("text"))


def text_strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links ('http'/'www' and the following non-space run) deleted from lower-cased text."""
    t = T.lowercase(F.col("sentiment_text"))
    return _tweets(spark, data_dir).select(ID, T.strip_urls(t).alias("text"))


def text_strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """@mentions and #hashtags deleted from link-free text."""
    t = T.strip_urls(T.lowercase(F.col("sentiment_text")))
    return _tweets(spark, data_dir).select(ID, T.strip_tags(t).alias("text"))


def text_strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII punctuation deleted (nothing inserted) from tag-free text."""
    t = T.strip_tags(T.strip_urls(T.lowercase(F.col("sentiment_text"))))
    return _tweets(spark, data_dir).select(ID, T.strip_punctuation(t).alias("text"))


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of punctuation-free text, split on Unicode white space."""
    return _tweets(spark, data_dir).select(ID, T.normalized_tokens(F.col("sentiment_text")).alias("tokens"))


def text_remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without exact stop-word matches, order and repeats kept."""
    words = _stopwords(spark, data_dir)
    tokens = T.remove_stopwords(T.normalized_tokens(F.col("sentiment_text")), words)
    return _tweets(spark, data_dir).select(ID, tokens.alias("tokens"))


def corpus_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stop-word-free token with its Porter stem and occurrence count.

    Tokens are counted first (map-side combined), so the stemmer sees each
    distinct token once.
    """
    words = _stopwords(spark, data_dir)
    tokens = T.remove_stopwords(T.normalized_tokens(F.col("sentiment_text")), words)
    counted = (_tweets(spark, data_dir).select(F.explode(tokens).alias("token"))
               .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    return counted.select("token", T.stem_word(F.col("token")).alias("stem"), "n")


def stem_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stems produced by two or more distinct tokens, with the tokens merged."""
    stems = corpus_stem(spark, data_dir)
    return (stems.groupBy("stem")
            .agg(F.count(F.lit(1)).alias("n_tokens"), F.sum("n").alias("n"),
                 F.array_sort(F.collect_list("token")).alias("tokens"))
            .where(F.col("n_tokens") >= 2))


def cleaned_tweets(spark: SparkSession, data_dir: str, sep: str = " ",
                   match: str = "exact") -> DataFrame:
    """Distinct tweets with ``clean_text`` added."""
    return T.clean_texts(_tweets(spark, data_dir), "sentiment_text",
                         read_table(spark, data_dir, "stop_words"), ID, sep=sep, match=match)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stemmed, stop-word-free, space-joined text of every post."""
    return cleaned_tweets(spark, data_dir).select(ID, "clean_text")


def clean_text_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning with substring stop matching and no separator between stems."""
    return cleaned_tweets(spark, data_dir, sep="", match="substring").select(ID, "clean_text")


def labeled_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts projected to label and cleaned text."""
    return (cleaned_tweets(spark, data_dir).where(F.col(LABEL).isNotNull())
            .select(ID, LABEL, "clean_text"))


def clean_text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned strings shared by two or more posts (copies and spam)."""
    c = cleaned_tweets(spark, data_dir).where(F.col("clean_text") != "")
    return (c.groupBy("clean_text")
            .agg(F.count(F.lit(1)).alias("n_tweets"), F.countDistinct(LABEL).alias("n_labels"),
                 F.min(ID).alias("first_tweet_id"))
            .where(F.col("n_tweets") >= 2))


def author_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that post the same cleaned text again and again, in the feed or on their timeline."""
    columns = [ID, "author", "sentiment_text"]
    posts = _tweets(spark, data_dir).select(*columns).union(
        distinct_tweets(read_table(spark, data_dir, "timeline_posts")).select(ID, "author", F.col("text")))
    cleaned = T.clean_texts(posts, "sentiment_text", read_table(spark, data_dir, "stop_words"), ID)
    texts = cleaned.where(F.col("clean_text") != "").groupBy("author", "clean_text").agg(
        F.count(F.lit(1)).alias("copies"))
    repeated = F.col("copies") >= 2
    most = F.min(F.when(repeated, F.struct((-F.col("copies")).alias("order"), F.col("clean_text"))))
    return (texts.groupBy("author")
            .agg(F.sum("copies").alias("n_tweets"), F.count(F.when(repeated, 1)).alias("n_texts"),
                 F.sum(F.when(repeated, F.col("copies"))).alias("n_repeated"), F.max("copies").alias("max_copies"),
                 most["clean_text"].alias("top_text"))
            .where(F.col("n_texts") > 0))


def stop_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each stop word occurs among the tokens, and in how many posts."""
    stop = read_table(spark, data_dir, "stop_words").select("word").distinct()
    words = _stopwords(spark, data_dir)
    tokens = _tweets(spark, data_dir).select(ID, F.explode(T.normalized_tokens(F.col("sentiment_text"))).alias("word"))
    hits = tokens.where(F.col("word").isin(words))
    per_post = hits.groupBy(ID, "word").agg(F.count(F.lit(1)).alias("k"))
    per_word = per_post.groupBy("word").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("n_tweets"))
    return (stop.join(per_word, "word", "left")
            .select("word", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce("n_tweets", F.lit(0)).cast("long").alias("n_tweets")))


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of cleaned posts per sentiment (NULL is its own group)."""
    c = cleaned_tweets(spark, data_dir)
    n_tok = F.when(F.col("clean_text") == "", F.lit(0)).otherwise(F.size(F.split("clean_text", " ")))
    return (c.withColumn("_n", n_tok).groupBy(LABEL)
            .agg(F.count(F.lit(1)).alias("n_tweets"), F.avg("_n").alias("mean_tokens"),
                 F.max("_n").cast("long").alias("max_tokens"),
                 F.count_if(F.col("clean_text") == "").alias("n_empty")))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hashtag and the positive share among labelled ones."""
    tags = F.array_distinct(T.extract_hashtags(T.lowercase(F.col("sentiment_text"))))
    exploded = _tweets(spark, data_dir).select(LABEL, F.explode(tags).alias("hashtag"))
    return exploded.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("n_tweets"), F.count(LABEL).alias("n_labelled"),
        F.avg(F.col(LABEL).cast("double")).alias("positive_share"))


def _document_frequency(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    c = cleaned_tweets(spark, data_dir)
    terms = c.select(F.explode(F.array_distinct(T.extract_terms(F.col("clean_text")))).alias("term"))
    return c, terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def top_document_frequency_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` terms found in the most posts (ties by term)."""
    c, df = _document_frequency(spark, data_dir)
    n_docs = _tweets(spark, data_dir).count()
    top = df.orderBy(F.desc("df"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("df"), F.asc("term"))  # over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term",
                      F.col("df").cast("long").alias("df"),
                      (F.col("df") / F.lit(max(n_docs, 1))).alias("share"))


def approx_term_document_frequency(spark: SparkSession, data_dir: str,
                                   report_share: float = 0.01) -> DataFrame:
    """Document frequency of frequent terms (reported with zero error).

    Term counts are combined map-side, so the shuffle carries one row per
    distinct term and partition; every term with ``df >= report_share * D``
    is reported with its exact count, which meets any stated error bound.
    """
    _, df = _document_frequency(spark, data_dir)
    n_docs = _tweets(spark, data_dir).count()
    return df.where(F.col("df") >= F.lit(report_share * n_docs)).select(
        "term", F.col("df").cast("long").alias("df_estimate"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct cleaned terms per sentiment group and overall.

    Relative standard deviation 1%, so the 5% tolerance is five standard
    deviations.
    """
    c = cleaned_tweets(spark, data_dir)
    grp = F.when(F.col(LABEL).isNull(), F.lit("unlabelled")).otherwise(F.col(LABEL).cast("string"))
    terms = c.select(grp.alias("grp"), F.explode(T.extract_terms(F.col("clean_text"))).alias("term"))
    est = (terms.rollup("grp").agg(F.approx_count_distinct("term", 0.01).alias("e"))
           .select(F.coalesce("grp", F.lit("all")).alias("grp"), "e"))
    wanted = spark.createDataFrame([("all",), ("0",), ("1",), ("unlabelled",)], "grp string")
    return wanted.join(est, "grp", "left").select(
        "grp", F.coalesce("e", F.lit(0)).cast("long").alias("distinct_terms_estimate"))


# ----------------------------------------------------------------- feed profile

def head_rows(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The first ``n`` distinct posts in arrival order (a distributed top-n)."""
    return (_tweets(spark, data_dir).orderBy("ingested_at", ID).limit(n)
            .select(ID, LABEL, "sentiment_text", "ingested_at"))


def _utc_date(col: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def _late(col_ing="ingested_at", col_post="posted_at"):
    return F.col(col_ing) > F.col(col_post) + F.expr("INTERVAL 1 HOUR")


def validate_tweets(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Data-quality counts; posts unusable for training are written to a quarantine."""
    raw = read_table(spark, data_dir, "tweets")
    d = _tweets(spark, data_dir)
    reason = (F.when(F.col(LABEL).isNull(), F.lit("null_sentiment"))
              .when(~F.col(LABEL).isin(0, 1), F.lit("bad_sentiment")))
    qdir = quarantine_dir or new_run_dir(spark, "validate_tweets") + "/quarantine"
    d.withColumn("reason", reason).where(F.col("reason").isNotNull()).write.mode("error").parquet(qdir)
    blank = F.col("sentiment_text").isNotNull() & (
        F.regexp_replace("sentiment_text", rf"[{T.WHITE_SPACE_CLASS}]", "") == "")
    copies = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(ID).alias("distinct_tweets"))
    copies = copies.withColumn("repeated_copies", F.col("rows") - F.col("distinct_tweets"))
    checks = d.agg(
        F.count_if(F.col(LABEL).isNull()).alias("null_sentiment"),
        F.count_if(F.col(LABEL).isNotNull() & ~F.col(LABEL).isin(0, 1)).alias("bad_sentiment"),
        F.count_if(F.col("sentiment_text").isNull()).alias("null_text"),
        F.count_if(blank).alias("blank_text"),
        F.count_if(F.col("posted_at").isNull()).alias("null_posted_at"),
        F.count_if(_late()).alias("late"),
        F.count_if(F.col("ingested_at") < F.col("posted_at")).alias("ingested_before_posted"))
    return _unpivot(copies).unionByName(_unpivot(checks))


def _unpivot(one_row: DataFrame) -> DataFrame:
    names = one_row.columns
    pairs = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as (check, n)")


def tweet_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC day of posting and sentiment, with the late arrivals."""
    d = _tweets(spark, data_dir).where(F.col("posted_at").isNotNull())
    return (d.groupBy(_utc_date("posted_at").alias("day"), LABEL)
            .agg(F.count(F.lit(1)).alias("n_tweets"), F.count_if(_late()).alias("n_late")))


def author_volume_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most distinct posts and their share of the feed."""
    d = _tweets(spark, data_dir)
    per = d.groupBy("author").agg(F.count(F.lit(1)).alias("n_tweets"))
    total = d.count()
    top = per.orderBy(F.desc("n_tweets"), F.asc("author")).limit(k)
    w = Window.orderBy(F.desc("n_tweets"), F.asc("author"))  # over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "author",
                      F.col("n_tweets").cast("long").alias("n_tweets"),
                      (F.col("n_tweets") / F.lit(max(total, 1))).alias("share"))


# -------------------------------------------------------------- split and corpus

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact-size stratified split of labelled posts: 30% test, seed 42."""
    d = _tweets(spark, data_dir).where(F.col(LABEL).isNotNull()).select(ID, LABEL)
    return S.stratified_split(d, ID, LABEL, 0.3, 42).select(ID, LABEL, "split")


def leak_free_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled cleaned posts split so that no text is in both sets; each set is written to its own folder."""
    posts = materialize(cleaned_tweets(spark, data_dir).where(F.col(LABEL).isNotNull()).select(ID, LABEL, "clean_text"), "cleaned")
    target = out_dir or new_run_dir(spark, "leak_free_split")
    grouped_split(posts, "clean_text", LABEL).write.partitionBy("split").parquet(target)
    return spark.read.parquet(target).select(ID, LABEL, "clean_text", "split")


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled distinct posts with clean_text and split, as written by the corpus job.

    Model jobs start from the written sets: their plans begin at a small
    table instead of the whole cleaning and splitting lineage.
    """
    return read_prepared_sets(spark, write_prepared_corpus(spark, data_dir, new_run_dir(spark, "prepared")))


def write_prepared_corpus(spark: SparkSession, data_dir: str, out_dir: str,
                          cleaned: DataFrame | None = None) -> str:
    """Read, de-duplicate, quarantine unlabelled posts, clean, split and write.

    Writes ``quarantine`` (NULL sentiment), ``cleaned`` (tweet_id, sentiment,
    clean_text) and ``sets`` partitioned by split (one folder per side).
    ``cleaned`` may pass in the already cleaned distinct posts.
    """
    d = (cleaned if cleaned is not None else cleaned_tweets(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    d.where(F.col(LABEL).isNull()).withColumn("reason", F.lit("null_sentiment")).write.parquet(f"{out_dir}/quarantine")
    labelled_rows = d.where(F.col(LABEL).isNotNull())
    labelled_rows.select(ID, LABEL, "clean_text").write.parquet(f"{out_dir}/cleaned")
    S.stratified_split(spark.read.parquet(f"{out_dir}/cleaned"), ID, LABEL, 0.3, 42) \
        .write.partitionBy("split").parquet(f"{out_dir}/sets")
    if cleaned is None:
        d.unpersist()
    return out_dir


def read_prepared_sets(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/sets").select(ID, LABEL, "clean_text", "split")


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared corpus as written: tweet_id, sentiment, clean_text, split."""
    out = write_prepared_corpus(spark, data_dir, new_run_dir(spark, "prepare_corpus"))
    return read_prepared_sets(spark, out)


def label_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class on each side of the split, with their share of the side."""
    s = stratified_split(spark, data_dir)
    per = s.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


# ------------------------------------------------------------------ features

def _fitted(spark, data_dir, weighting="tfidf") -> TC.FittedClassifier:
    return TC.fit_text_classifier(split_corpus(spark, data_dir), ID, LABEL, "clean_text", weighting)


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training terms numbered in code-point order."""
    return _fitted(spark, data_dir).vocab


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term in each labelled post (train and test)."""
    f = _fitted(spark, data_dir)
    train = f.counts.where(F.col("split") == "train")
    return train.unionByName(f.test_counts()).select(ID, "term", F.col("count").cast("long"))


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and smoothed IDF of each vocabulary term, training rows only."""
    return _fitted(spark, data_dir).idf.select("term", F.col("df").cast("long"), "idf")


def tfidf_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weights of the training posts."""
    return _fitted(spark, data_dir).weights.select(ID, "term", "weight")


def tfidf_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted TF-IDF weights of the test posts (unseen terms dropped before normalising)."""
    return _fitted(spark, data_dir).test_tfidf().select(ID, "term", "weight")


# ------------------------------------------------------------------ the model

def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and smoothed per-class term log-likelihoods."""
    return _fitted(spark, data_dir).model.long_table()


def _scored_test(spark, data_dir, weighting="tfidf"):
    """The fitted model and its scored test rows, written once (a lineage cut)."""
    f = _fitted(spark, data_dir, weighting)
    return f, materialize(f.predict(), "scored_test")


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable class of every test post (ties to the smaller label)."""
    _, s = _scored_test(spark, data_dir)
    return s.select(ID, LABEL, "prediction")


def nb_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior probability of each class for every test post."""
    f, s = _scored_test(spark, data_dir)
    return TC.probability_rows(s, f.model, ID)


def _test_positive(spark, data_dir):
    f, s = _scored_test(spark, data_dir)
    return f, s.withColumn("p_positive", TC.positive_probability(s, f.model, 1))


def positive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tweet_id, sentiment, p_positive`` of every test post."""
    _, scored = _test_positive(spark, data_dir)
    return scored.select(ID, LABEL, "p_positive")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test posts predicted correctly."""
    return metrics.accuracy(nb_predict(spark, data_dir), LABEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus summary rows."""
    return metrics.classification_report(nb_predict(spark, data_dir), LABEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test posts by true and predicted class, zero cells included."""
    return metrics.confusion_matrix(nb_predict(spark, data_dir), LABEL).withColumnRenamed(LABEL, "label")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the positive-class probability on the test set."""
    _, s = _test_positive(spark, data_dir)
    return metrics.roc_curve(s, "p_positive", F.col(LABEL) == 1)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the test-set ROC curve."""
    _, s = _test_positive(spark, data_dir)
    return metrics.roc_auc(s, "p_positive", F.col(LABEL) == 1)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the positive class at every distinct probability."""
    _, s = _test_positive(spark, data_dir)
    return metrics.precision_recall_curve(s, "p_positive", F.col(LABEL) == 1)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed positive rate in ten bins."""
    _, s = _test_positive(spark, data_dir)
    return metrics.calibration_table(s, "p_positive", F.col(LABEL) == 1)


def class_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` terms with the largest log-odds for each class."""
    f = _fitted(spark, data_dir)
    m = f.model
    if len(m.classes) != 2:
        raise ValueError("class_top_terms needs exactly two classes")
    rows = []
    for i, c in enumerate(m.classes):
        other = 1 - i
        rows.append(m.table.select(
            F.lit(c).alias("label"), "term",
            (F.col("log_likelihoods")[i] - F.col("log_likelihoods")[other]).alias("log_odds"),
            F.col("log_likelihoods")[i].alias("log_likelihood")))
    both = rows[0].unionByName(rows[1])
    w = Window.partitionBy("label").orderBy(F.desc("log_odds"), F.asc("term"))
    # The per-class top-k is planned as a partial and final group limit.
    return (both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("label", "rank", "term", "log_odds", "log_likelihood"))


def misclassified_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test posts predicted wrongly, with probability, cleaned text and author."""
    f, s = _scored_test(spark, data_dir)
    wrong = s.where(F.col("prediction") != F.col(LABEL)).select(
        ID, LABEL, "prediction", TC.positive_probability(s, f.model, 1).alias("p_positive"), "clean_text")
    authors = _tweets(spark, data_dir).select(ID, "author")
    return wrong.join(authors, ID, "left")


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test class: term occurrences outside the training vocabulary.

    A rising share of unseen terms means a saved model is going stale.
    Columns: sentiment, n_posts, n_occurrences, n_unseen, unseen_share,
    n_posts_without_known_term.
    """
    f = _fitted(spark, data_dir)
    test = f.counts.where(F.col("split") == "test")
    known = features.lookup_join(test, f.idf.select("term", F.lit(True).alias("_known")), "term", "left")
    per_post = known.groupBy(ID, LABEL).agg(
        F.sum("count").alias("occ"), F.sum(F.when(F.col("_known").isNull(), F.col("count")).otherwise(0)).alias("unseen"),
        F.count_if(F.col("_known").isNotNull()).alias("known_terms"))
    docs = f.test_docs().select(ID, LABEL).join(per_post.drop(LABEL), ID, "left").fillna(0, ["occ", "unseen", "known_terms"])
    return docs.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("occ").cast("long").alias("n_occurrences"),
        F.sum("unseen").cast("long").alias("n_unseen"),
        F.count_if(F.col("known_terms") == 0).alias("n_posts_without_known_term")).select(
        LABEL, "n_posts", "n_occurrences", "n_unseen",
        F.when(F.col("n_occurrences") > 0, F.col("n_unseen") / F.col("n_occurrences")).otherwise(0.0).alias("unseen_share"),
        "n_posts_without_known_term")


def smoothing_sweep(spark: SparkSession, data_dir: str,
                    alphas=(0.01, 0.1, 0.5, 1.0, 2.0, 5.0)) -> DataFrame:
    """Test accuracy for several additive smoothing values (same sums, new likelihoods)."""
    f = _fitted(spark, data_dir)
    out = None
    for a in alphas:
        s = f.predict(model=f.model.with_alpha(a))
        acc = metrics.accuracy(s, LABEL).select(F.lit(float(a)).alias("alpha"), "correct", "total", "accuracy")
        out = acc if out is None else out.unionByName(acc)
    return out


def cross_validated_accuracy(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Stratified k-fold accuracy, vocabulary, IDF and model refitted for every fold (one pass)."""
    from lexiflow.operators import cross_validation
    base = cleaned_tweets(spark, data_dir).where(F.col(LABEL).isNotNull()).select(ID, LABEL, "clean_text")
    folded = S.stratified_folds(base, ID, LABEL, n_folds, 42)
    return cross_validation.cross_validated_accuracy(folded, ID, LABEL, "clean_text", n_folds)


def train_and_evaluate(spark: SparkSession, data_dir: str, weighting: str = "tfidf") -> DataFrame:
    """Prepare and write the corpus, read the written sets, fit, predict, report."""
    out = write_prepared_corpus(spark, data_dir, new_run_dir(spark, "train_and_evaluate"))
    corpus = read_prepared_sets(spark, out)
    f = TC.fit_text_classifier(corpus, ID, LABEL, "clean_text", weighting)
    return metrics.classification_report(f.predict(), LABEL)


def train_and_evaluate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-count baseline of ``train_and_evaluate``."""
    return train_and_evaluate(spark, data_dir, weighting="counts")


def compare_vectorizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether TF-IDF beats plain word counts on the same test posts, or the difference may be chance.

    Counts the posts that one, both or neither model gets right; ``chi_square`` is
    McNemar's statistic (above 3.84, chance explains less than 5% of such results).
    """
    corpus = split_corpus(spark, data_dir)
    tfidf, counts = (
        TC.fit_text_classifier(corpus, ID, LABEL, "clean_text", weighting).predict()
        .select(ID, (F.col("prediction") == F.col(LABEL)).alias(weighting)) for weighting in ("tfidf", "counts"))
    t, c = F.col("tfidf"), F.col("counts")
    cells = tfidf.join(counts, ID).agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(t & c).alias("both_right"),
        F.count_if(t & ~c).alias("only_tfidf_right"), F.count_if(~t & c).alias("only_counts_right"),
        F.count_if(~t & ~c).alias("none_right"))
    one, other = F.col("only_tfidf_right").cast("double"), F.col("only_counts_right").cast("double")
    return cells.withColumn("chi_square", F.when(one + other > 0, (one - other) * (one - other) / (one + other)))


def _week(timestamp: str):
    """The Monday (UTC) of a timestamp's week."""
    return F.date_sub(F.next_day(_utc_date(timestamp), "MON"), 7)


def model_aging_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on each week of models trained on everything posted before an earlier one.

    Shows how fast a model goes stale, hence how often to retrain.  There is one
    model a week, so the number of fits grows with the calendar, not with the feed.
    """
    posted = _tweets(spark, data_dir).where(F.col("posted_at").isNotNull()).select(ID, _week("posted_at").alias("week"))
    cleaned = cleaned_tweets(spark, data_dir).where(F.col(LABEL).isNotNull()).select(ID, LABEL, "clean_text")
    rows = materialize(cleaned.join(posted, ID), "weekly-posts")
    sizes = sorted((r["week"], r["count"]) for r in rows.groupBy("week").count().collect())
    rows = rows.repartition(ID).persist(StorageLevel.MEMORY_AND_DISK)
    counts = features.term_counts(rows, ID, "clean_text", keep=(LABEL, "week")).persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    for i, (week, _) in enumerate(sizes[1:], 1):
        side = F.when(F.col("week") < F.lit(week), "train").otherwise("test")
        fitted = TC.fit_term_counts(rows.select(ID, LABEL, "week", side.alias("split")), counts.withColumn("split", side),
                                    ID, LABEL, allow_no_terms=True)
        # Scores this close differ by rounding only; the smallest label wins such a tie.
        best = F.transform("scores", lambda s: s >= F.array_max("scores") - 1e-9)
        labels = F.array(*[F.lit(c) for c in fitted.model.classes])
        prediction = F.element_at(labels, F.array_position(best, True).cast("int"))
        hits = fitted.predict().where(prediction == F.col(LABEL)).groupBy("week").count()
        right = {r["week"]: r["count"] for r in hits.collect()}
        fitted.release()
        before = sum(n for _, n in sizes[:i])
        results += [(week, w, before, n, right.get(w, 0), right.get(w, 0) / n) for w, n in sizes[i:]]
    counts.unpersist()
    rows.unpersist()
    return spark.createDataFrame(results, "model_week date, test_week date, n_train long, n_test long, correct long, accuracy double")


def prepare_corpus_from_csv(spark: SparkSession, posts_csv: str, stop_words: DataFrame, out_dir: str) -> DataFrame:
    """Clean and split a Latin-1 post export; write the corpus and its two sets as UTF-8 CSV.

    Records with too many fields or no sentiment are left out.  Writes
    ``cleaned`` and ``sets`` (one folder per side) below ``out_dir`` and returns
    the sets as read back.
    """
    posts = csv_files.read_posts_csv(spark, posts_csv).where(F.col(LABEL).isNotNull())
    cleaned = T.clean_texts(posts, "sentiment_text", stop_words, ID).select(ID, LABEL, "clean_text")
    csv_files.write_csv(cleaned, f"{out_dir}/cleaned")
    cleaned = csv_files.read_csv(spark, f"{out_dir}/cleaned", csv_files.PREPARED_SCHEMA)
    csv_files.write_prepared_csv(S.stratified_split(cleaned, ID, LABEL, 0.3, 42), f"{out_dir}/sets")
    return csv_files.read_prepared_csv(spark, f"{out_dir}/sets")


# ------------------------------------------------------------ saved model, scoring

def save_model(f: TC.FittedClassifier, out_dir: str) -> str:
    """Write the term model (term, df, idf, log_likelihood_<c>) and the class priors."""
    m = f.model
    cols = [F.col("log_likelihoods")[i].alias(f"log_likelihood_{c}") for i, c in enumerate(m.classes)]
    terms = features.lookup_join(m.table.select("term", *cols), f.idf.select("term", "df", "idf"), "term")
    terms.select("term", F.col("df").cast("long").alias("df"), "idf", *[f"log_likelihood_{c}" for c in m.classes]) \
        .write.parquet(f"{out_dir}/terms")
    m.priors_table(f.corpus.sparkSession).write.parquet(f"{out_dir}/priors")
    return out_dir


def fit_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the prepared training set, save the model tables, return the term table."""
    run = new_run_dir(spark, "fit_sentiment_model")
    corpus = read_prepared_sets(spark, write_prepared_corpus(spark, data_dir, f"{run}/corpus"))
    save_model(TC.fit_text_classifier(corpus, ID, LABEL, "clean_text"), f"{run}/model")
    return spark.read.parquet(f"{run}/model/terms")


def load_model(spark: SparkSession, model_dir: str):
    """Read a saved model back as (classes, log_priors, term table with arrays, vocab size)."""
    priors = sorted((r["label"], r["log_prior"]) for r in spark.read.parquet(f"{model_dir}/priors").collect())
    classes = [c for c, _ in priors]
    terms = spark.read.parquet(f"{model_dir}/terms")
    weights = [c for c in terms.columns if c in ("df", "idf")]  # a word-count model has none
    table = terms.select("term", *weights, F.array(*[F.col(f"log_likelihood_{c}") for c in classes]).alias("log_likelihoods"))
    return classes, [p for _, p in priors], table, terms.count()


def save_count_model(counts: DataFrame, out_dir: str) -> str:
    """Write a word-count model from ``label, term, n`` rows (a NULL term counts posts).

    Rows of one label and term add up, so counts of separate batches can be passed
    as they are.  The model is scored like any saved model.
    """
    spark = counts.sparkSession
    counts = materialize(counts.groupBy("label", "term").agg(F.sum("n").alias("n")), "term-counts")
    is_post = F.col("term").isNull()
    classes = sorted(tuple(r) for r in counts.groupBy("label").agg(
        F.sum(F.when(is_post, F.col("n"))), F.coalesce(F.sum(F.when(~is_post, F.col("n"))), F.lit(0))).collect())
    terms = counts.where(~is_post).groupBy("term").pivot("label", [c for c, _, _ in classes]).agg(F.sum("n"))
    n_terms, n_posts = terms.count(), sum(n for _, n, _ in classes)
    columns = []
    for c, _, occurrences in classes:
        n = F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long")
        columns += [n.alias(f"n_{c}"), (F.log(n + 1) - F.log(F.lit(float(occurrences + n_terms)))).alias(f"log_likelihood_{c}")]
    terms.select("term", *columns).write.parquet(f"{out_dir}/terms")
    spark.createDataFrame([(c, n, math.log(n / n_posts)) for c, n, _ in classes],
                          "label int, n bigint, log_prior double").write.parquet(f"{out_dir}/priors")
    return out_dir


def count_model_rows(spark: SparkSession, model_dir: str) -> DataFrame:
    """A saved word-count model as one row per class and term: label, term, n, log_prior, log_likelihood."""
    priors = spark.read.parquet(f"{model_dir}/priors").collect()
    cells = F.array(*[F.struct(
        F.lit(p["label"]).alias("label"), F.col(f"n_{p['label']}").alias("n"), F.lit(p["log_prior"]).alias("log_prior"),
        F.col(f"log_likelihood_{p['label']}").alias("log_likelihood")) for p in priors])
    rows = spark.read.parquet(f"{model_dir}/terms").select("term", F.explode(cells).alias("cell"))
    return rows.select("cell.label", "term", "cell.n", "cell.log_prior", "cell.log_likelihood")


def score_with_saved_model(spark: SparkSession, docs: DataFrame, model_dir: str) -> DataFrame:
    """``tweet_id, prediction, p_positive`` for cleaned posts using a saved model."""
    from lexiflow.operators import bayes
    classes, log_priors, table, v = load_model(spark, model_dir)
    n = len(classes)
    model = bayes.NaiveBayesModel(classes, [1] * n, [0.0] * n, v, 1.0, table, priors=log_priors)
    # partitioned by id once: counting and per-post sums then need no shuffle
    docs = docs.select(ID, "clean_text").repartition(ID)
    counts = features.term_counts(docs, ID, "clean_text")
    scored = bayes.score(model, counts, docs.select(ID), ID, "tfidf" if "idf" in table.columns else "raw")
    p = TC.positive_probability(scored, model, 1)
    if sorted(classes) == [0, 1]:
        # two classes: predict 1 exactly when its probability is above one half
        prediction = (p > 0.5).cast("int")
    else:
        prediction = F.col("prediction").cast("int")
    return scored.select(ID, prediction.alias("prediction"), p.alias("p_positive"))


def score_tweets(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Score every distinct post with the saved model and write the scored table."""
    run = new_run_dir(spark, "score_tweets")
    cleaned = cleaned_tweets(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    if model_dir is None:
        corpus = read_prepared_sets(spark, write_prepared_corpus(spark, data_dir, f"{run}/corpus", cleaned))
        model_dir = save_model(TC.fit_text_classifier(corpus, ID, LABEL, "clean_text"), f"{run}/model")
    docs = cleaned.select(ID, "clean_text")
    target = out_dir or f"{run}/scored"
    score_with_saved_model(spark, docs, model_dir).write.parquet(target)
    cleaned.unpersist()
    return spark.read.parquet(target)


def approx_roc_auc(spark: SparkSession, data_dir: str, bins: int = 1 << 16) -> DataFrame:
    """AUC of p_positive over every labelled scored post, from a fixed score histogram.

    Scores are binned on the logit scale into ``bins`` cells (a map-side
    combined aggregation of at most ``bins`` rows); pairs inside one cell
    count one half, so the error is at most half the share of
    positive/negative pairs sharing a cell with different scores.
    """
    scored = score_tweets(spark, data_dir)
    lab = _tweets(spark, data_dir).where(F.col(LABEL).isNotNull()).select(ID, LABEL)
    s = scored.join(lab, ID)
    p = F.least(F.greatest(F.col("p_positive"), F.lit(1e-300)), F.lit(1 - 1e-16))
    logit = F.least(F.greatest(F.log(p / (1 - p)), F.lit(-40.0)), F.lit(40.0))
    cell = F.floor((logit + 40.0) / 80.0 * (bins - 1)).cast("long")
    hist = s.groupBy(cell.alias("cell")).agg(F.count_if(F.col(LABEL) == 1).alias("pos"),
                                             F.count_if(F.col(LABEL) != 1).alias("neg"))
    # The histogram has at most ``bins`` rows: one window over it is bounded.
    below = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    h = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = h.agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("a"),
                F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    P, N = F.coalesce("P", F.lit(0)), F.coalesce("N", F.lit(0))
    return agg.select(F.when((P > 0) & (N > 0), F.col("a") / (P * N)).alias("auc_estimate"),
                      P.cast("long").alias("n_positive"), N.cast("long").alias("n_negative"))


def author_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: volume, labelled positive share and model-predicted shares."""
    scored = score_tweets(spark, data_dir)
    d = _tweets(spark, data_dir).select(ID, "author", LABEL).join(scored, ID, "left")
    return d.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_tweets"), F.count(LABEL).alias("n_labelled"),
        F.avg(F.col(LABEL).cast("double")).alias("positive_share"),
        F.avg(F.col("prediction").cast("double")).alias("predicted_positive_share"),
        F.avg("p_positive").alias("mean_p_positive"))


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily positive share from labels and from model predictions."""
    scored = score_tweets(spark, data_dir)
    d = (_tweets(spark, data_dir).where(F.col("posted_at").isNotNull())
         .select(ID, "posted_at", LABEL).join(scored, ID, "left"))
    return d.groupBy(_utc_date("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_tweets"),
        F.avg(F.col(LABEL).cast("double")).alias("labelled_positive_share"),
        F.avg(F.col("prediction").cast("double")).alias("predicted_positive_share"))


# ------------------------------------------------------------------ CSV exports

def prepared_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared corpus as UTF-8 CSV (one folder per split) and read it back."""
    from lexiflow.sources import csv_files
    run = new_run_dir(spark, "prepared_csv")
    corpus = read_prepared_sets(spark, write_prepared_corpus(spark, data_dir, f"{run}/corpus"))
    csv_files.write_prepared_csv(corpus, f"{run}/csv")
    return csv_files.read_prepared_csv(spark, f"{run}/csv")


def export_posts_csv(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write every distinct post as the Latin-1 ``id,Sentiment,SentimentText`` export."""
    from lexiflow.sources import csv_files
    csv_files.write_posts_csv(_tweets(spark, data_dir), path)
    return path
