"""Cleaning steps: goldens, literal mode, and a plain-Python re-implementation."""

from __future__ import annotations

from collections import Counter, defaultdict

import re
import string

import pytest
from pyspark.sql import functions as F

from lexiflow.functions import porter
from lexiflow.functions import text as T
from lexiflow.plans import sentiment

STOP = ["i", "me", "my", "the", "a", "an", "and", "not", "so", "it", "is", "that", "hat"]

# Posts made up for the test; one carries an invented address.
GOLDEN = [
    ("Loving the NEW phones!!! http://t.co/x1 @bob #happy", "love new phone", "lovenewphone"),
    ("I don't like it", "dont like", "dontlike"),
    ("not good", "good", "good"),
    ("mail a@b.com", "mail acom", "mailacom"),
    ("well-known cafés", "wellknown café", "wellknowncafé"),
    ("@josé http://x.y", "", ""),
    (None, "", ""),
    ("awwww so ill", "ill", ""),
]


def _clean(spark, sep, match, stop=STOP):
    df = spark.createDataFrame([(i, g[0]) for i, g in enumerate(GOLDEN)], "id int, text string")
    out = df.select("id", T.clean_text_column(F.col("text"), stop, sep, match).alias("c"))
    return {r["id"]: r["c"] for r in out.collect()}


def test_clean_text_goldens(spark):
    got = _clean(spark, " ", "exact")
    for i, (_, default, _) in enumerate(GOLDEN):
        assert got[i] == default, GOLDEN[i]


def test_clean_text_literal_goldens(spark):
    stop = STOP + ["will"]
    got = _clean(spark, "", "substring", stop)
    for i, (_, _, literal) in enumerate(GOLDEN):
        assert got[i] == literal, GOLDEN[i]


def test_url_match_inside_word_and_bare_www(spark):
    df = spark.createDataFrame([("awwww so",), ("www and http",), ("xhttp://y z",)], "t string")
    got = [r[0] for r in df.select(T.strip_urls(F.col("t"))).collect()]
    assert got == ["a so", "www and http", "x z"]


def test_tokenize_unicode_white_space(spark):
    df = spark.createDataFrame([("a b c\x1cd\u0085e\tf",), (None,), ("  ",)], "t string")
    got = [r[0] for r in df.select(T.tokenize(F.col("t"))).collect()]
    assert got == [["a", "b", "c", "d", "e", "f"], [], []]


def test_punctuation_is_ascii_only(spark):
    df = spark.createDataFrame([(string.punctuation + "½£é",)], "t string")
    assert df.select(T.strip_punctuation(F.col("t"))).first()[0] == "½£é"


def _python_clean(text, stop, sep=" ", match="exact"):
    """The cleaning steps written with Python's own Unicode-aware patterns."""
    if text is None:
        return ""
    t = text.lower()
    t = re.sub(r"(?:http|www)\S+", "", t)
    t = re.sub(r"[@#]\w+", "", t)
    t = t.translate(str.maketrans("", "", string.punctuation))
    tokens = t.split()
    if match == "exact":
        tokens = [w for w in tokens if w not in set(stop)]
    else:
        tokens = [w for w in tokens if not any(w in s for s in stop)]
    return sep.join(porter.stem(w) for w in tokens)


@pytest.mark.parametrize("sep,match,job", [(" ", "exact", sentiment.clean_text),
                                           ("", "substring", sentiment.clean_text_literal)])
def test_clean_text_matches_python_on_table(spark, sf001, sep, match, job):
    stop = [r[0] for r in spark.read.parquet(f"{sf001}/stop_words.parquet").collect()]
    raw = {r["tweet_id"]: r["sentiment_text"]
           for r in spark.read.parquet(f"{sf001}/tweets.parquet").select("tweet_id", "sentiment_text").collect()}
    got = {r["tweet_id"]: r["clean_text"] for r in job(spark, sf001).collect()}
    assert set(got) == set(raw)
    bad = [(k, raw[k], got[k]) for k in raw if got[k] != _python_clean(raw[k], stop, sep, match)]
    assert not bad, bad[:3]


def test_corpus_stem_counts(spark, sf001):
    rows = sentiment.corpus_stem(spark, sf001).collect()
    toks = {r["token"]: r for r in rows}
    assert all(r["stem"] == porter.stem(r["token"]) for r in rows)
    assert sum(r["n"] for r in rows) == sentiment.text_remove_stopwords(spark, sf001).select(
        F.sum(F.size("tokens"))).first()[0]
    assert len(toks) == len(rows)


def test_stem_collisions_law(spark, sf001):
    for r in sentiment.stem_collisions(spark, sf001).collect():
        assert r["n_tokens"] == len(r["tokens"]) >= 2
        assert r["tokens"] == sorted(r["tokens"])
        assert all(porter.stem(t) == r["stem"] for t in r["tokens"])


def test_lowercase_and_hashtags_match_python(spark, sf001):
    rows = sentiment._tweets(spark, sf001).select("tweet_id", "sentiment_text").collect()
    lowered = {r["tweet_id"]: r["text"] for r in sentiment.text_lowercase(spark, sf001).collect()}
    assert all(lowered[r["tweet_id"]] == (None if r["sentiment_text"] is None else r["sentiment_text"].lower())
               for r in rows)
    expect = {}
    for r in rows:
        t = r["sentiment_text"]
        if t is None:
            continue
        for tag in set(re.findall(r"#\w+", re.sub(r"(?:http|www)\S+", "", t.lower()))):
            expect[tag] = expect.get(tag, 0) + 1
    got = {r["hashtag"]: r["n_tweets"] for r in sentiment.hashtag_sentiment(spark, sf001).collect()}
    assert got == expect


def test_author_duplicate_texts(spark, sf0001):
    from lexiflow.functions import text
    from lexiflow.plans import sentiment
    from lexiflow.sources.tables import read_table
    cleaned = {r["tweet_id"]: (r["author"], r["clean_text"]) for r in sentiment.cleaned_tweets(spark, sf0001).collect()}
    stop, timeline = read_table(spark, sf0001, "stop_words"), read_table(spark, sf0001, "timeline_posts")
    cleaned |= {r["tweet_id"]: (r["author"], r["clean_text"])
                for r in text.clean_texts(timeline, "text", stop, "tweet_id").collect()}
    copies = defaultdict(Counter)
    for author, clean in cleaned.values():
        if clean:
            copies[author][clean] += 1
    want = {}
    for author, texts in copies.items():
        again = {t: n for t, n in texts.items() if n >= 2}
        if again:
            most = max(again.values())
            want[author] = (sum(texts.values()), len(again), sum(again.values()), most,
                            min(t for t, n in again.items() if n == most))
    assert want and {r[0]: tuple(r)[1:] for r in sentiment.author_duplicate_texts(spark, sf0001).collect()} == want
