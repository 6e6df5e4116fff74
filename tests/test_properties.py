"""Property tests over generated posts: cleaning laws that must hold for any text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiflow.functions import text as T

# Letters whose upper and lower case map one to one, plus digits, punctuation,
# white space, tag and link fragments; generated posts are made up for the test.
ALPHABET = list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789éèàüöçñÉÀÜ"
                "!?.,'\"-_#@/:;()&  \t\n")
FRAGMENTS = ["http://x.io/a", "www.", "https", "@user_1", "#tag", "don't", "well-known", "½", "£"]
STOP = ["the", "a", "an", "and", "i", "not", "it", "is"]

posts = st.lists(
    st.lists(st.one_of(st.sampled_from(ALPHABET), st.sampled_from(FRAGMENTS)), max_size=40).map("".join),
    min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(posts)
def test_case_never_matters_and_tokens_round_trip(spark, texts):
    rows = [(i, t, t.upper()) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, t string, u string")
    out = df.select(
        "id",
        T.clean_text_column(F.col("t"), STOP).alias("c1"),
        T.clean_text_column(F.col("u"), STOP).alias("c2"),
        T.normalized_tokens(F.col("t")).alias("tok"),
    ).withColumn("again", T.tokenize(F.array_join("tok", " "))).collect()
    for r in out:
        assert r["c1"] == r["c2"]
        assert r["again"] == r["tok"]
        assert all(ch not in r["c1"] for ch in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
