"""Column expressions that normalise post text, step by step.

Every step is a JVM-side expression (whole-stage codegen) except stemming,
which runs in an Arrow-batched pandas UDF.  The steps, in order:

1. ``lowercase``          full Unicode lower-casing
2. ``strip_urls``         'http' / 'www' plus the following non-space run
3. ``strip_tags``         '@' / '#' plus the following word characters
4. ``strip_punctuation``  the 32 ASCII punctuation marks, nothing inserted
5. ``tokenize``           maximal runs of non-white-space characters
6. ``remove_stopwords``   exact (default) or substring matching
7. ``stem_tokens``        Porter stems
8. ``array_join``         single spaces (default) or no separator

Java's ``\\s`` and ``\\w`` are ASCII-only, so the classes are spelled out with
Unicode properties to match Unicode white space and word characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from lexiflow.functions import porter

# Unicode white space: tab..carriage return, U+001C..U+001F, U+0085 and the
# separator categories (space, line and paragraph separators).
WHITE_SPACE_CLASS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
TOKEN_PATTERN = rf"[^{WHITE_SPACE_CLASS}]+"
URL_PATTERN = rf"(?:http|www)[^{WHITE_SPACE_CLASS}]+"
WORD_CLASS = r"\p{L}\p{N}_"
TAG_PATTERN = rf"[@#][{WORD_CLASS}]+"
HASHTAG_PATTERN = rf"#[{WORD_CLASS}]+"
# \p{Punct} without the UNICODE_CHARACTER_CLASS flag is exactly the 32 ASCII
# punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCT_PATTERN = r"\p{Punct}"
# Terms of the vectorizer: maximal runs of two or more word characters.
TERM_PATTERN = rf"[{WORD_CLASS}]{{2,}}"

KNOWN_STEMS = 1 << 18  # a task starts its memory of stems anew beyond this


def lowercase(text: Column) -> Column:
    return F.lower(text)


def strip_urls(text: Column) -> Column:
    return F.regexp_replace(text, URL_PATTERN, "")


def strip_tags(text: Column) -> Column:
    return F.regexp_replace(text, TAG_PATTERN, "")


def strip_punctuation(text: Column) -> Column:
    return F.regexp_replace(text, PUNCT_PATTERN, "")


def tokenize(text: Column) -> Column:
    """Tokens split on Unicode white space; NULL text gives an empty list."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
        F.array().cast(ArrayType(StringType())),
    )


def extract_terms(text: Column) -> Column:
    """Vectorizer terms of a text (already lower-cased); NULL gives []."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0),
        F.array().cast(ArrayType(StringType())),
    )


def extract_hashtags(lowered_text: Column) -> Column:
    """Hashtags of a lower-cased text, after links are removed."""
    return F.coalesce(
        F.regexp_extract_all(strip_urls(lowered_text), F.lit(HASHTAG_PATTERN), 0),
        F.array().cast(ArrayType(StringType())),
    )


def remove_stopwords(tokens: Column, words: list[str], match: str = "exact") -> Column:
    """Drop stop words from a token array, keeping order and repeats.

    ``match='exact'`` drops tokens equal to a stop word.  ``match='substring'``
    drops tokens that occur inside any single stop word (so 'us', 'hat' and
    'ill' go too): the words stand in one string, with breaks that no token holds.
    """
    if match not in ("exact", "substring"):
        raise ValueError(f"match must be 'exact' or 'substring', not {match!r}")
    banned = sorted(set(words))
    if not banned:
        return tokens
    if match == "substring":
        return F.filter(tokens, lambda t: ~F.contains(F.lit("\n".join(banned)), t))
    return F.filter(tokens, lambda t: ~t.isin(banned))


def _stems(words: Iterable[str], known: dict[str, str]) -> list[str]:
    """Stems of ``words``; ``known`` remembers them for the rest of the task."""
    if len(known) > KNOWN_STEMS:
        known.clear()
    return [known.get(w) or known.setdefault(w, porter.stem(w)) for w in words]


@F.pandas_udf(ArrayType(StringType()))
def stem_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Porter-stem every token of every array.

    A batch's tokens are flattened and factorised, so each distinct token is
    stemmed once.
    """
    known: dict[str, str] = {}
    for tokens in batches:
        is_null = tokens.isna().to_numpy()
        arrays = [np.asarray([], dtype=object) if n else a for a, n in zip(tokens.to_numpy(), is_null)]
        lengths = np.fromiter((len(a) for a in arrays), dtype=np.int64, count=len(arrays))
        if lengths.sum() == 0:
            out = [[] for _ in arrays]
        else:
            codes, uniques = pd.factorize(np.concatenate(arrays).astype(object))
            stems = np.asarray(_stems(uniques, known), dtype=object)
            out = np.split(stems[codes], np.cumsum(lengths)[:-1])
        yield pd.Series([None if n else list(o) for o, n in zip(out, is_null)], index=tokens.index)


@F.pandas_udf(StringType())
def stem_word(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Porter-stem one word per row; NULL stays NULL."""
    for words in batches:
        yield words.map(lambda w: None if w is None else porter.stem(w))


def normalized_tokens(text: Column) -> Column:
    """Steps 1-5: lower-case, strip links, tags and punctuation, tokenise."""
    return tokenize(strip_punctuation(strip_tags(strip_urls(lowercase(text)))))


def load_stopword_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The distinct words of a stop list, to be written into the cleaning expression."""
    return [r[0] for r in stop_words.select(column).where(F.col(column).isNotNull()).distinct().collect()]


def clean_text_column(text: Column, stopwords: list[str], sep: str = " ",
                      match: str = "exact") -> Column:
    """Steps 1-8 as one expression; NULL text gives ''."""
    tokens = remove_stopwords(normalized_tokens(text), stopwords, match)
    return F.array_join(stem_tokens(tokens), sep)


def clean_texts(df: DataFrame, text_col: str, stop_words: DataFrame, key: str,
                out_col: str = "clean_text", sep: str = " ", match: str = "exact") -> DataFrame:
    """Add the cleaned text of ``text_col`` as ``out_col``."""
    words = load_stopword_list(stop_words)
    return df.withColumn(out_col, clean_text_column(F.col(text_col), words, sep, match))
