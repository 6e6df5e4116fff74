"""Turn raw documents into a training corpus: tell languages, drop copies and benchmark text, mix, shard.

``run(spark, data_dir)`` applies STAGES to the ``documents`` table in order.  Each
stage's result is written as Parquet to the shared folder and read again, so a
lost executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.llm.decontamination import remove_contaminated
from lexiflow.llm.language_mix import keep_identified
from lexiflow.llm.mixing import repeat_documents
from lexiflow.llm.near_duplicates import drop_near_duplicates
from lexiflow.llm.sharding import shard_documents
from lexiflow.session import materialize
from lexiflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be recognised; texts without a letter go."""
    return keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return repeat_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's shard and slot; equal texts lie in one shard."""
    return shard_documents(docs)


STAGES = [
    ("identify language", identify_language),
    ("drop near-duplicates", deduplicate),
    ("remove benchmark passages", decontaminate),
    ("mix sources", mix),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
