"""Plain-text word-vector files: ``word v1 v2 ... vd`` per line.

Writing orders lines by their position and renders each component as the
shortest decimal that reads back as the same 32-bit float (Java's float to
string conversion).  Reading keeps file order (see ``text_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.sources.text_files import read_vector_lines


def write_vector_text(lines: DataFrame, path: str, order: str = "line_no") -> None:
    """Write ``word, vector`` rows as space-separated text in ``order``."""
    comps = F.transform("vector", lambda x: x.cast("string"))
    text = F.concat_ws(" ", F.col("word"), F.array_join(comps, " ")).alias("value")
    lines.orderBy(order).select(text).write.text(path)


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, word, vector`` from text files; ``line_no`` increases with file order."""
    return read_vector_lines(spark, path)
