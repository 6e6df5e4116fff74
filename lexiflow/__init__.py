"""lexiflow: text classification and word-embedding evaluation as Spark jobs.

Sub-packages:

* ``functions``  - column expressions (text cleaning, vector arithmetic) and
  the Porter stemmer used inside an Arrow-batched pandas UDF.
* ``operators``  - DataFrame -> DataFrame building blocks: ordered ranks
  without a single-task window, stratified splits, TF-IDF, multinomial
  Naive Bayes, classifier metrics, exact cosine top-k search, analogy
  evaluation and feed profiling.
* ``sources``    - readers and writers (table loaders with explicit schemas,
  tolerant Latin-1 CSV, prepared CSV, vector text files).
* ``plans``      - end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming jobs over arriving posts.
"""

from pyspark import cloudpickle as _cloudpickle

# Executors may not have this package installed; ship our functions (pandas
# UDF bodies, the stemmer) by value inside the task closures instead.
_cloudpickle.register_pickle_by_value(__import__(__name__))

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
