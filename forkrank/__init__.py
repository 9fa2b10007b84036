"""forkrank: review-site analytics and restaurant recommendation on Spark.

The library turns exported business documents, star reviews, short tips and a
printed allow-list into typed tables, dense id maps, rating triples, ALS
recommenders, Naive Bayes and lexicon sentiment ratings, topic models and
document schema profiles.  Every step is a DataFrame, Spark SQL or
``pyspark.ml`` job; nothing is pulled through the driver except bounded
lookup tables (a lexicon, a stop-word list, partition offsets) and scalar
metrics.

Layout:

* ``forkrank.sources``   -- table loading with explicit schemas, readers and writers.
* ``forkrank.functions`` -- column expressions (text cleaning, tokens, document
  predicates, hash buckets).
* ``forkrank.operators`` -- reusable DataFrame operators (indexing, sampling,
  profiling, Naive Bayes, sentiment, recommenders, topics, metrics).
* ``forkrank.plans``     -- end-to-end jobs taking ``(spark, source_dir)``.
* ``forkrank.streaming`` -- Structured Streaming versions of the ingest and
  scoring jobs.
"""

__version__ = "0.1.0"
