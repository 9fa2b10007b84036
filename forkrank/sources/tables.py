"""Explicit schemas of the raw review-site tables and a loader for them.

Reading with a declared schema keeps the plan stable whatever the files
hold and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUSINESS_DOCS = T.StructType([
    T.StructField("oid", T.StringType()),
    T.StructField("doc", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
])

TIPS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("compliment_count", T.IntegerType()),
])

SHELL_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

STOP_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
])

SCHEMAS = {
    "business_docs": BUSINESS_DOCS,
    "reviews": REVIEWS,
    "tips": TIPS,
    "shell_lines": SHELL_LINES,
    "lexicon": LEXICON,
    "stop_terms": STOP_TERMS,
}

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
TIP_COLUMNS = [f.name for f in TIPS.fields]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one table of ``source_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))
