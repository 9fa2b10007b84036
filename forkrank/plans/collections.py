"""Exported JSON files loaded into named collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkrank.functions import documents as D
from forkrank.plans.common import out, tables
from forkrank.sources.collections import load_collection, rows_as_json, write_json_lines


def load_json_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write businesses, reviews and tips as JSON files, add each file to the
    collection of its name, and count what this load brought: documents, those
    loaded and rejected, and the businesses that the loaded ones name."""
    docs, reviews, tips = tables(spark, source_dir, "business_docs", "reviews", "tips")
    report = None
    for name, documents in {"business": docs.select("doc"), "review": rows_as_json(reviews), "tip": rows_as_json(tips)}.items():
        file = write_json_lines(documents, out(spark, source_dir, "exports", name))
        load = load_collection(spark, file, out(spark, source_dir, "collections", name))
        counts = load.agg(F.lit(name).alias("collection"), F.count("*").alias("documents"), F.count("doc").alias("loaded"),
                          F.count("rejected").alias("rejected"),
                          F.countDistinct(D.get_string(D.child(F.col("doc"), "business_id"))).alias("businesses"))
        report = counts if report is None else report.unionByName(counts)
    return report
