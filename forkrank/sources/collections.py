"""Named collections of open JSON documents that only grow.

A load reads a file with one document a line and adds it to its collection as a
new version; a load that was cut short is never seen, and no load touches what
the collection already holds.  Lines that are not one JSON object are kept as
text beside the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkrank.functions.documents import parse_whole_document, variant_type
from forkrank.sources.versions import published_versions, save_version

STORED = "doc variant, rejected string"


def write_json_lines(documents: DataFrame, root: str) -> str:
    """Write one JSON text a row as one a line and return the folder written.

    Line breaks, which JSON allows only between its tokens, become spaces."""
    line = F.regexp_replace(F.coalesce(documents.columns[0], F.lit("")), r"[\r\n]", " ").alias("value")
    return save_version(documents.sparkSession, root, documents.select(line).write.text)


def rows_as_json(rows: DataFrame) -> DataFrame:
    """Every row as one JSON object with the columns as keys, nulls included."""
    return rows.select(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("doc"))


def load_collection(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Add the lines of ``path`` to the collection at ``root`` and return this load's rows.

    ``doc`` holds a line's object; ``rejected`` holds the text of a line that is none, an empty one included."""
    doc = parse_whole_document(F.col("value"))
    doc = F.when(variant_type(doc).startswith("OBJECT"), doc)
    lines = (spark.read.option("lineSep", "\n").text(path).withColumn("doc", doc)
             .select("doc", F.when(F.col("doc").isNull(), F.col("value")).alias("rejected")))
    return spark.read.schema(STORED).parquet(save_version(spark, root, lines.write.parquet))


def read_collection(spark: SparkSession, root: str) -> DataFrame:
    """``doc``: the documents of all loads; none for a collection without any."""
    loads = list(published_versions(spark, root))
    rows = spark.read.schema(STORED).parquet(*loads) if loads else spark.createDataFrame([], STORED)
    return rows.where(F.col("doc").isNotNull()).select("doc")
