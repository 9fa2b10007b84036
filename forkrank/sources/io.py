"""Readers and sinks of exchange files: JSON lines, id lists and rating CSVs.

Every file set is written to a new version of its own (see
``forkrank.sources.versions``), so that what was read from an earlier one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkrank.sources.versions import save_version

RATINGS_CSV_HEADER = "user_id,business_id,stars"


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One JSON object per line; with no schema each line becomes one variant
    column ``doc`` so that missing and null keys stay apart."""
    if schema is None:
        return spark.read.option("singleVariantColumn", "doc").json(path)
    return spark.read.schema(schema).json(path)


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register the frames as temporary views and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def write_id_list(ids: DataFrame, root: str, col: str | None = None) -> str:
    """Distinct ids, one per line, no header, unordered; returns the folder written."""
    name = col or ids.columns[0]
    lines = ids.select(F.col(name).cast("string").alias("value")).distinct()
    return save_version(ids.sparkSession, root, lines.write.text)


def read_id_list(spark: SparkSession, path: str, col: str = "business_id") -> DataFrame:
    """One id per line, no header; every line is kept."""
    return spark.read.text(path).toDF(col)


def write_ratings_csv(df: DataFrame, root: str) -> str:
    """CSV with a header and no index column; returns the folder written."""
    rows = df.select("user_id", "business_id", "stars")
    return save_version(df.sparkSession, root, rows.write.option("header", True).csv)


def read_ratings_csv(spark: SparkSession, path: str, header: str = RATINGS_CSV_HEADER) -> DataFrame:
    """Integer ``user_id, business_id, stars`` by position.

    Lines equal to the header are skipped wherever they occur (every part
    file carries one).  A line that is not three integers raises an error
    and stops the job, since ANSI casts fail instead of yielding NULL."""
    lines = spark.read.text(path).where(F.col("value") != header)
    parts = F.split(F.col("value"), ",")
    checked = lines.select(
        F.when(F.size(parts) == 3, parts)
        .otherwise(F.raise_error(F.concat(F.lit("malformed ratings line: "), F.col("value"))))
        .alias("p"))
    return checked.select(*[F.col("p")[i].cast("int").alias(n)
                            for i, n in enumerate(["user_id", "business_id", "stars"])])
