"""Row validation for ingest: a reason column, NULL when the row is valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def calendar_day(text: Column) -> Column:
    """The date of a 'YYYY-MM-DD' string naming a real day, else NULL."""
    day = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$") & (F.date_format(day, "yyyy-MM-dd") == text), day)


def review_problem(df: DataFrame) -> Column:
    return (F.when(_blank(F.col("review_id")), "missing review_id")
            .when(_blank(F.col("user_id")), "missing user_id")
            .when(_blank(F.col("business_id")), "missing business_id")
            .when(F.col("stars").isNull() | (F.col("stars") < 1) | (F.col("stars") > 5), "stars outside 1-5")
            .when(calendar_day(F.col("date")).isNull(), "date is not a calendar day"))


TIP_TIME = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"


def tip_day(date: Column) -> Column:
    return F.when(date.rlike(TIP_TIME), calendar_day(F.substring(date, 1, 10)))


def tip_problem(df: DataFrame) -> Column:
    return (F.when(_blank(F.col("user_id")), "missing user_id")
            .when(_blank(F.col("business_id")), "missing business_id")
            .when(tip_day(F.col("date")).isNull(), "date is not a calendar day"))


TIP_KEY = ["user_id", "business_id", "date", "text"]


def merge_tips(rows: DataFrame) -> DataFrame:
    """One row per (user, business, date, text): largest compliment count and the day."""
    return (rows.groupBy(*TIP_KEY).agg(F.max("compliment_count").cast("int").alias("compliment_count"))
            .withColumn("day", tip_day(F.col("date"))))
