"""Jobs over the exported business documents: restaurant selection,
category and attribute statistics, the typed business table and a flat
one-level export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkrank.functions import documents as D
from forkrank.operators import business as B
from forkrank.operators.flatten import flatten_records
from forkrank.operators.ratings import distinct_reviews
from forkrank.plans.common import out, tables, write_and_read
from forkrank.sources import io


def _businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    (docs,) = tables(spark, source_dir, "business_docs")
    return B.businesses(docs)


def select_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant ids by category or attribute, written as the allow-list."""
    (docs,) = tables(spark, source_dir, "business_docs")
    return io.read_id_list(spark, io.write_id_list(B.select_restaurants(docs), out(spark, source_dir, "restaurant_ids")))


def takeout_flag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses by the state of the take-out flag, in one aggregate."""
    v = B.attributes(F.col("v"))
    key = ["RestaurantsTakeOut"]
    return _businesses(spark, source_dir).agg(
        F.count("*").alias("total"),
        F.count_if(D.path_exists(v, key)).alias("present"),
        F.count_if(D.path_not_null(v, key)).alias("not_null"),
        F.count_if(D.path_is_boolean(v, key, True)).alias("is_true"),
        F.count_if(D.path_is_boolean(v, key, False)).alias("is_false"),
    )


def restaurant_attribute_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present / not-null / true counts for each restaurant attribute, from
    one scan: the twelve attribute tests become columns of one aggregate
    and are then unpivoted."""
    v = B.attributes(F.col("v"))
    aggs = []
    for a in B.RESTAURANT_ATTRIBUTES:
        aggs += [F.count_if(D.path_exists(v, [a])).alias(f"{a}__present"),
                 F.count_if(D.path_not_null(v, [a])).alias(f"{a}__not_null"),
                 F.count_if(D.path_is_boolean(v, [a], True)).alias(f"{a}__is_true")]
    wide = _businesses(spark, source_dir).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("attribute"),
                              F.col(f"{a}__present").alias("present"),
                              F.col(f"{a}__not_null").alias("not_null"),
                              F.col(f"{a}__is_true").alias("is_true"))
                     for a in B.RESTAURANT_ATTRIBUTES])
    return wide.select(F.inline(rows))


def restaurant_selection_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses in total, by category, by attribute and by either."""
    v = F.col("v")
    return _businesses(spark, source_dir).agg(
        F.count("*").alias("total"),
        F.count_if(B.in_restaurant_category(v)).alias("by_category"),
        F.count_if(B.has_restaurant_attribute(v)).alias("by_attribute"),
        F.count_if(B.is_restaurant(v)).alias("restaurants"),
    )


def distinct_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category string with the number of businesses listing it."""
    return B.category_counts(_businesses(spark, source_dir))


def restaurant_cooccurring_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories of businesses in the Restaurants category, anchor included."""
    return B.category_counts(_businesses(spark, source_dir), B.in_restaurant_category(F.col("v")))


def categories_outside_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories of businesses not in the Restaurants category."""
    return B.category_counts(_businesses(spark, source_dir), ~B.in_restaurant_category(F.col("v")))


def restaurant_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant: distinct reviews, mean stars, tip rows, first and last
    review day.  Reviews and tips are aggregated per business before the
    join, so the hot business is one row by then."""
    docs, reviews, tips = tables(spark, source_dir, "business_docs", "reviews", "tips")
    restaurants = B.select_restaurants(docs)
    per_review = (distinct_reviews(reviews.select("review_id", "business_id", "stars", "date"))
                  .groupBy("business_id")
                  .agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars"),
                       F.min("date").alias("_first"), F.max("date").alias("_last")))
    per_tip = tips.groupBy("business_id").agg(F.count("*").alias("tips"))
    return (restaurants.join(per_review, "business_id", "left").join(per_tip, "business_id", "left")
            .select("business_id",
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                    F.col("mean_stars").cast("double"),
                    F.coalesce("tips", F.lit(0)).cast("bigint").alias("tips"),
                    F.try_to_date("_first").alias("first_day"),
                    F.try_to_date("_last").alias("last_day")))


BUSINESS_TABLE_COLUMNS = ["business_id", "oid", "name", "address", "neighborhood", "city", "state",
                          "postal_code", "latitude", "longitude", "stars", "review_count", "is_open",
                          "categories", "attributes", "n_attributes", "n_null_attributes", "hours_days"]


def typed_businesses(docs: DataFrame) -> DataFrame:
    """The typed business table from the smallest-oid copy of each business."""
    v = F.col("v")
    attrs = D.child(v, "attributes")
    attr_map = D.as_object(attrs)
    strings = {c: D.get_string(D.child(v, c)) for c in
               ("name", "address", "neighborhood", "city", "state", "postal_code")}
    return B.businesses(docs).select(
        "business_id", "oid",
        *[col.alias(c) for c, col in strings.items()],
        D.get_double(D.child(v, "latitude")).alias("latitude"),
        D.get_double(D.child(v, "longitude")).alias("longitude"),
        D.get_double(D.child(v, "stars")).alias("stars"),
        D.get_int(D.child(v, "review_count")).alias("review_count"),
        D.get_int(D.child(v, "is_open")).alias("is_open"),
        D.get_string_array(D.child(v, "categories")).alias("categories"),
        F.when(attr_map.isNotNull(), attrs).alias("attributes"),
        F.size(F.map_keys(attr_map)).alias("_n"),
        F.size(F.filter(F.map_values(attr_map), lambda x: F.is_variant_null(x))).alias("_nn"),
        F.size(F.map_keys(D.as_object(D.child(v, "hours")))).alias("_h"),
    ).select(*BUSINESS_TABLE_COLUMNS[:15],
             F.when(F.col("attributes").isNotNull(), F.col("_n")).cast("int").alias("n_attributes"),
             F.when(F.col("attributes").isNotNull(), F.col("_nn")).cast("int").alias("n_null_attributes"),
             F.when(F.col("_h") >= 0, F.col("_h")).cast("int").alias("hours_days"))


def ingest_business_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed business table; unreadable rows go to a quarantine with their
    oid and raw text.  Every run writes both anew."""
    (docs,) = tables(spark, source_dir, "business_docs")
    write_and_read(B.invalid_documents(docs), out(spark, source_dir, "business_quarantine"))
    return write_and_read(typed_businesses(docs), out(spark, source_dir, "business"))


def flatten_business_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-level flat export of the business documents: string lists joined
    with commas and objects spread into ``parent_child`` columns."""
    (docs,) = tables(spark, source_dir, "business_docs")
    valid = B.parsed_documents(docs).where(F.col("valid")).select("oid", "v")
    return flatten_records(valid, "v", keep=["oid"])



def restaurant_rating_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant and month: distinct reviews, mean stars, and the change
    in mean stars against the restaurant's previous reviewed month.

    Reviews are aggregated per (business, month) first, so the window that
    compares consecutive months sees one row per month of one business."""
    from pyspark.sql import Window
    docs, reviews = tables(spark, source_dir, "business_docs", "reviews")
    restaurants = B.select_restaurants(docs)
    monthly = (distinct_reviews(reviews.select("review_id", "business_id", "stars", "date"))
               .join(restaurants, "business_id", "left_semi")
               .withColumn("month", F.date_trunc("month", F.try_to_date("date")).cast("date"))
               .where(F.col("month").isNotNull())
               .groupBy("business_id", "month")
               .agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars")))
    previous = Window.partitionBy("business_id").orderBy("month")
    return monthly.withColumn("change", F.col("mean_stars") - F.lag("mean_stars").over(previous))
