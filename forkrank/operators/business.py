"""Business documents: validation, one row per business, restaurant tests.

A document row is valid when its text parses as a JSON object whose
``business_id`` is a string.  Exported twice, a business keeps the copy with
the smallest ``oid``.  The choice is one grouped aggregate (``min_by``), so
it is a single shuffle on ``business_id`` with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkrank.functions import documents as D

# The twelve attributes whose presence marks a business as a restaurant,
# whatever their value (null and false included).
RESTAURANT_ATTRIBUTES = (
    "DogsAllowed", "DriveThru", "GoodForMeal", "HappyHour", "RestaurantsAttire",
    "RestaurantsCounterService", "RestaurantsDelivery", "RestaurantsGoodForGroups",
    "RestaurantsPriceRange2", "RestaurantsReservations", "RestaurantsTableService",
    "RestaurantsTakeOut",
)

RESTAURANT_CATEGORY = "Restaurants"


def parsed_documents(docs: DataFrame) -> DataFrame:
    """``oid, doc, v, business_id, valid`` for every document row."""
    v = D.parse_document(F.col("doc"))
    return (docs.select("oid", "doc", v.alias("v"))
            .withColumn("business_id", D.get_string(D.child(F.col("v"), "business_id")))
            .withColumn("valid", D.variant_type(F.col("v")).startswith("OBJECT")
                        & F.col("business_id").isNotNull()))


def invalid_documents(docs: DataFrame) -> DataFrame:
    """Rows that are not a JSON object with a string business_id."""
    return parsed_documents(docs).where(~F.col("valid")).select("oid", "doc")


def businesses(docs: DataFrame) -> DataFrame:
    """One row per business: ``business_id, oid, v`` from its smallest-oid copy."""
    valid = parsed_documents(docs).where(F.col("valid"))
    return (valid.groupBy("business_id")
            .agg(F.min_by(F.struct("oid", "doc"), F.col("oid")).alias("first"))
            .select("business_id", F.col("first.oid").alias("oid"),
                    D.parse_document(F.col("first.doc")).alias("v")))


def categories(v: Column) -> Column:
    return D.get_string_array(D.child(v, "categories"))


def attributes(v: Column) -> Column:
    return D.child(v, "attributes")


def in_restaurant_category(v: Column) -> Column:
    return D.has_any(categories(v), [RESTAURANT_CATEGORY])


def has_restaurant_attribute(v: Column) -> Column:
    return D.any_path_exists(attributes(v), [[a] for a in RESTAURANT_ATTRIBUTES])


def is_restaurant(v: Column) -> Column:
    return in_restaurant_category(v) | has_restaurant_attribute(v)


def select_restaurants(docs: DataFrame) -> DataFrame:
    """Distinct ids of businesses in the Restaurants category or carrying any
    restaurant attribute.  Both tests run in one filter over one scan."""
    return businesses(docs).where(is_restaurant(F.col("v"))).select("business_id")


def category_counts(business: DataFrame, where: Column | None = None) -> DataFrame:
    """``category, businesses``: distinct category strings of the chosen
    businesses, each business counting once per category."""
    rows = business if where is None else business.where(where)
    exploded = rows.select("business_id",
                           F.explode(F.array_distinct(categories(F.col("v")))).alias("category"))
    return (exploded.where(F.col("category").isNotNull())
            .groupBy("category").agg(F.count("*").alias("businesses")))
