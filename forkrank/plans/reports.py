"""Reports on restaurants, their guests' words and the allow-list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkrank.functions import documents as D
from forkrank.functions import text as X
from forkrank.operators import business as B
from forkrank.operators.contrast import contrasting_terms
from forkrank.operators.ratings import distinct_reviews
from forkrank.plans.common import allow_list, tables
from forkrank.plans.text import stop_terms
from forkrank.sources.io import sql_over

# A restaurant has a row for each of its categories, and one without a category
# that counts in the totals, so no level needs a distinct count.
MARKET_REPORT = r"""
WITH rated AS (
  SELECT business_id, count(*) AS reviews, sum(stars) AS stars FROM reviews GROUP BY business_id
), named AS (
  SELECT business_id, lower(regexp_replace(coalesce(city, ''), r'(?U)^\s+|\s+$', '')) AS city,
         transform(coalesce(categories, array()), c -> lower(regexp_replace(c, r'(?U)^\s+|\s+$', ''))) AS categories
  FROM restaurants
), listed AS (
  SELECT business_id, city, explode(array_append(array_distinct(filter(categories, c -> c <> '')), NULL)) AS category
  FROM named
), counted AS (
  SELECT city, category, category IS NULL AS total, coalesce(reviews, 0) AS reviews, stars
  FROM listed LEFT JOIN rated USING (business_id)
), grouped AS (
  SELECT total, CASE grouping_id(total, city, category) WHEN 0 THEN 'city_category' WHEN 1 THEN 'city' ELSE 'all' END AS level,
         city, category, count(*) AS restaurants, sum(reviews) AS reviews, try_divide(sum(stars), sum(reviews)) AS mean_stars
  FROM counted
  GROUP BY GROUPING SETS ((total, city, category), (total, city), (total))
)
SELECT level, city, category, restaurants, reviews, mean_stars FROM grouped WHERE total = (level <> 'city_category')
"""


def restaurant_market_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants, their reviews and mean stars by city and category, by city, and in all."""
    docs, reviews = tables(spark, source_dir, "business_docs", "reviews")
    v = F.col("v")
    restaurants = B.businesses(docs).where(B.is_restaurant(v)).select(
        "business_id", D.get_string(D.child(v, "city")).alias("city"), B.categories(v).alias("categories"))
    return sql_over(spark, MARKET_REPORT, restaurants=restaurants,
                    reviews=distinct_reviews(reviews.select("review_id", "business_id", "stars")))


def audit_allow_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses on which allow-list and documents disagree, with the feedback at stake.

    ``no_document``: none describes it; ``not_listed``: a restaurant that is not on the
    list; ``not_restaurant``: on the list, but its document shows no restaurant.  All
    sources meet in one grouped sum, so a busy business is one row of each partition."""
    docs, reviews, tips = tables(spark, source_dir, "business_docs", "reviews", "tips")
    facts = {"restaurant": "boolean", "listed": "boolean", "reviews": "long", "tips": "long"}

    def rows(ids: DataFrame, **known) -> DataFrame:
        return ids.select("business_id", *[known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in facts.items()])

    seen = (rows(B.businesses(docs), restaurant=B.is_restaurant(F.col("v")))
            .unionByName(rows(allow_list(spark, source_dir), listed=F.lit(True)))
            .unionByName(rows(distinct_reviews(reviews.select("review_id", "business_id")), reviews=F.lit(1)))
            .unionByName(rows(tips, tips=F.lit(1))).where("business_id is not null"))
    known = seen.groupBy("business_id").agg(
        F.max("restaurant").alias("restaurant"), F.coalesce(F.max("listed"), F.lit(False)).alias("listed"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("reviews", "tips")])
    finding = (F.when(F.col("restaurant").isNull(), "no_document").when(F.col("restaurant") & ~F.col("listed"), "not_listed")
               .when(~F.col("restaurant") & F.col("listed"), "not_restaurant"))
    return known.select("business_id", finding.alias("finding"), "reviews", "tips").where("finding is not null")


def restaurant_praise_and_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten words that set each allow-listed business's good reviews (over three stars)
    apart from its others, and the other way round.  Words of the sentiment lexicon are
    left out, so that dishes and service show rather than "great"."""
    reviews, lexicon = tables(spark, source_dir, "reviews", "lexicon")
    judging = [r.term for r in lexicon.select(F.lower(F.regexp_replace("term", "[^A-Za-z0-9]", "")).alias("term")).where("term is not null").collect()]
    words = F.array_distinct(X.content_tokens(F.col("text"), [*stop_terms(spark, source_dir), *judging]))
    listed = (distinct_reviews(reviews.select("review_id", "business_id", "stars", "text"))
              .join(allow_list(spark, source_dir), "business_id", "left_semi").select("business_id", "stars", words.alias("words")))
    found = contrasting_terms(listed, "business_id", "words", F.col("stars") > 3, ("praise", "complaint"))
    return found.withColumnRenamed("texts", "reviews")
