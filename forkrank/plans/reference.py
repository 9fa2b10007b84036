"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file in ``sql/`` computes one job's result over the raw tables
registered as views under their table names.  Business-document queries
share ``businesses_view.sql``, which builds the one-document-per-business
``flags`` relation they select from; jobs over rated reviews share
``_rated_reviews_prefix.sql`` (the ``rated`` relation) and topic-model inputs
share ``_content_tokens_prefix.sql`` (the ``content`` relation).  The test-suite runs these against
the same Parquet files and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

BUSINESS_PREFIX = "businesses_view"
RATED_PREFIX = "_rated_reviews_prefix"
CONTENT_PREFIX = "_content_tokens_prefix"

# Which SQL file states which job, and whether it needs the business prefix.
JOB_SQL = {
    "extract_allow_list": ("allow_list_ids", False),
    "build_user_index": ("user_index", False),
    "build_business_index": ("business_index", False),
    "prepare_rating_triples": ("rating_triples", False),
    "split_ratings": ("review_split", False),
    "frequency_index_users": ("user_activity_index", False),
    "dedupe_labelled_reviews": ("labelled_texts", False),
    "binary_labels": ("review_labels", False),
    "select_restaurants": ("restaurant_ids", True),
    "restaurant_selection_counts": ("restaurant_selection_totals", True),
    "takeout_flag_counts": ("takeout_states", True),
    "distinct_categories": ("category_usage", True),
    "audit_allow_list": ("allow_list_audit", True),
    "restaurant_market_report": ("restaurant_market", True),
    "restaurant_review_summary": ("restaurant_activity", True),
    "restaurant_attribute_counts": ("attribute_states", True),
    "restaurant_cooccurring_categories": ("restaurant_category_usage", True),
    "categories_outside_restaurants": ("outside_category_usage", True),
    "clean_review_text": ("cleaned_review_text", False),
    "distinct_texts_by_rating": ("cleaned_texts_per_rating", False),
    "subsample_ratings": ("review_subsamples", False),
    "update_id_maps": ("extended_user_index", False),
    "index_reviews": ("indexed_reviews", False),
    "prediction_coverage": ("cold_start_coverage", "rated"),
    "item_mean_baseline_rmse": ("business_mean_error", "rated"),
    "user_cold_start_share": ("unseen_in_training", "rated"),
    "naive_bayes_scores": ("naive_bayes_validation_scores", False),
    "tokenize_text": ("review_tokens", False),
    "text_ngrams": ("review_ngrams", False),
    "term_presence_vocabulary": ("presence_vocabulary", False),
    "index_tips": ("indexed_tips", False),
    "content_tokens": ("review_content_tokens", "content"),
    "term_count_vocabulary": ("count_vocabulary", "content"),
}


def sql_text(name: str) -> str:
    return resources.files("forkrank.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(job: str) -> str:
    """The reference SQL of ``job``."""
    name, prefix = JOB_SQL[job]
    body = sql_text(name)
    if prefix == "rated":
        return sql_text(RATED_PREFIX) + body
    if prefix == "content":
        return sql_text(CONTENT_PREFIX) + body
    return (sql_text(BUSINESS_PREFIX) + body) if prefix else body
