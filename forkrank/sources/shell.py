"""Recover an id allow-list from the printed output of a database shell.

A printed line counts only when, trimmed, it is one complete JSON object
with exactly one key, ``business_id``, holding a non-empty string.  Banner
lines, paging prompts, ``bye``, blank lines and cut-off lines fail the
parse and are dropped instead of turning into junk ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkrank.functions.documents import child, get_string, parse_document, variant_type


def extract_id(line: Column, field: str = "business_id") -> Column:
    """The id of a one-field printed document, NULL for any other line."""
    v = parse_document(F.regexp_replace(line, r"^\s+|\s+$", ""))
    value = get_string(child(v, field))
    single = F.size(F.map_keys(v.try_cast("map<string,variant>"))) == 1
    return F.when(variant_type(v).startswith("OBJECT") & single & (F.length(value) > 0), value)


def extract_ids(lines: DataFrame, line_col: str = "line", field: str = "business_id",
                out: str = "business_id") -> DataFrame:
    """Distinct ids found in printed lines, one row each."""
    return (lines.select(extract_id(F.col(line_col), field).alias(out))
            .where(F.col(out).isNotNull())
            .distinct())
