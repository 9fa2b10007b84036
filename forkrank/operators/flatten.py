"""Flatten open documents one level into a wide string table.

Top-level lists of strings are joined with commas, top-level objects are
spread into ``parent_child`` columns (one level only; deeper values stay as
JSON text) and other values are rendered as their JSON text.  The set of
columns comes from one distributed pass that lists distinct key names;
only that list of names, not the data, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkrank.functions import documents as D


def render(value: Column) -> Column:
    """A value as text: strings as they are, string lists joined by ',',
    JSON null as NULL and everything else as JSON."""
    t = D.variant_type(value)
    arr = D.as_array(value)
    strings = F.transform(arr, lambda e: D.get_string(e))
    all_strings = F.forall(strings, lambda e: e.isNotNull())
    return (F.when(t == "STRING", value.try_cast("string"))
            .when(t.startswith("ARRAY") & all_strings, F.array_join(strings, ","))
            .when(t == "VOID", F.lit(None).cast("string"))
            .otherwise(F.to_json(value)))


def flatten_records(df: DataFrame, doc: str, keep: Sequence[str] = ()) -> DataFrame:
    """Wide table with one string column per top-level key and one per
    ``parent_child`` pair, in binary order of the column names.

    Names that would clash with a kept column or another key, in any case of
    their letters, get ``_2``, ``_3`` and so on, in the keys' binary order."""
    top = D.as_object(F.col(doc))
    entries = df.select(F.explode(top).alias("k", "val"))
    names = (entries.select(
        "k",
        F.when(D.variant_type(F.col("val")).startswith("OBJECT"),
               F.map_keys(D.as_object(F.col("val")))).alias("children"),
        (~D.variant_type(F.col("val")).startswith("OBJECT")).alias("plain"))
        .select("k", "plain", F.explode_outer("children").alias("c"))
        .select("k", F.when(~F.col("plain"), F.col("c")).alias("c"))
        .distinct())
    columns: dict[str, Column] = {}
    used = {name.lower() for name in keep}
    pairs = sorted((row["k"], row["c"]) if row["c"] is not None else (row["k"],) for row in names.collect())
    for key, *inner in pairs:
        value = D.child(F.col(doc), key)
        wanted = name = "_".join([key, *inner])
        number = 1
        while name.lower() in used:
            number += 1
            name = f"{wanted}_{number}"
        used.add(name.lower())
        columns[name] = (render(D.child(value, inner[0])) if inner
                         else F.when(~D.variant_type(value).startswith("OBJECT"), render(value)))
    return df.select(*keep, *[columns[name].alias(name) for name in sorted(columns)])
