"""Predicates and typed getters over open JSON documents held as variants.

Documents are parsed from their raw text with ``try_parse_json`` so that a
key holding JSON null stays distinct from a missing key: looking a key up
in ``cast(v as map<string, variant>)`` gives a variant null for the first
and SQL NULL for the second.  A struct schema would lose the difference.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_document(text: Column) -> Column:
    """Variant of a JSON text, or NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def parse_whole_document(text: Column) -> Column:
    """Like ``parse_document``, but NULL also when anything follows the document.

    The parser stops at the end of the first value.  What follows it cannot
    be right both inside an array of one element and inside an object."""
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(alone) == 1, child(F.try_parse_json(F.concat(F.lit('{"doc":'), text, F.lit("}"))), "doc"))


def variant_type(v: Column) -> Column:
    """The variant's type name as ``schema_of_variant`` spells it (NULL for SQL NULL)."""
    return F.when(v.isNotNull(), F.schema_of_variant(v))


def as_object(v: Column) -> Column:
    """``map<string, variant>`` of an object variant, NULL for anything else."""
    return F.when(variant_type(v).startswith("OBJECT"), v.try_cast("map<string,variant>"))


def as_array(v: Column) -> Column:
    """``array<variant>`` of an array variant, NULL for anything else."""
    return F.when(variant_type(v).startswith("ARRAY"), v.try_cast("array<variant>"))


def child(v: Column, key: str) -> Column:
    """Value under ``key`` of an object: variant null when the key holds JSON
    null, SQL NULL when the key is missing or ``v`` is not an object."""
    if "'" in key or "\\" in key:  # a variant path cannot quote these
        return F.element_at(as_object(v), F.lit(key))
    return F.try_variant_get(v, f"$['{key}']", "variant")


def lookup(v: Column, path: Sequence[str]) -> Column:
    """Walk a path of object keys."""
    out = v
    for key in path:
        out = child(out, key)
    return out


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def path_exists(v: Column, path: Sequence[str]) -> Column:
    """The key is present, even when it holds JSON null."""
    return lookup(v, path).isNotNull()


def path_not_null(v: Column, path: Sequence[str]) -> Column:
    """The key is present and does not hold JSON null."""
    got = lookup(v, path)
    return got.isNotNull() & ~is_json_null(got)


def path_is_boolean(v: Column, path: Sequence[str], value: bool) -> Column:
    """Type-strict equality with a JSON boolean: the string "True" and the
    number 1 never match, and a missing key matches neither value."""
    got = lookup(v, path)
    typed = variant_type(got) == "BOOLEAN"
    return F.coalesce(typed & (got.try_cast("boolean") == F.lit(value)), F.lit(False))


def any_path_exists(v: Column, paths: Iterable[Sequence[str]]) -> Column:
    """OR of ``path_exists`` over several paths."""
    out = F.lit(False)
    for path in paths:
        out = out | path_exists(v, path)
    return out


def has_any(arr: Column, values: Iterable[str]) -> Column:
    """Some element equals one of ``values`` exactly; NULL arrays give false."""
    wanted = F.array(*[F.lit(x) for x in values])
    return F.coalesce(F.arrays_overlap(arr, wanted), F.lit(False))


def has_none(arr: Column, values: Iterable[str]) -> Column:
    """No element equals one of ``values``; empty and NULL arrays pass."""
    wanted = list(values)
    matches = F.size(F.filter(F.coalesce(arr, F.array().cast("array<string>")),
                              lambda x: x.isin(wanted)))
    return matches == 0


def get_string(v: Column) -> Column:
    """String value of a variant holding a JSON string, NULL otherwise."""
    return F.when(variant_type(v) == "STRING", v.try_cast("string"))


def get_double(v: Column) -> Column:
    """Numeric value as double, NULL for other types and JSON null."""
    t = variant_type(v)
    is_number = t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")
    return F.when(is_number, v.try_cast("double"))


def get_int(v: Column) -> Column:
    """Integral value as int, NULL for fractions, other types and JSON null."""
    t = variant_type(v)
    return F.when(t.isin(*INTEGER_TYPES), v.try_cast("int"))


def get_string_array(v: Column) -> Column:
    """Array of strings in given order, repeats kept; non-string elements
    become NULL; NULL when the value is missing, JSON null or not an array."""
    return F.transform(as_array(v), lambda e: get_string(e))
