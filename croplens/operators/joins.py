"""Equi-joins of the warehouse: enrichment, key lookups and star joins.

Dimension tables here are bounded by the number of distinct names (countries,
years, crops, elements, indicators), not by the fact volume. No join is forced:
Spark broadcasts a side whose size in bytes allows it, also when that shows only
at run time, and otherwise shuffles both and splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def join_inner(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join of two keyed results."""
    return left.join(right, list(on), "inner")


def join_left_enrich(keys: DataFrame, attrs: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add optional attributes; keys without a match get NULLs."""
    return keys.join(attrs, list(on), "left")


def join_key_lookup(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Swap natural names for surrogate keys with a chain of left joins.

    ``lookups`` holds ``(dimension, dimension_name_col, fact_name_col, key_col)``.
    Each dimension is reduced to its distinct (name, key) pairs first, so a
    dimension that repeats a name (one element with two units) cannot multiply
    fact rows. Unmatched names get a NULL key.
    """
    out = df
    for dim, dim_name, fact_name, key in lookups:
        pairs = dim.select(F.col(dim_name).alias("__lk_name"), F.col(key).alias(key)).distinct()
        out = out.join(pairs, out[fact_name] == pairs["__lk_name"], "left").drop("__lk_name")
    return out


def join_fact_to_fact(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Many-to-many left join on shared keys; NULL keys never match."""
    cond: Column | None = None
    for k in keys:
        term = left[k] == right[k]
        cond = term if cond is None else cond & term
    rest = [c for c in right.columns if c not in keys]
    return left.join(right, cond, "left").select(*[left[c] for c in left.columns], *[right[c] for c in rest])


def join_star_using(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join each ``(dimension, key)`` with ``USING`` semantics: the key appears once.

    A key held by two dimension rows yields the fact row once per match, as a
    plain SQL join does.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "left")
    return out
