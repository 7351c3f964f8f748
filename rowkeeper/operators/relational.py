"""Projections, filters, lookups, joins and aggregates over stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AmbiguousLookup(RuntimeError):
    """A lookup meant to find one row found several."""


def project(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Choose and rename columns (``{new_name: source}``), keeping every row."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(new) for new, src in columns.items()])
    return df.select(*columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; the value is a literal, never query text."""
    return df.where(F.col(column) == F.lit(value))


def lookup_single(lookup: DataFrame, name_column: str, value, key_column: str):
    """The one key whose ``name_column`` equals ``value``; ``None`` when nothing matches.

    Two or more matches raise ``AmbiguousLookup``, as a scalar subquery that
    returns several rows does.  At most two keys are read.
    """
    hits = filter_equals(lookup, name_column, value).select(key_column).limit(2).collect()
    if len(hits) > 1:
        raise AmbiguousLookup(f"{name_column} = {value!r} matches more than one row")
    return hits[0][0] if hits else None


def filter_by_lookup(df: DataFrame, column: str, lookup: DataFrame, name_column: str, value, key_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals the single key found by name.

    The key is resolved first (both scans push the equality into Parquet),
    then applied as a literal predicate, so the big scan is filtered at the
    source.  No match gives no rows; several matches fail.
    """
    key = lookup_single(lookup, name_column, value, key_column)
    if key is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(key))


def exists_where(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: whether any row matches; the scan stops at the first match."""
    return df.sparkSession.createDataFrame([(not df.where(predicate).isEmpty(),)], "found boolean")


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join; unmatched and NULL keys drop out, repeats multiply."""
    return left.join(right, on, "inner")


def join_chain(first: DataFrame, steps: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Follow keys across tables: ``first`` joined to each ``(table, key)`` in turn."""
    out = first
    for table, key in steps:
        out = out.join(table, key, "inner")
    return out


def count_rows(df: DataFrame, where: Column | None = None, alias: str = "n_rows") -> DataFrame:
    """One row with the number of rows, after an optional filter."""
    if where is not None:
        df = df.where(where)
    return df.agg(F.count(F.lit(1)).alias(alias))


def group_min_max(df: DataFrame, keys: Sequence[str], value: str, min_alias: str | None = None, max_alias: str | None = None) -> DataFrame:
    """Minimum and maximum per group, keeping the value's type; NULLs ignored."""
    return df.groupBy(*keys).agg(
        F.min(value).alias(min_alias or f"min_{value}"),
        F.max(value).alias(max_alias or f"max_{value}"),
    )
