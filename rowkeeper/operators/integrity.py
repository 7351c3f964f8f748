"""Integrity rules as set-wide DataFrame checks.

Every check returns violations in one shape, so that checks can be unioned:
``table_name, rule, column_name, key, n_rows`` where ``key`` is the offending
row's id (or the offending value) written as text and ``n_rows`` counts the
rows that share it.  Checks aggregate on the executors; only the violation
rows leave them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.spec import TableSpec

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "key", "n_rows"]
VIOLATION_DDL = "table_name string, rule string, column_name string, key string, n_rows bigint"


def _shape(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.col("column_name").cast("string"),
        F.col("key").cast("string"),
        F.col("n_rows").cast("bigint"),
    )


def _per_column(df: DataFrame, table: str, rule: str, key: str, tests: Mapping[str, Column]) -> DataFrame:
    """One scan for several columns: tag each row with the columns it breaks."""
    tags = F.filter(
        F.array(*[F.when(t, F.lit(c)) for c, t in tests.items()]),
        lambda x: x.isNotNull(),
    )
    hits = (
        df.select(F.col(key).cast("string").alias("key"), tags.alias("tags"))
        .where(F.size("tags") > 0)
        .select("key", F.explode("tags").alias("column_name"))
    )
    return _shape(hits.groupBy("column_name", "key").agg(F.count(F.lit(1)).alias("n_rows")), table, rule)


def trimmed_length(c: Column) -> Column:
    """Length in characters once trailing spaces (U+0020 only) are ignored."""
    return F.char_length(F.rtrim(c))


def fit_length(c: Column, limit: int) -> Column:
    """The stored value: cut to ``limit`` characters when the excess is only spaces."""
    return F.when((F.char_length(c) > limit) & (trimmed_length(c) <= limit), F.substring(c, 1, limit)).otherwise(c)


def round_half_away(c: Column, scale: int) -> Column:
    """Round a decimal half away from zero (``round`` uses HALF_UP on magnitudes)."""
    return F.round(c, scale)


def decimal_fits(c: Column, precision: int, scale: int) -> Column:
    """True when the value, rounded to ``scale`` places, fits ``decimal(precision, scale)``."""
    bound = F.lit(10 ** (precision - scale)).cast(f"decimal({precision - scale + 1},0)")
    return F.abs(round_half_away(c, scale)) < bound


def check_not_null(df: DataFrame, table: str, key: str, columns: Sequence[str]) -> DataFrame:
    """NULLs in required columns; ``key`` is the row's id (NULL when the id is NULL)."""
    return _per_column(df, table, "not_null", key, {c: F.col(c).isNull() for c in columns})


def check_length(df: DataFrame, table: str, key: str, limits: Mapping[str, int]) -> DataFrame:
    """Strings longer than their limit once trailing spaces are ignored; NULLs pass."""
    tests = {c: F.coalesce(trimmed_length(F.col(c)) > n, F.lit(False)) for c, n in limits.items()}
    return _per_column(df, table, "length", key, tests)


def check_numeric(df: DataFrame, table: str, key: str, column: str, precision: int, scale: int) -> DataFrame:
    """Amounts that do not fit ``decimal(precision, scale)`` after rounding half away from zero."""
    bad = F.col(column).isNotNull() & ~decimal_fits(F.col(column), precision, scale)
    return _per_column(df, table, "numeric", key, {column: bad})


def _dealt(df: DataFrame, column: str) -> DataFrame:
    """Rows dealt by ``column`` over all shuffle partitions of the session.

    Adaptive execution merges partitions by their compressed size.  Ids
    compress so well that a merged one can hold many millions of them, all
    of which a task then has in memory; a given number stays as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def _held_twice(df: DataFrame, column: str) -> DataFrame:
    """(k, n_rows): non-NULL values of ``column`` held by two or more rows."""
    values = df.select(F.col(column).alias("k")).where("k is not null")
    return _dealt(values, "k").groupBy("k").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row."""
    empty = df.where(F.col(key).isNull()).groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n_rows"))
    bad = _held_twice(df, key).unionByName(empty)
    return _shape(bad.select(F.lit(key).alias("column_name"), F.col("k").alias("key"), "n_rows"), table, "primary_key")


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values held by two or more rows, compared exactly; NULLs never collide."""
    return _shape(_held_twice(df, column).select(F.lit(column).alias("column_name"), F.col("k").alias("key"), "n_rows"), table, "unique")


def check_foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL references that equal no parent key, counted per missing value.

    The planner broadcasts the parent keys when they are few; otherwise both
    sides are dealt over all shuffle partitions.  Only references without a
    parent are counted, so no task holds all the others.
    """
    refs = child.select(F.col(column).alias("ref")).where("ref is not null")
    keys = parent.select(F.col(parent_column).alias("ref")).where("ref is not null")
    missing = refs.join(_dealt(keys, "ref"), "ref", "left_anti").groupBy("ref").agg(F.count(F.lit(1)).alias("n_rows"))
    return _shape(missing.select(F.lit(column).alias("column_name"), F.col("ref").alias("key"), "n_rows"), table, "foreign_key")


def check_row_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Not-null, length and numeric rules of one table in a single scan and aggregation.

    Each row is tagged with every (rule, column) it breaks; the tags are
    exploded and counted per key, so the table is read once for all three.
    """
    tests = []
    for c in spec.not_null:
        tests.append(("not_null", c, F.col(c).isNull()))
    for c, n in spec.max_length.items():
        tests.append(("length", c, F.coalesce(trimmed_length(F.col(c)) > n, F.lit(False))))
    for c, (p, s) in spec.decimals.items():
        tests.append(("numeric", c, F.col(c).isNotNull() & ~decimal_fits(F.col(c), p, s)))
    tags = F.filter(
        F.array(*[F.when(t, F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"))) for r, c, t in tests]),
        lambda x: x.isNotNull(),
    )
    hits = (
        df.select(F.col(spec.key).cast("string").alias("key"), tags.alias("tags"))
        .where(F.size("tags") > 0)
        .select("key", F.explode("tags").alias("t"))
        .groupBy(F.col("t.rule").alias("rule"), F.col("t.column_name").alias("column_name"), "key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return hits.select(F.lit(spec.name).alias("table_name"), "rule", "column_name", "key", "n_rows")


def validate_tables(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Every declared rule of every table, as one union of violations."""
    parts = []
    for name, spec in specs.items():
        df = tables[name]
        parts.append(check_row_rules(df, spec))
        parts.append(check_primary_key(df, name, spec.key))
        for col in spec.unique:
            parts.append(check_unique(df, name, col))
        for fk in spec.foreign_keys:
            parts.append(check_foreign_key(df, name, fk.column, tables[fk.parent], fk.parent_column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_amounts(df: DataFrame, column: str, precision: int, scale: int) -> DataFrame:
    """Fit amounts to ``decimal(precision, scale)``: round half away from zero, flag misfits.

    ``fits`` is NULL for a NULL amount, false when the rounded amount is too
    large (the amount then becomes NULL), true otherwise.
    """
    c = F.col(column)
    ok = decimal_fits(c, precision, scale)
    rounded = round_half_away(c, scale)
    return df.withColumn("fits", F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(ok)).withColumn(
        column, F.when(ok, rounded.cast(f"decimal({precision},{scale})"))
    )


def _deleted_keys(parent: DataFrame, key: str, predicate: Column) -> DataFrame:
    return parent.where(F.coalesce(predicate, F.lit(False))).select(F.col(key).alias("_deleted")).where("_deleted is not null").distinct()


def delete_set_null(parent: DataFrame, parent_key: str, predicate: Column, child: DataFrame, child_column: str) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows; children that referred to them keep their row with a NULL reference.

    Returns ``(parent_left, child_changed)``.  A row whose predicate is NULL
    is kept.  The children keep their order-free bag of rows, repeats included.
    """
    kept = parent.where(~F.coalesce(predicate, F.lit(False)))
    gone = _deleted_keys(parent, parent_key, predicate).withColumn("_hit", F.lit(True))
    joined = child.join(gone, F.col(child_column) == F.col("_deleted"), "left")
    changed = joined.withColumn(
        child_column, F.when(F.col("_hit"), F.lit(None).cast(child.schema[child_column].dataType)).otherwise(F.col(child_column))
    ).select(*child.columns)
    return kept, changed


def delete_cascade(parent: DataFrame, parent_key: str, predicate: Column, child: DataFrame, child_column: str) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows and every child row that refers to a deleted key.

    Returns ``(parent_left, child_left)``.  Children with a NULL or other
    reference, orphans included, stay unchanged.
    """
    kept = parent.where(~F.coalesce(predicate, F.lit(False)))
    gone = _deleted_keys(parent, parent_key, predicate)
    left = child.join(gone, F.col(child_column) == F.col("_deleted"), "left_anti")
    return kept, left


def conform_schema(batch: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Fit a batch to a declared table: its columns in order, values cast, missing columns NULL.

    Decimal columns are rounded half away from zero and become NULL when
    they do not fit (flag them first with ``check_numeric``); other values
    are cast with ``try_cast``, so a value that does not convert is NULL
    rather than an error.  Columns named in ``keep`` (say, ``batch_id``)
    are carried along unchanged.
    """
    cols = []
    for f in spec.schema.fields:
        if f.name not in batch.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name in spec.decimals:
            p, s = spec.decimals[f.name]
            c = F.col(f.name)
            cols.append(F.when(decimal_fits(c, p, s), round_half_away(c, s).cast(f"decimal({p},{s})")).alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return batch.select(*cols, *keep)
