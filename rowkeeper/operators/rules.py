"""Row-level rule flags: which rows of a table break which declared rule.

``operators.integrity`` reports violations grouped by key; loads and restores
need the rows themselves (to reject a batch, or to count rows breaking at
least one rule).  ``rule_flags`` adds one boolean column per rule.  Rules
that compare rows (keys, unique values, references) are evaluated within
``group`` columns: a load batch, or one dump file's database.

Repeated keys are found by aggregating first (partial counts per task, so a
hot key costs one row per task) and joining the few repeated keys back; no
window is partitioned by a key that may hold a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.operators.integrity import decimal_fits, trimmed_length
from rowkeeper.spec import TableSpec

RULES = ("not_null", "length", "numeric", "primary_key", "unique", "foreign_key")


def repeated(df: DataFrame, cols: Sequence[str], flag: str) -> DataFrame:
    """Rows of ``df`` with ``flag`` true when their non-NULL ``cols`` value is held by two or more rows."""
    keys = (
        df.where(F.col(cols[-1]).isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select(*cols, F.lit(0).alias("_deal"), F.lit(True).alias(flag))
    )
    # Rows without a value match nothing, but would all meet in one task; their other columns deal them out.
    deal = F.when(F.col(cols[-1]).isNull(), F.pmod(F.hash(*df.columns), F.lit(1 << 20))).otherwise(0)
    return df.withColumn("_deal", deal).join(keys, [*cols, "_deal"], "left").drop("_deal").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def missing_reference(df: DataFrame, group: Sequence[str], column: str, parent_keys: DataFrame, parent_column: str, flag: str) -> DataFrame:
    """Flag rows whose non-NULL ``column`` matches no ``parent_column`` within the same group."""
    keys = (
        parent_keys.select(*[F.col(g).alias(f"_pk_{g}") for g in group], F.col(parent_column).alias("_ref"))
        .where("_ref is not null")
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    cond = [F.col(column) == F.col("_ref")] + [F.col(g) == F.col(f"_pk_{g}") for g in group]
    joined = df.join(keys, cond, "left")
    out = joined.withColumn(flag, F.col(column).isNotNull() & F.col("_found").isNull())
    return out.drop("_ref", "_found", *[f"_pk_{g}" for g in group])


def rule_flags(
    df: DataFrame,
    spec: TableSpec,
    group: Sequence[str] = (),
    parent_keys: Mapping[str, DataFrame] | None = None,
    rules: Sequence[str] = RULES,
) -> DataFrame:
    """Add ``_not_null``, ``_length``, ``_numeric``, ``_primary_key``, ``_unique``, ``_foreign_key``.

    ``parent_keys`` maps a parent table name to a DataFrame holding the
    ``group`` columns and the parent key column; references are checked
    only for parents given.  Columns for rules not requested are false.
    """
    g = list(group)
    out = df
    false = F.lit(False)
    nn = false
    if "not_null" in rules:
        for c in spec.not_null:
            nn = nn | F.col(c).isNull()
    out = out.withColumn("_not_null", nn)
    ln = false
    if "length" in rules:
        for c, n in spec.max_length.items():
            ln = ln | F.coalesce(trimmed_length(F.col(c)) > n, false)
    out = out.withColumn("_length", ln)
    nm = false
    if "numeric" in rules:
        for c, (p, s) in spec.decimals.items():
            nm = nm | (F.col(c).isNotNull() & ~decimal_fits(F.col(c), p, s))
    out = out.withColumn("_numeric", nm)
    if "primary_key" in rules:
        out = repeated(out, g + [spec.key], "_pk_rep").withColumn("_primary_key", F.col(spec.key).isNull() | F.col("_pk_rep")).drop("_pk_rep")
    else:
        out = out.withColumn("_primary_key", false)
    uq = false
    if "unique" in rules:
        for i, c in enumerate(spec.unique):
            out = repeated(out, g + [c], f"_uq{i}")
            uq = uq | F.col(f"_uq{i}")
    out = out.withColumn("_unique", uq).drop(*[f"_uq{i}" for i in range(len(spec.unique))])
    fk = false
    if "foreign_key" in rules and parent_keys:
        for i, f in enumerate(spec.foreign_keys):
            if f.parent in parent_keys:
                out = missing_reference(out, g, f.column, parent_keys[f.parent], f.parent_column, f"_fk{i}")
                fk = fk | F.col(f"_fk{i}")
    out = out.withColumn("_foreign_key", fk).drop(*[f"_fk{i}" for i in range(len(spec.foreign_keys))])
    return out


def any_rule(prefix: str = "_") -> F.Column:
    c = F.lit(False)
    for r in RULES:
        c = c | F.col(f"{prefix}{r}")
    return c
