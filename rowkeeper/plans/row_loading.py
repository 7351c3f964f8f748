"""Loading row by row: a bad row costs only itself, not its batch.

Rows are offered one after another, and each is judged against those stored
before it.  No row is visited in turn here.  Rules that look at one row, or
at its parent, are flags on all rows at once.  Of the rows that pass them,
the first to come with a key gets in, which is a minimum per key.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators.integrity import fit_length, round_half_away
from rowkeeper.operators.rules import rule_flags
from rowkeeper.session import pin
from rowkeeper.sources.store import BatchStore
from rowkeeper.spec import LOAD_ORDER, TableSpec

REASONS = ("foreign_key", "length", "not_null", "numeric", "primary_key", "unique")


def _fitted(spec: TableSpec, column: str) -> Column:
    """A column's value as it is stored: names cut to their length, amounts rounded."""
    value = F.col(column)
    if column in spec.max_length:
        value = fit_length(value, spec.max_length[column])
    if column in spec.decimals:
        value = round_half_away(value, spec.decimals[column][1])
    return value.cast(spec.schema[column].dataType)


def first_come(rows: DataFrame, spec: TableSpec, turn: Column) -> DataFrame:
    """The rows that get in when each, at its ``turn``, needs a key and unique values that no row in the table has.

    ``turn`` is a struct of the row's columns that ends with its number ``_at``.  With one key
    column that is the first row of each key.  With more, a row that is the first for all of its
    values is in and those that share a value with it are out, which can make others the first:
    this repeats until no row is left.
    """
    keys, left, stored = [spec.key, *spec.unique], rows, None
    while True:
        firsts = [left.groupBy(_fitted(spec, k).alias("_value")).agg(F.min(turn).alias("_turn")).select("_turn.*") for k in keys]
        now = pin(reduce(lambda a, b: a.join(b.select("_at"), "_at", "left_semi"), firsts))
        stored = now if stored is None else stored.unionByName(now)
        if len(keys) == 1:
            return stored
        for k in keys:
            left = left.join(now.select(_fitted(spec, k).alias("_taken")), _fitted(spec, k) == F.col("_taken"), "left_anti")
        left = pin(left)
        if left.isEmpty():
            return stored


def judge_rows(batch: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(stored rows in their declared types with ``batch_id``, rows kept out as they came with ``rules``).

    Rows come by batch, then by their other columns from left to right, NULLs first.  Of equal
    rows one can get in.  ``rules`` has every rule that a row broke at its turn, in alphabetical order.
    """
    columns = ["batch_id", *[c for c in batch.columns if c != "batch_id"]]
    turn = F.struct(*columns, "_at")
    flags = ("not_null", "length", "numeric", "foreign_key")
    rows = pin(rule_flags(batch.withColumn("_at", F.monotonically_increasing_id()), spec, parent_keys=parents, rules=flags))
    sound = reduce(lambda a, b: a & b, [~F.col(f"_{f}") for f in flags])
    stored = first_come(rows.where(sound).select(*columns, "_at"), spec, turn)

    judged = rows.drop("_primary_key", "_unique")
    for rule, keys in {"primary_key": [spec.key], "unique": spec.unique}.items():
        judged = judged.withColumn(f"_{rule}", F.lit(False))
        for k in keys:
            holders = stored.select(_fitted(spec, k).alias("_value"), turn.alias("_holder"))
            judged = judged.join(holders, _fitted(spec, k) == F.col("_value"), "left")
            judged = judged.withColumn(f"_{rule}", F.col(f"_{rule}") | F.coalesce(F.col("_holder") < turn, F.lit(False)))
            judged = judged.drop("_value", "_holder")
    broken = F.array_compact(F.array(*[F.when(F.col(f"_{r}"), r) for r in REASONS]))
    kept_out = judged.select(*batch.columns, broken.alias("rules")).where(F.size("rules") > 0)
    return stored.select(*[_fitted(spec, c).alias(c) for c in spec.columns], "batch_id"), kept_out


def load_valid_rows(spark: SparkSession, batches: Mapping[str, DataFrame], store_root: str, set_aside: str) -> DataFrame:
    """Fill an empty store with every row that breaks no rule; write the others to ``set_aside``, a folder per table.

    All departments come first, then all employees, then all salaries, so a salary may be in an
    earlier batch than its employee.  The rows set aside keep all their columns, to be mended and
    offered again.  Returns table_name, batch_id, key and rules for each of them.
    """
    store = BatchStore(spark, store_root)
    if store.state().version:
        raise FileExistsError(f"{store_root} holds a database already")
    added: dict[str, DataFrame] = {}
    decisions, parts = {}, []
    for name in LOAD_ORDER:
        spec = store.specs[name]
        added[name], kept_out = judge_rows(batches[name], spec, added)
        kept_out.write.parquet(f"{set_aside}/{name}")
        out = spark.read.schema(kept_out.schema).parquet(f"{set_aside}/{name}")
        parts.append(out.select(F.lit(name).alias("table_name"), "batch_id", F.col(spec.key).cast("bigint").alias("key"), "rules"))
        offered = added[name].select("batch_id", F.lit(1).alias("_in")).unionByName(out.select("batch_id", F.lit(0).alias("_in")))
        counts = offered.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("_in").alias("n_kept"))
        decisions[name] = counts.withColumn("accepted", F.lit(True)).collect()
    store.replace(store.state(), added, decisions)
    return reduce(DataFrame.unionByName, parts)
