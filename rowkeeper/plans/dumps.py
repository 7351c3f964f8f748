"""Restoring plain-text dumps into typed tables and validating them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeeper.operators.rules import any_rule, rule_flags
from rowkeeper.session import pin
from rowkeeper.sources import dump
from rowkeeper.spec import COMPANY

# Tables of a dump are typed with the database's own column types: serial and
# integer ids are 32-bit, names text, salaries decimal(10,2).
DUMP_SCHEMAS = {
    "departments": T.StructType([T.StructField("department_id", T.IntegerType()), T.StructField("department_name", T.StringType())]),
    "employees": T.StructType([
        T.StructField("employee_id", T.IntegerType()), T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()), T.StructField("department_id", T.IntegerType()),
    ]),
    "salaries": T.StructType([T.StructField("employee_id", T.IntegerType()), T.StructField("salary", T.DecimalType(10, 2))]),
}


def restore_tables(lines: DataFrame, blk: DataFrame | None = None, rows: DataFrame | None = None) -> dict[str, DataFrame]:
    """Typed tables of every dump file, keyed by table; ``dump_file`` says which database a row is in.

    The decoded rows are pinned once: every table, and every reference
    check between them, reads them again.  ``rows`` may pass pinned ones.
    """
    rows = pin(dump.dump_import(lines, blk)) if rows is None else rows
    return {name: dump.typed_table(rows, name, schema) for name, schema in DUMP_SCHEMAS.items()}


def write_restored(lines: DataFrame, target: str, blk: DataFrame | None = None, rows: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write each dump's typed tables (partitioned by dump file) and counters; read the tables back."""
    spark = lines.sparkSession
    tables = restore_tables(lines, blk, rows)
    out = {}
    for name, df in tables.items():
        df.hint("rebalance", "dump_file").write.partitionBy("dump_file").parquet(f"{target}/{name}")
        # The declared schema keeps dump_file a string, whatever the file names look like.
        out[name] = spark.read.schema(df.schema).parquet(f"{target}/{name}")
    dump.counters(lines).write.parquet(f"{target}/_counters")
    return out


def restore_and_validate(lines: DataFrame, target: str | None = None) -> DataFrame:
    """Per (dump_file, table) present: rows restored and rows breaking at least one rule.

    Each file is its own database, so keys, unique names and references are
    checked within the file.  A value that does not convert to its column's
    type counts as a violation.  Empty blocks give ``n_rows`` 0.  With a
    ``target`` the typed tables and counters are written there first and
    the rules are checked on the written rows, as a restore does.
    """
    blk = pin(dump.blocks(lines))  # few, one per table and dump, and needed twice
    tables = write_restored(lines, target, blk) if target else restore_tables(lines, blk)
    return count_violations(tables, blk)


def count_violations(tables: dict[str, DataFrame], blk: DataFrame) -> DataFrame:
    """The rows and the violations of ``restore_and_validate`` for typed tables and the blocks they came from."""
    present = blk.select("dump_file", "table_name").distinct()
    parts = None
    for name, spec in COMPANY.items():
        parents = {f.parent: tables[f.parent] for f in spec.foreign_keys}
        flagged = rule_flags(tables[name], spec, group=("dump_file",), parent_keys=parents)
        bad = any_rule() | F.col("_unconverted")
        per = flagged.groupBy("dump_file").agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(bad, 1)).alias("n_violations"))
        part = per.withColumn("table_name", F.lit(name))
        parts = part if parts is None else parts.unionByName(part)
    out = present.join(parts, ["dump_file", "table_name"], "left")
    return out.select(
        "dump_file", "table_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_violations", F.lit(0)).cast("bigint").alias("n_violations"),
    )
