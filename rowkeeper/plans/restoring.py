"""Working databases made of plain-text dumps: one restored and loaded further, or many merged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators.serial import assign_serial
from rowkeeper.plans.dumps import count_violations, restore_tables
from rowkeeper.plans.loading import incremental_load
from rowkeeper.session import pin, stored
from rowkeeper.sources import dump, snapshot
from rowkeeper.sources.store import BatchStore, filter_batches
from rowkeeper.spec import COMPANY


class RuleBroken(ValueError):
    """Restored rows break a declared rule."""


def _refuse_violations(store: BatchStore) -> None:
    broken = {r["table_name"]: r["n_violations"] for r in snapshot.check_store(store).collect() if r["n_violations"]}
    if broken:
        raise RuleBroken(f"{store.root}: rows that break a rule, by table: {broken}")


def restore_dump(lines: DataFrame, store_root: str) -> BatchStore:
    """Fill a new store from the lines of one dump, its id counters included, and check every rule once the rows are in.

    A counter line names a sequence ``<table>_<column>_seq``.  Its value is
    kept as written, even when it runs ahead of the largest id.
    """
    store = BatchStore(lines.sparkSession, store_root)
    # Stored, the few blocks are known to be small, so every line finds its block without a shuffle.
    rows = dump.dump_import(lines, stored(dump.blocks(lines), "dump-blocks"))
    tables = {n: dump.typed_table(rows, n, spec.schema) for n, spec in COMPANY.items()}
    sequences = {f"{n}_{spec.serial}_seq": n for n, spec in COMPANY.items() if spec.serial}
    counters = {sequences[r["sequence_name"]]: r["last_value"] for r in dump.counters(lines).collect() if r["sequence_name"] in sequences}
    store.restore(tables, counters)
    _refuse_violations(store)
    return store


def back_up(store: BatchStore, path: str) -> DataFrame:
    """Write the stored database as one plain-text dump and return its lines."""
    dump.write_backup(store.spark, store.tables(), store.specs, snapshot.stored_counters(store), path)
    return dump.read_dump_text(store.spark, path, as_one=True)


def restore_and_continue(spark: SparkSession, batches: Mapping[str, DataFrame], work: str) -> BatchStore:
    """Load half of the batches, lose the database, restore it from its dump alone, and load the rest there."""
    every = None
    for df in batches.values():
        every = df.select("batch_id") if every is None else every.union(df.select("batch_id"))
    ids = sorted(r["batch_id"] for r in every.distinct().collect())
    first = ids[: len(ids) // 2]
    _, lost = incremental_load(spark, {n: filter_batches(df, first) for n, df in batches.items()}, f"{work}/lost")
    restored = restore_dump(back_up(lost, f"{work}/dump"), f"{work}/restored")
    incremental_load(spark, {n: filter_batches(df, first, keep=False) for n, df in batches.items()}, restored.root)
    return restored


def merge_dumps(lines: DataFrame, store_root: str) -> tuple[DataFrame, DataFrame]:
    """Merge the databases of all dumps into a new store: departments meet by name, staff get new ids, references follow.

    A database with any row that breaks a rule stays out whole.  Returns the
    merged employees, one row each with the old and the new id, and the
    violations of the databases left out, per table.
    """
    blk = pin(dump.blocks(lines))
    tables = restore_tables(lines, blk)
    left_out = pin(count_violations(tables, blk).where("n_violations > 0"))
    good = {n: df.join(left_out.select("dump_file").distinct(), "dump_file", "left_anti") for n, df in tables.items()}

    departments, last_department = assign_serial(good["departments"].select("department_name").distinct(), ["department_name"], 0)
    staff = good["employees"].select("dump_file", F.col("employee_id").alias("old_employee_id"), "first_name", "last_name", "department_id")
    staff, last_employee = assign_serial(staff, ["dump_file", "old_employee_id"], 0)
    named = good["departments"].select("dump_file", "department_id", "department_name").join(departments.withColumnRenamed("new_id", "new_department_id"), "department_name")
    paid = good["salaries"].select("dump_file", F.col("employee_id").alias("old_employee_id"), "salary")
    merged = pin(staff.join(named, ["dump_file", "department_id"], "left").join(paid, ["dump_file", "old_employee_id"], "left"))

    new_id = F.col("new_id").alias("employee_id")
    store = BatchStore(lines.sparkSession, store_root)
    store.restore(
        {
            "departments": departments.select(F.col("new_id").cast("int").alias("department_id"), "department_name"),
            "employees": merged.select(new_id, "first_name", "last_name", F.col("new_department_id").cast("int").alias("department_id")),
            "salaries": merged.where("salary is not null").select(new_id, "salary"),
        },
        {"departments": last_department, "employees": last_employee},
    )
    _refuse_violations(store)
    return merged.select(new_id, "dump_file", F.col("old_employee_id").cast("bigint").alias("old_employee_id"), "first_name", "last_name", "department_name", "salary"), left_out


def paid_staff(store: BatchStore) -> DataFrame:
    """Every stored employee with the stored salary, NULL if there is none."""
    tables = store.tables()
    return tables["employees"].join(tables["salaries"], "employee_id", "left").select(*COMPANY["employees"].columns, "salary")
