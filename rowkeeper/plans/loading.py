"""Loading jobs: batch appends, the resumable incremental load, snapshots and restores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators import load as L
from rowkeeper.operators.serial import number_batches
from rowkeeper.sources import snapshot
from rowkeeper.sources.store import BatchStore, filter_batches
from rowkeeper.spec import LOAD_ORDER


def incremental_load(spark: SparkSession, batches: Mapping[str, DataFrame], store_root: str) -> tuple[DataFrame, BatchStore]:
    """Load all batches in batch order into the store; each batch makes one version of the three tables.

    Batches already committed to the store (by a stopped or earlier run)
    are skipped; the stored tables stand in for them, and only the other
    batches are settled against that state (see ``operators.load``).
    Stored rows keep their batch ids, so a load that stopped between two
    tables decides the rest as it would have without the stop.
    Returns the per-batch decisions of every batch and the store.
    """
    store = BatchStore(spark, store_root)
    state = store.state()
    done = {name: [int(b) for b in state.batches.get(name, {})] for name in LOAD_ORDER}
    fresh = {name: filter_batches(batches[name], done[name], keep=False) if done[name] else batches[name] for name in LOAD_ORDER}
    prior = store.tables_with_batch(state.version) if state.version else None
    tables = L.load_database(spark, fresh, L.INTERLEAVED, drop_orphans=True, prior=prior).tables()
    store.commit({n: t.added for n, t in tables.items()}, {n: t.decisions.collect() for n, t in tables.items()})
    return store.decisions(), store


def load_rejections(spark: SparkSession, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Why each rejected batch of the incremental load was rejected."""
    result = L.load_database(spark, batches, L.INTERLEAVED, drop_orphans=True)
    parts = [L.rejections(t) for t in result.tables().values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_if_absent(spark: SparkSession, batches: Mapping[str, DataFrame], target: str, work_root: str) -> DataFrame:
    """Build the stored database and snapshot it at ``target``, unless a committed snapshot is there.

    A folder without a manifest counts as absent and is loaded again; the
    stopped attempt's files stay unread.  Returns the stored row count per
    table.
    """
    target = target.rstrip("/")
    if snapshot.has_snapshot(spark, target):
        return snapshot.manifest_rows(spark, target).select("table_name", "n_rows")
    _, store = incremental_load(spark, batches, f"{work_root.rstrip('/')}/store")
    return snapshot.write_snapshot(spark, store.tables(), target).select("table_name", "n_rows")


def batch_conflicts(spark: SparkSession, batches: Mapping[str, DataFrame]) -> DataFrame:
    """For every batch the incremental load rejected, the earlier accepted batches whose keys it repeats."""
    result = L.load_database(spark, batches, L.INTERLEAVED, drop_orphans=True)
    parts = [L.conflicts(t) for t in result.tables().values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_without_ids(store: BatchStore, table: str, load: L.TableLoad, order: list[str], counter: int) -> DataFrame:
    """Store a table's accepted batches under new ids, which follow the counter; the counter is saved with them.

    ``load`` settled the batches without their ids.  Rows take ids in ``order``.  Returns the
    stored rows with their batch and ``position`` in it.
    """
    key = store.specs[table].serial
    numbered, counters = number_batches(load.added, order, counter)
    rows = numbered.withColumn(key, F.col("new_id").cast(store.specs[table].schema[key].dataType)).select("batch_id", "position", *store.specs[table].columns)
    store.commit({table: rows.drop("position")}, {table: load.decisions.collect()}, {b: {table: n} for b, n in counters.items()})
    return rows


def load_staff_without_ids(spark: SparkSession, departments: DataFrame, employees: DataFrame, store_root: str, counter: int) -> DataFrame:
    """Store department batches, then staff batches whose rows the database numbers from ``counter + 1``.

    The given employee ids only order the rows of a batch.  A row sent twice is stored twice.
    Rejected batches take no ids.
    """
    store = BatchStore(spark, store_root)
    known = L.load_departments(spark, departments)
    store.commit({"departments": known.added}, {"departments": known.decisions.collect()})
    staff = L.load_employees(spark, employees, known, L.PARENTS_FIRST, ids=False)
    return load_without_ids(store, "employees", staff, ["employee_id", "first_name", "last_name", "department_id"], counter)


def withdraw_batch(store: BatchStore, batches: Mapping[str, DataFrame], batch_id: int) -> DataFrame:
    """Take a batch back, so that the store ends as if no row of it had ever come.

    Batches before it stay as they are.  Later ones are judged anew, as they
    may have failed or passed because of it.  Readers see all of this as one
    version.  Returns (table_name, key, change) for every row that differs.
    """
    before = store.state().version
    kept = store.before(batch_id)
    later = {n: df.where(F.col("batch_id") > batch_id) for n, df in batches.items()}
    tables = L.load_database(store.spark, later, L.INTERLEAVED, drop_orphans=True, prior=store.rows_of(kept)).tables()
    store.replace(kept, {n: t.added for n, t in tables.items()}, {n: t.decisions.collect() for n, t in tables.items()})
    return version_changes(store, before, store.state().version)


def version_changes(store: BatchStore, old: int, new: int) -> DataFrame:
    """(table_name, key, change) for every key whose row differs between two versions: removed, added or changed."""
    earlier, later, out = store.tables(old), store.tables(new), None
    for name, spec in store.specs.items():
        row = F.struct(*spec.columns)
        sides = [t[name].select(F.col(spec.key).cast("bigint").alias("key"), row.alias(side)) for t, side in ((earlier, "was"), (later, "now"))]
        both = sides[0].join(sides[1], "key", "full").where(~F.col("was").eqNullSafe(F.col("now")))
        change = F.when(F.col("now").isNull(), "removed").when(F.col("was").isNull(), "added").otherwise("changed")
        part = both.select(F.lit(name).alias("table_name"), "key", change.alias("change"))
        out = part if out is None else out.unionByName(part)
    return out
