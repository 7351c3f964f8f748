"""Batch loads: each batch is appended all-or-nothing, in batch order.

A batch's fate depends on what earlier batches left in the tables, which
looks sequential.  It is not evaluated batch by batch here.  Instead:

1. Every rule that looks only at the batch itself (required values,
   lengths, amounts, keys repeated inside the batch, references to parents)
   is checked for all batches at once, as flags on the rows.
2. What remains is the conflict between batches: a key (or unique value)
   may not enter if an earlier *accepted* batch holds it.  One job finds
   which batches share a key.  Read in batch order, this graph settles them
   all: a batch is accepted if no earlier accepted one shares a key with it.
3. The rows to add are then one filter: the rows of accepted batches.

Rows stored before the load stay where they are: the new rows look up their
keys there, and a batch that repeats a stored key is rejected.

So a load of N batches costs a handful of distributed jobs, not N, and the
driver only ever holds one status per batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators.integrity import fit_length, round_half_away, trimmed_length
from rowkeeper.session import stored
from rowkeeper.spec import COMPANY

INTERLEAVED = "interleaved"
PARENTS_FIRST = "parents_first"


def accept_in_order(candidates: Iterable[int], held: DataFrame) -> set[int]:
    """Settle which of the candidate batches are accepted: those that share no key with an earlier accepted one.

    ``held`` holds ``(key, batch_id)`` for every key that several batches would
    add.  The driver gets one row for each two batches that share a key,
    however many keys they share.
    """
    holders = held.groupBy("key").agg(F.array_sort(F.collect_set("batch_id")).alias("batches")).where(F.size("batches") > 1).select("batches").distinct()
    pairs = holders.select("batches", F.posexplode("batches").alias("n", "later")).select("later", F.explode(F.slice("batches", F.lit(1), F.col("n"))).alias("earlier"))
    earlier: dict[int, set[int]] = {}
    for r in pairs.distinct().collect():
        earlier.setdefault(r["later"], set()).add(r["earlier"])
    accepted: set[int] = set()
    for b in sorted(candidates):
        if accepted.isdisjoint(earlier.get(b, ())):
            accepted.add(b)
    return accepted


@dataclass
class TableLoad:
    """The outcome of loading one table's batches."""

    name: str
    rows: DataFrame  # every input row with flags, _kept and _batch_ok
    decisions: DataFrame  # batch_id, n_rows, n_kept, accepted
    accepted: set[int]
    prior: DataFrame | None  # rows stored before this load, with the batch that added them (NULL: before every batch)
    plain: DataFrame  # the rows before they were compared with one another

    @property
    def added(self) -> DataFrame:
        """Rows of the batches that this load accepted, with their batch."""
        return _mark_batches(self.plain, self.accepted, "_batch_ok").where("_batch_ok and _kept").select(*COMPANY[self.name].columns, "batch_id")

    @property
    def stored_with_batch(self) -> DataFrame:
        return self.added if self.prior is None else self.prior.unionByName(self.added)

    @property
    def stored(self) -> DataFrame:
        """The stored table after the load, declared columns only."""
        return self.stored_with_batch.select(*COMPANY[self.name].columns)

    def stored_keys(self, key: str) -> DataFrame:
        """Stored key values with the batch that added them."""
        return self.stored_with_batch.select(key, F.col("batch_id").alias("_acc_batch"))


def _settle(spark: SparkSession, name: str, rows: DataFrame, key_cols: Mapping[str, str], prior: DataFrame | None) -> TableLoad:
    """Shared tail of every table load: compare keys with each other and the stored rows, settle batches, build decisions."""
    prior = _with_batch(name, prior)
    plain = stored(rows, f"load-{name}")
    rows, held = plain, None
    for tag in ("id", "name"):
        if tag not in key_cols:
            rows = rows.withColumns({f"_dup_{tag}": F.lit(False), f"_held_{tag}": F.lit(False)})
            continue
        met = _met_again(plain, prior, key_cols[tag])
        rows = _flag_met(rows, met, key_cols[tag], tag)
        part = met.select(F.concat(F.lit(tag), F.lit(":"), F.col("key").cast("string")).alias("key"), "batch_id")
        held = part if held is None else held.unionByName(part)
    summary = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_kept"), 1)).alias("n_kept"),
        F.max(F.col("_kept") & F.col("_intrinsic")).alias("_bad"),
    ).collect()
    sound = [r["batch_id"] for r in summary if not r["_bad"]]
    accepted = set(sound) if held is None else accept_in_order(sound, held)
    rows = _mark_batches(rows, accepted, "_batch_ok")
    decisions = spark.createDataFrame(
        [(name, r["batch_id"], r["n_rows"], r["n_kept"], r["batch_id"] in accepted) for r in summary],
        "table_name string, batch_id bigint, n_rows bigint, n_kept bigint, accepted boolean",
    )
    return TableLoad(name, rows, decisions, accepted, prior, plain)


def _met_again(rows: DataFrame, prior: DataFrame | None, col: str) -> DataFrame:
    """(batch_id, key, _dup, _held) for the values of ``col`` that new rows repeat, or that are stored already.

    All values are counted once.  Those that occur again are few as a rule,
    so what follows is a small job, and the rows needn't be shuffled for it.
    """
    fresh = rows.where(F.col("_kept") & F.col(col).isNotNull()).select(F.col(col).alias("key"), "batch_id")
    seen = fresh.select("key", F.lit(1).alias("_new"), F.lit(False).alias("_held"))
    if prior is not None:
        seen = seen.unionByName(prior.where(F.col(col).isNotNull()).select(F.col(col).alias("key"), F.lit(0).alias("_new"), F.lit(True).alias("_held")))
    again = seen.groupBy("key").agg(F.sum("_new").alias("_new"), F.max("_held").alias("_held")).where("_new > 1 or (_new = 1 and _held)")
    again = stored(again.select("key", "_held"), "keys-again")
    return stored(fresh.join(again, "key").groupBy("batch_id", "key").agg((F.count(F.lit(1)) > 1).alias("_dup"), F.max("_held").alias("_held")), "keys-met")


def _flag_met(rows: DataFrame, met: DataFrame, col: str, tag: str) -> DataFrame:
    """Flag rows whose value of ``col`` their batch holds twice (``_dup_<tag>``) or an earlier load stored (``_held_<tag>``)."""
    flags = {f"_{what}_{tag}": F.coalesce(F.col(f"_{what}"), F.lit(False)) & F.col("_kept") for what in ("dup", "held")}
    # Rows without a value match nothing, but would all meet in one task; their other columns deal them out.
    deal = F.when(F.col(col).isNull(), F.pmod(F.hash(*rows.columns), F.lit(1 << 20))).otherwise(0)
    met = met.select("batch_id", F.col("key").alias(col), F.lit(0).alias("_deal"), "_dup", "_held")
    out = rows.withColumn("_deal", deal).join(met, ["batch_id", col, "_deal"], "left").withColumns(flags).drop("_deal", "_dup", "_held")
    return out.withColumn("_intrinsic", F.col("_intrinsic") | F.col(f"_dup_{tag}") | F.col(f"_held_{tag}"))


def _mark_batches(rows: DataFrame, ids: set[int], flag: str) -> DataFrame:
    """Add ``flag``: whether the row's batch is in ``ids`` (a literal list when short, else a broadcast join)."""
    if len(ids) <= 1000:
        return rows.withColumn(flag, F.col("batch_id").isin(sorted(ids)) if ids else F.lit(False))
    listed = rows.sparkSession.createDataFrame([(b,) for b in sorted(ids)], "batch_id bigint").withColumn(flag, F.lit(True))
    return rows.join(F.broadcast(listed), "batch_id", "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _with_batch(name: str, prior: DataFrame | None) -> DataFrame | None:
    """Stored rows in their declared types with the batch that added them, NULL where that isn't known."""
    if prior is None:
        return None
    batch = F.col("batch_id") if "batch_id" in prior.columns else F.lit(None)
    return prior.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in COMPANY[name].schema.fields], batch.cast("bigint").alias("batch_id"))


def _in_scope(parent: F.Column, mode: str) -> F.Column:
    """Whether the stored parent joined to a child row (NULL if there is none) is visible to the row's batch."""
    if mode == INTERLEAVED:
        return parent.isNotNull() & F.coalesce(F.col("_acc_batch") <= F.col("batch_id"), F.lit(True))
    return parent.isNotNull()


def load_departments(spark: SparkSession, batch: DataFrame, prior: DataFrame | None = None, ids: bool = True) -> TableLoad:
    """Department batches: required id and name, name length, id and name unique across stored rows.

    ``prior`` holds departments stored before this load, if any.  Without
    ``ids`` no rule looks at the given ids, as new ones will take their place.
    """
    spec = COMPANY["departments"]
    limit = spec.max_length["department_name"]
    rows = batch.select(
        "department_id",
        fit_length(F.col("department_name"), limit).alias("department_name"),
        "batch_id",
        trimmed_length(F.col("department_name")).alias("_tlen"),
    )
    rows = rows.select(
        "*",
        (F.col("department_name").isNull() | (F.col("department_id").isNull() & ids)).alias("_not_null"),
        F.coalesce(F.col("_tlen") > limit, F.lit(False)).alias("_length"),
        F.lit(False).alias("_numeric"),
        F.lit(False).alias("_foreign_key"),
        F.lit(True).alias("_kept"),
    )
    rows = rows.withColumn("_intrinsic", F.col("_not_null") | F.col("_length"))
    return _settle(spark, "departments", rows, {"id": "department_id", "name": "department_name"} if ids else {"name": "department_name"}, prior)


def load_employees(
    spark: SparkSession, batch: DataFrame, departments: TableLoad, mode: str, prior: DataFrame | None = None, ids: bool = True
) -> TableLoad:
    """Employee batches: required names and id, name lengths, unique id, existing department.

    Without ``ids`` no rule looks at the given ids, as new ones will take their place.
    """
    spec = COMPANY["employees"]
    limits = spec.max_length
    parents = departments.stored_keys("department_id").withColumnRenamed("department_id", "_dept")
    rows = batch.select(
        "employee_id",
        fit_length(F.col("first_name"), limits["first_name"]).alias("first_name"),
        fit_length(F.col("last_name"), limits["last_name"]).alias("last_name"),
        "department_id",
        "batch_id",
        (F.coalesce(trimmed_length(F.col("first_name")) > limits["first_name"], F.lit(False))
         | F.coalesce(trimmed_length(F.col("last_name")) > limits["last_name"], F.lit(False))).alias("_length"),
    )
    rows = rows.join(parents, F.col("department_id") == F.col("_dept"), "left")
    rows = rows.select(
        *[c for c in rows.columns if c not in ("_dept", "_acc_batch")],
        (F.col("first_name").isNull() | F.col("last_name").isNull() | (F.col("employee_id").isNull() & ids)).alias("_not_null"),
        F.lit(False).alias("_numeric"),
        (F.col("department_id").isNotNull() & ~_in_scope(F.col("_dept"), mode)).alias("_foreign_key"),
        F.lit(True).alias("_kept"),
    )
    rows = rows.withColumn("_intrinsic", F.col("_not_null") | F.col("_length") | F.col("_foreign_key"))
    return _settle(spark, "employees", rows, {"id": "employee_id"} if ids else {}, prior)


def load_salaries(spark: SparkSession, batch: DataFrame, employees: TableLoad, mode: str, drop_orphans: bool, prior: DataFrame | None = None) -> TableLoad:
    """Salary batches: amounts rounded to cents, required and in range, one salary per employee.

    With ``drop_orphans`` rows whose employee is not (yet) stored are
    dropped before the checks, as the repair load does; otherwise they
    reject their batch.
    """
    parents = employees.stored_keys("employee_id").withColumnRenamed("employee_id", "_emp")
    rows = batch.select(
        "employee_id",
        F.col("salary").alias("_raw"),
        round_half_away(F.col("salary"), 2).alias("_rounded"),
        "batch_id",
    )
    rows = rows.join(parents, F.col("employee_id") == F.col("_emp"), "left")
    found = _in_scope(F.col("_emp"), mode)
    if drop_orphans:
        rows = rows.withColumn("_kept", F.col("employee_id").isNotNull() & found).withColumn("_foreign_key", F.lit(False))
    else:
        rows = rows.withColumn("_kept", F.lit(True)).withColumn("_foreign_key", F.col("employee_id").isNotNull() & ~found)
    rows = rows.withColumn("_numeric", F.coalesce(F.abs(F.col("_rounded")) >= F.lit(100000000), F.lit(False)))
    rows = rows.withColumn("salary", F.when(~F.col("_numeric"), F.col("_rounded").cast("decimal(10,2)")))
    rows = rows.drop("_emp", "_acc_batch").withColumn(
        "_not_null", F.col("employee_id").isNull() | F.col("_raw").isNull()
    ).withColumn("_length", F.lit(False))
    rows = rows.withColumn("_intrinsic", F.col("_not_null") | F.col("_numeric") | F.col("_foreign_key"))
    return _settle(spark, "salaries", rows, {"id": "employee_id"}, prior)


@dataclass
class DatabaseLoad:
    departments: TableLoad
    employees: TableLoad
    salaries: TableLoad

    def tables(self) -> dict[str, TableLoad]:
        return {"departments": self.departments, "employees": self.employees, "salaries": self.salaries}

    def decisions(self) -> DataFrame:
        d = self.departments.decisions
        return d.unionByName(self.employees.decisions).unionByName(self.salaries.decisions)


def load_database(
    spark: SparkSession, batches: Mapping[str, DataFrame], mode: str = INTERLEAVED, drop_orphans: bool = True,
    prior: Mapping[str, DataFrame] | None = None,
) -> DatabaseLoad:
    """Load all batches of the three tables.

    ``INTERLEAVED``: for each batch id, departments then employees then
    salaries, each against the state left by earlier steps (a child sees
    parents stored by batches up to its own).  ``PARENTS_FIRST``: every
    parent batch is stored before any child batch.  Parents never depend on
    children, so the tables settle one after another in both modes.

    ``prior`` holds tables already stored by earlier loads. They stand as
    they are. With a ``batch_id`` column their rows are visible to child rows
    from that batch on, as in one uninterrupted load; without, to every batch.
    """
    prior = prior or {}
    d = load_departments(spark, batches["departments"], prior.get("departments"))
    e = load_employees(spark, batches["employees"], d, mode, prior.get("employees"))
    s = load_salaries(spark, batches["salaries"], e, mode, drop_orphans, prior.get("salaries"))
    return DatabaseLoad(d, e, s)


def rejections(load: TableLoad) -> DataFrame:
    """One row per rule a rejected batch broke: rows breaking it and the smallest offending key.

    Keys and unique values also break their rule when an earlier accepted
    batch already stored them.
    """
    spec = COMPANY[load.name]
    rows = load.rows.where("not _batch_ok and _kept")
    stored = load.added.select(F.col(spec.key).alias("_sk"), F.col("batch_id").alias("_acc_batch"))
    rows = rows.join(stored, F.col(spec.key) == F.col("_sk"), "left").withColumn(
        "_primary_key", F.col("_dup_id") | F.col("_held_id") | F.coalesce(F.col("_acc_batch") < F.col("batch_id"), F.lit(False))
    ).drop("_sk", "_acc_batch")
    checks = [("not_null", "_not_null", F.col(spec.key)), ("length", "_length", F.col(spec.key)),
              ("numeric", "_numeric", F.col(spec.key)), ("primary_key", "_primary_key", F.col(spec.key)),
              ("foreign_key", "_foreign_key", F.col(spec.key))]
    if load.name == "departments":
        names = load.added.select(F.col("department_name").alias("_sn"), F.col("batch_id").alias("_nb"))
        rows = rows.join(names, F.col("department_name") == F.col("_sn"), "left").withColumn(
            "_unique", F.col("_dup_name") | F.col("_held_name") | F.coalesce(F.col("_nb") < F.col("batch_id"), F.lit(False))
        ).drop("_sn", "_nb")
        checks.append(("unique", "_unique", F.col("department_name")))
    parts = []
    for rule, flag, key in checks:
        parts.append(
            rows.where(F.col(flag)).groupBy("batch_id").agg(
                F.count(F.lit(1)).alias("n_rows"), F.min(key).alias("_first")
            ).select(
                F.lit(load.name).alias("table_name"), "batch_id", F.lit(rule).alias("rule"), "n_rows",
                F.col("_first").cast("string").alias("first_key"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicts(load: TableLoad) -> DataFrame:
    """Rejected batches that repeat keys an earlier accepted batch stored, per earlier batch.

    One row per (table_name, batch_id, key_column, stored_batch_id): how many
    of the batch's rows repeat such a key and the smallest of those keys.
    """
    spec = COMPANY[load.name]
    cols = [spec.key] + list(spec.unique)
    rows = load.rows.where("not _batch_ok and _kept")
    stored = load.stored_with_batch
    parts = []
    for c in cols:
        held = stored.select(F.col(c).alias("_held"), F.col("batch_id").alias("stored_batch_id")).where("_held is not null")
        hit = rows.join(held, F.col(c) == F.col("_held")).where(F.col("stored_batch_id") < F.col("batch_id"))
        parts.append(
            hit.groupBy("batch_id", "stored_batch_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min(c).cast("string").alias("first_key"))
            .select(F.lit(load.name).alias("table_name"), "batch_id", F.lit(c).alias("key_column"), "stored_batch_id", "n_rows", "first_key")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
