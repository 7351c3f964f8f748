"""Snapshots: every stored table with its schema, rules and id counter.

A snapshot folder holds one attempt folder of Parquet tables and a
``_MANIFEST.json`` written last that names them.  A folder without the
manifest is not a snapshot (a stopped backup), so restores refuse it and
initial loads treat it as absent; a new attempt then writes beside the
stopped one's files, which are never read.  A committed snapshot is never
written over.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators.rules import any_rule, rule_flags
from rowkeeper.sources import fs
from rowkeeper.sources.store import BatchStore
from rowkeeper.spec import COMPANY, TableSpec

MANIFEST = "_MANIFEST.json"


class MissingManifest(FileNotFoundError):
    """The location holds no committed snapshot."""


def has_snapshot(spark: SparkSession, target: str) -> bool:
    return fs.exists(spark, f"{target.rstrip('/')}/{MANIFEST}")


def counters_of(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], carried: Mapping[str, int | None] | None = None) -> dict:
    """Last id handed out per serial column: the larger of a carried counter and the largest stored id."""
    carried = carried or {}
    aggs = []
    names = [n for n, s in specs.items() if s.serial]
    for n in names:
        aggs.append(tables[n].agg(F.max(specs[n].serial).cast("bigint").alias("m")).withColumn("t", F.lit(n)))
    found = {}
    if aggs:
        u = aggs[0]
        for a in aggs[1:]:
            u = u.unionByName(a)
        found = {r["t"]: r["m"] for r in u.collect()}
    out = {}
    for n in specs:
        if specs[n].serial is None:
            out[n] = None
            continue
        vals = [v for v in (found.get(n), carried.get(n)) if v is not None]
        out[n] = max(vals) if vals else None
    return out


def write_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: str,
    specs: Mapping[str, TableSpec] = COMPANY,
    carried: Mapping[str, int | None] | None = None,
) -> DataFrame:
    """Write every table with its declared schema, then the manifest; return the manifest rows."""
    target = target.rstrip("/")
    if has_snapshot(spark, target):
        raise FileExistsError(f"{target} already holds a snapshot; snapshots are never overwritten")
    attempt = f"{target}/data-{uuid.uuid4().hex}"
    counters = counters_of(tables, specs, carried)
    entries = []
    for name, spec in specs.items():
        df = tables[name].select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        df.write.mode("errorifexists").parquet(f"{attempt}/{name}")
        n = spark.read.parquet(f"{attempt}/{name}").count()
        entries.append({
            "table_name": name,
            "path": f"{attempt}/{name}",
            "n_rows": n,
            "counter": counters[name],
            "schema": spec.schema.json(),
            "key": spec.key,
            "not_null": list(spec.not_null),
            "max_length": spec.max_length,
            "unique": list(spec.unique),
            "decimals": {k: list(v) for k, v in spec.decimals.items()},
            "foreign_keys": [f.__dict__ for f in spec.foreign_keys],
            "serial": spec.serial,
        })
    fs.write_text(spark, f"{target}/{MANIFEST}", json.dumps({"tables": entries}, indent=1))
    return manifest_rows(spark, target)


def read_manifest(spark: SparkSession, target: str) -> dict:
    target = target.rstrip("/")
    if not has_snapshot(spark, target):
        raise MissingManifest(f"{target} holds no committed snapshot")
    return json.loads(fs.read_text(spark, f"{target}/{MANIFEST}"))


def manifest_rows(spark: SparkSession, target: str) -> DataFrame:
    m = read_manifest(spark, target)
    return spark.createDataFrame(
        [(e["table_name"], e["n_rows"], e["counter"]) for e in m["tables"]],
        "table_name string, n_rows bigint, counter bigint",
    )


def read_snapshot(spark: SparkSession, target: str, specs: Mapping[str, TableSpec] = COMPANY) -> tuple[dict[str, DataFrame], dict]:
    """The snapshot's tables under their declared schemas, and its counters."""
    m = read_manifest(spark, target)
    tables = {e["table_name"]: spark.read.schema(specs[e["table_name"]].schema).parquet(e["path"]) for e in m["tables"]}
    counters = {e["table_name"]: e["counter"] for e in m["tables"]}
    return tables, counters


def violating_rows(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = COMPANY, group: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Per table, its rows with rule flags and ``_any`` (breaks at least one rule)."""
    out = {}
    for name, spec in specs.items():
        parents = {f.parent: tables[f.parent] for f in spec.foreign_keys if f.parent in tables}
        flagged = rule_flags(tables[name], spec, group, parents)
        out[name] = flagged.withColumn("_any", any_rule())
    return out


def stored_counters(store: BatchStore) -> dict:
    """The last id handed out for each table of a store: a saved counter may be ahead of the largest id."""
    return counters_of(store.tables(), store.specs, store.state().counters)


def check_store(store: BatchStore) -> DataFrame:
    """Per stored table: its rows, its id counter, and the rows that break at least one rule."""
    flagged, counters, parts = violating_rows(store.tables(), store.specs), stored_counters(store), None
    for name in store.specs:
        part = flagged[name].agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("_any"), 1)).alias("n_violations")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(counters[name]).cast("bigint").alias("counter"), "n_violations"
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts


def restore(spark: SparkSession, target: str, store_root: str, specs: Mapping[str, TableSpec] = COMPANY) -> DataFrame:
    """Read a snapshot into a new store that later batches can extend, with its counters; then check every rule.

    Returns one row per table: rows restored, the counter (the next id is
    counter + 1) and the number of rows breaking at least one rule.
    """
    store = BatchStore(spark, store_root, specs)
    store.restore(*read_snapshot(spark, target, specs))
    return check_store(store)
