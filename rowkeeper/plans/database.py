"""A database as a value: its tables, their specs and id counters.

Parquet tables cannot be updated in place, so every change returns a new
``Database``; only ``snapshot`` writes.  Appends and deletes follow the
declared rules: an append is all-or-nothing per batch (``append_checked``
rejects a batch holding an orphan, ``append_matching`` drops orphans first),
and deletes follow each foreign key's own action.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators import integrity
from rowkeeper.operators import load as L
from rowkeeper.sources import snapshot
from rowkeeper.spec import BATCH_SCHEMAS, COMPANY, TableSpec


@dataclass(frozen=True)
class Database:
    spark: SparkSession
    tables: dict[str, DataFrame]
    specs: dict[str, TableSpec] = field(default_factory=lambda: dict(COMPANY))
    counters: dict[str, int | None] = field(default_factory=dict)

    @classmethod
    def empty(cls, spark: SparkSession) -> Database:
        return cls(spark, {n: spark.createDataFrame([], s.schema) for n, s in COMPANY.items()})

    @classmethod
    def restore(cls, spark: SparkSession, path: str) -> Database:
        """A committed snapshot read back, counters included."""
        tables, counters = snapshot.read_snapshot(spark, path)
        return cls(spark, tables, dict(COMPANY), counters)

    @classmethod
    def from_dump(cls, spark: SparkSession, lines: DataFrame, dump_file: str) -> Database:
        """One dump's tables, typed from their text, with the counters its setval lines carry.

        A counter line names a sequence ``<table>_<column>_seq``; its value
        is kept as written, even when it runs ahead of the largest id.
        """
        from rowkeeper.plans.dumps import restore_tables
        from rowkeeper.sources import dump

        one = lines.where(F.col("dump_file") == dump_file)
        typed = restore_tables(one)
        tables = {
            n: typed[n].select(*[F.col(f.name).cast(f.dataType) for f in COMPANY[n].schema.fields]) for n in COMPANY
        }
        seqs = {f"{n}_{s.serial}_seq": n for n, s in COMPANY.items() if s.serial}
        counters = {seqs[r["sequence_name"]]: r["last_value"] for r in dump.counters(one).collect() if r["sequence_name"] in seqs}
        return cls(spark, tables, dict(COMPANY), counters)

    def next_counter(self, table: str) -> int:
        """The last id handed out: the larger of the carried counter and the largest stored id."""
        return snapshot.counters_of({table: self.tables[table]}, {table: self.specs[table]}, self.counters)[table] or 0

    def assign_ids(self, table: str, batch: DataFrame, order: list[str]) -> tuple[DataFrame, Database]:
        """Give a batch the table's serial ids in ``order``, after the counter; return it and the advanced database."""
        from rowkeeper.operators.serial import assign_serial

        column = self.specs[table].serial
        numbered, counter = assign_serial(batch.drop(column) if column in batch.columns else batch, order, self.next_counter(table), column)
        return numbered, replace(self, counters=dict(self.counters, **{table: counter}))

    def validate(self) -> DataFrame:
        """Every rule on the tables as they stand, as violation rows."""
        return integrity.validate_tables(self.tables, self.specs)

    def snapshot(self, path: str) -> DataFrame:
        return snapshot.write_snapshot(self.spark, self.tables, path, self.specs, self.counters)

    def _append(self, table: str, batch: DataFrame, drop_orphans: bool) -> tuple[Database, DataFrame]:
        spark = self.spark
        if "batch_id" not in batch.columns:
            batch = batch.withColumn("batch_id", F.lit(1).cast("bigint"))
        batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in BATCH_SCHEMAS[table].fields])
        nothing = {n: spark.createDataFrame([], BATCH_SCHEMAS[n]) for n in BATCH_SCHEMAS}
        incoming = dict(nothing, **{table: batch})
        result = L.load_database(spark, incoming, L.PARENTS_FIRST, drop_orphans, prior=self.tables)
        changed = result.tables()[table]
        tables = dict(self.tables, **{table: changed.stored})
        return replace(self, tables=tables), changed.decisions

    def append_checked(self, table: str, batch: DataFrame) -> tuple[Database, DataFrame]:
        """Append batches all-or-nothing; returns the new database and one decision per batch."""
        return self._append(table, batch, drop_orphans=False)

    def append_matching(self, table: str, batch: DataFrame) -> tuple[Database, DataFrame]:
        """Append batches after dropping rows whose parent does not exist (the repair load)."""
        return self._append(table, batch, drop_orphans=True)

    def delete_where(self, table: str, predicate: Column) -> Database:
        """Delete rows of ``table``; children follow their foreign key's action (set NULL or cascade)."""
        tables = dict(self.tables)
        kept = tables[table].where(~F.coalesce(predicate, F.lit(False)))
        for name, child in self.specs.items():
            for fk in child.foreign_keys:
                if fk.parent != table:
                    continue
                op = integrity.delete_set_null if fk.on_delete == "set_null" else integrity.delete_cascade
                _, tables[name] = op(self.tables[table], fk.parent_column, predicate, tables[name], fk.column)
        tables[table] = kept
        return replace(self, tables=tables)
