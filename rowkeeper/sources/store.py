"""The stored database: three tables that change together, one version after another.

Layout under a root folder::

    <root>/<table>/run=<id>/batch_id=<b>/part-*.parquet   rows of accepted batches
    <root>/held/run=<id>/batch_id=<b>/part-*.parquet      rows of batches that aren't complete yet
    <root>/_log/<version>.json                            what a version changes, for all tables

Rows are written first, into fresh folders, and a version's log file last, in one step.
Only folders that the log names are read. So a reader always gets the three tables of one
version, and a stop at any point leaves either the next version or some files that nobody
reads. Every batch is a version of its own; a resumed load goes on behind the last one.
Every SUMMARY versions, or at the end of a load that adds more, a log file holds the whole
state, so that readers need no more than the files after it. There is one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeeper.sources import fs
from rowkeeper.spec import COMPANY, TableSpec

#: Versions after which a log file holds the whole state again.
SUMMARY = 50


@dataclass
class State:
    """The database at one version: facts about it and the folders that hold its rows."""

    version: int = 0
    batches: dict[str, dict[str, dict]] = field(default_factory=dict)  # table, batch: accepted, n_rows, n_kept, rows
    restored: dict[str, str] = field(default_factory=dict)  # table: folder of rows that came without batches
    counters: dict[str, int] = field(default_factory=dict)  # table: last id handed out, as far as one was saved
    held: dict[str, dict] = field(default_factory=dict)  # batch: rows arrived, rows announced, folders
    epochs: dict[str, int] = field(default_factory=dict)  # stream: its last micro-batch that was held

    def change(self, change: Mapping) -> State:
        """Go on to the next version. A NULL entry takes away what was there."""
        self.version += 1
        for table, batches in change.get("batches", {}).items():
            self.batches.setdefault(table, {}).update(batches)
        for part in ("restored", "counters", "held", "epochs"):
            getattr(self, part).update(change.get(part, {}))
        for batch in [b for b, h in change.get("held", {}).items() if not h]:
            del self.held[batch]
        return self


class BatchStore:
    def __init__(self, spark: SparkSession, root: str, specs: Mapping[str, TableSpec] = COMPANY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = specs

    def state(self, version: int | None = None) -> State:
        """The latest state, or that of an earlier version."""
        names = [n for n in fs.list_names(self.spark, f"{self.root}/_log") if n.endswith(".json") and not n.startswith(".")]
        names = [n for n in names if version is None or int(n.split(".")[0]) <= version]
        whole = [i for i, n in enumerate(names) if n.endswith(".whole.json")]
        state = State()
        for name in names[whole[-1] if whole else 0 :]:
            entry = json.loads(fs.read_text(self.spark, f"{self.root}/_log/{name}"))
            state = State(**entry) if name.endswith(".whole.json") else state.change(entry)
        return state

    def _log(self, state: State, change: Mapping, whole: bool | None = None) -> None:
        """Make the next version out of ``state``; readers see it from here on."""
        fs.publish_text(self.spark, *self._entry(state, change, whole))

    def _entry(self, state: State, change: Mapping, whole: bool | None = None) -> tuple[str, str]:
        """Take ``state`` on to the next version; returns the path and the text of that version's log file."""
        after = state.change(change)
        whole = after.version % SUMMARY == 0 if whole is None else whole
        name = f"{after.version:020d}{'.whole' if whole else ''}.json"
        return f"{self.root}/_log/{name}", json.dumps(asdict(after) if whole else change)

    def _write(self, rows: DataFrame, folder: str) -> str:
        """Write rows by batch into a fresh folder; large batches in several files."""
        run = f"{self.root}/{folder}/run={uuid.uuid4().hex}"
        rows.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(run)
        return run

    def committed(self, table: str) -> dict[int, dict]:
        """Settled batches of a table."""
        return {int(b): info for b, info in self.state().batches.get(table, {}).items()}

    def _additions(self, added: Mapping[str, DataFrame], decisions: Mapping[str, Iterable[Mapping]], known: State) -> dict[int, dict]:
        """Per batch, its entry in the log. The rows of all accepted batches are written, in one go for each table."""
        batches: dict[int, dict] = {}
        for table, decided in decisions.items():
            fresh = [d for d in decided if str(d["batch_id"]) not in known.batches.get(table, {})]
            filled = [d["batch_id"] for d in fresh if d["accepted"] and d["n_kept"]]
            run = self._write(filter_batches(added[table], filled), table) if filled else None
            for d in fresh:
                rows = f"{run}/batch_id={d['batch_id']}" if d["batch_id"] in filled else None
                batches.setdefault(d["batch_id"], {})[table] = {"accepted": bool(d["accepted"]), "n_rows": d["n_rows"], "n_kept": d["n_kept"], "rows": rows}
        return batches

    def commit(self, added: Mapping[str, DataFrame], decisions: Mapping[str, Iterable[Mapping]], counters: Mapping[int, Mapping[str, int]] | None = None) -> list[int]:
        """Add settled batches in ascending order; each is one version of all tables. Returns their ids.

        ``added`` has each table's new rows with their ``batch_id``, ``decisions`` each
        table's (batch_id, n_rows, n_kept, accepted). Batches that are committed already are
        left out. ``counters`` may give the id counters that hold after a batch.
        """
        state = self.state()
        batches = self._additions(added, decisions, state)
        summary = state.version // SUMMARY < (state.version + len(batches)) // SUMMARY
        entries = []
        for i, b in enumerate(sorted(batches), 1):
            change = {"batches": {t: {str(b): info} for t, info in batches[b].items()}, "counters": dict((counters or {}).get(b, {})), "held": {str(b): None}}
            entries.append(self._entry(state, change, summary and i == len(batches)))
        fs.publish_texts(self.spark, entries)
        return sorted(batches)

    def restore(self, tables: Mapping[str, DataFrame], counters: Mapping[str, int | None]) -> None:
        """Fill an empty store with the rows of a backup, as one version. To later loads they come before every batch."""
        state = self.state()
        if state.version:
            raise FileExistsError(f"{self.root} holds a database already")
        rows = {t: self._write(tables[t].select(*spec.columns, F.lit(None).cast("bigint").alias("batch_id")), t) for t, spec in self.specs.items()}
        self._log(state, {"restored": rows, "counters": {t: n for t, n in counters.items() if n is not None}})

    def before(self, batch_id: int) -> State:
        """The latest state without the batches from ``batch_id`` on."""
        state = self.state()
        state.batches = {t: {b: info for b, info in batches.items() if int(b) < batch_id} for t, batches in state.batches.items()}
        return state

    def replace(self, kept: State, added: Mapping[str, DataFrame], decisions: Mapping[str, Iterable[Mapping]]) -> None:
        """Go on from ``kept`` with other batches than those that followed it, as one version."""
        for b, infos in self._additions(added, decisions, kept).items():
            for table, info in infos.items():
                kept.batches.setdefault(table, {})[str(b)] = info
        self._log(kept, {}, whole=True)

    def hold(self, rows: DataFrame, stream: str, epoch: int, announced: str) -> None:
        """Keep rows of batches that may not be complete yet. A micro-batch that comes again is left out.

        The column ``announced`` has the number of rows that their whole batch has.
        """
        state = self.state()
        if state.epochs.get(stream, -1) >= epoch:
            return
        run = self._write(rows, "held")
        held = {}
        for r in self.spark.read.schema(rows.schema).parquet(run).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.max(announced).alias("of")).collect():
            before = state.held.get(str(r["batch_id"]), {"n": 0, "folders": []})
            held[str(r["batch_id"])] = {"n": before["n"] + r["n"], "of": r["of"], "folders": [*before["folders"], f"{run}/batch_id={r['batch_id']}"]}
        self._log(state, {"held": held, "epochs": {stream: epoch}})

    def complete(self, schema: T.StructType) -> DataFrame | None:
        """Held rows of complete batches, up to the first batch that still lacks rows: later ones are judged after it."""
        folders = []
        for _, h in sorted(self.state().held.items(), key=lambda item: int(item[0])):
            if h["n"] < h["of"]:
                break
            folders += h["folders"]
        return self._read(folders, "held", schema) if folders else None

    def _read(self, folders: list[str], base: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{base}").parquet(*folders).select(*schema.names)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The stored table with its declared columns."""
        return self.read_with_batch(table, version).select(*self.specs[table].columns)

    def read_with_batch(self, table: str, version: int | None = None) -> DataFrame:
        """The stored table with the batch that added each row, NULL for restored rows."""
        return self.tables_with_batch(version)[table]

    def tables(self, version: int | None = None) -> dict[str, DataFrame]:
        """All tables of one version."""
        return {t: rows.select(*self.specs[t].columns) for t, rows in self.tables_with_batch(version).items()}

    def tables_with_batch(self, version: int | None = None) -> dict[str, DataFrame]:
        """All tables of one version, with the batch that added each row."""
        return self.rows_of(self.state(version))

    def rows_of(self, state: State) -> dict[str, DataFrame]:
        """The rows that a state names, with the batch that added each."""
        out = {}
        for table, spec in self.specs.items():
            schema = T.StructType([*spec.schema.fields, T.StructField("batch_id", T.LongType())])
            folders = [i["rows"] for i in state.batches.get(table, {}).values() if i["rows"]]
            if table in state.restored:
                folders.append(state.restored[table])
            out[table] = self._read(folders, table, schema) if folders else self.spark.createDataFrame([], schema)
        return out

    def decisions(self) -> DataFrame:
        """Committed batches of every table: table_name, batch_id, n_rows, n_kept, accepted."""
        rows = [(t, int(b), i["n_rows"], i["n_kept"], i["accepted"]) for t, batches in self.state().batches.items() for b, i in batches.items()]
        return self.spark.createDataFrame(rows, "table_name string, batch_id bigint, n_rows bigint, n_kept bigint, accepted boolean")


def filter_batches(df: DataFrame, ids, keep: bool = True) -> DataFrame:
    """Rows whose ``batch_id`` is (or, with ``keep=False``, is not) in ``ids``.

    A short list becomes an ``IN`` predicate that Parquet can push down; a
    long one (a long load history) becomes a join with a broadcast list of
    ids, whose size is bounded by the number of batches, so the plan does
    not carry thousands of literals.
    """
    ids = sorted(set(ids))
    if len(ids) <= 1000:
        cond = F.col("batch_id").isin(ids) if ids else F.lit(False)
        return df.where(cond if keep else ~cond)
    listed = df.sparkSession.createDataFrame([(b,) for b in ids], "batch_id bigint")
    return df.join(F.broadcast(listed), "batch_id", "left_semi" if keep else "left_anti")
