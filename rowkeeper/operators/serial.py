"""Consecutive ids in a caller-named order, continuing from a counter.

A global ``row_number`` would pull every row into one task.  Instead rows
are range-partitioned on the order (plus a random tie-breaker, so a value
shared by many rows still spreads over several partitions), sorted within
each partition and pinned by a reliable checkpoint so the sampled ranges
cannot change between passes.  Each row then gets its position inside its
partition from ``monotonically_increasing_id`` (which counts rows within a
partition), and each partition an offset from the per-partition row counts,
a list as long as the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.session import pin


def _sort_keys(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: Sequence[str | Column], partitions: int | None = None, within: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Add ``_pos``: the 1-based position of each row in ``order``, restarting for each ``within`` group.

    Returns the numbered rows and the per-group totals (one row per group).
    The ``within`` columns should be few-valued (file names, say); the
    offsets are computed per (group, partition).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in within] + _sort_keys(order) + [F.col("_tie")]
    ranged = (
        df.withColumn("_tie", F.rand(17))
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    pinned = pin(ranged)
    g = list(within)
    counts = pinned.groupBy(*g, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")).collect()
    offsets, totals = [], {}
    for r in sorted(counts, key=lambda r: (tuple(r[c] for c in g), r["_pid"])):
        gk = tuple(r[c] for c in g)
        before = totals.get(gk, 0)
        offsets.append((*gk, r["_pid"], before - r["_first"]))
        totals[gk] = before + r["_n"]
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in g] + ["_pid int", "_shift bigint"])
    shift = spark.createDataFrame(offsets, schema)
    numbered = pinned.join(F.broadcast(shift), g + ["_pid"]).withColumn("_pos", F.col("_mid") + F.col("_shift") + 1).drop(
        "_tie", "_pid", "_mid", "_shift"
    )
    total_schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in g] + ["n_rows bigint"])
    totals_df = spark.createDataFrame([(*k, v) for k, v in totals.items()], total_schema)
    return numbered, totals_df


def assign_serial(df: DataFrame, order: Sequence[str | Column], counter: int, id_column: str = "new_id", partitions: int | None = None) -> tuple[DataFrame, int]:
    """Give rows ids ``counter + 1 .. counter + n`` in ``order``; return them and the new counter."""
    numbered, totals = number_rows(df, order, partitions)
    n = sum(r["n_rows"] for r in totals.collect())
    out = numbered.withColumn(id_column, (F.col("_pos") + F.lit(counter)).cast("bigint")).drop("_pos")
    return out, counter + n


def number_batches(df: DataFrame, order: Sequence[str | Column], counter: int) -> tuple[DataFrame, dict[int, int]]:
    """Number the rows of all batches at once, batch after batch, each in ``order``.

    Adds ``position``, from 1 in each ``batch_id``, and ``new_id``, from ``counter + 1`` without
    gaps over the batches in ascending order.  Returns the rows and the counter after each batch.
    """
    numbered, totals = number_rows(df, order, within=["batch_id"])
    before, after = [], {}
    for r in sorted(totals.collect()):
        before.append((r["batch_id"], counter))
        counter += r["n_rows"]
        after[r["batch_id"]] = counter
    starts = df.sparkSession.createDataFrame(before, "batch_id bigint, _before bigint")
    rows = numbered.join(starts, "batch_id").withColumn("new_id", F.col("_before") + F.col("_pos")).drop("_before")
    return rows.withColumnRenamed("_pos", "position"), after
