"""Fixed-size tables of counters, summed over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counters that one task adds up at a time, and tasks whose sums meet in one group.
PART, FAN = 1 << 14, 256


def add_up(texts: DataFrame, count: Callable[[pa.Array], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """The sum of what count finds in the column text: places of counters, from 0 to size (a multiple of PART).

    Each task sums its own rows first, then up to FAN sums are added at a time until one is
    left; the driver gets size numbers whatever the rows.
    """

    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for places in count(batch.column(0)):
                np.add.at(total, places, 1)
        parts = [p.astype("<i8").tobytes() for p in total.reshape(-1, PART)]
        task = pa.array([TaskContext.get().partitionId()] * len(parts), pa.int32())
        yield pa.RecordBatch.from_arrays([task, pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["task", "part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(PART, np.int64)
        for x in table["counts"]:
            total += np.frombuffer(x.as_buffer(), "<i8")
        return pa.table({"task": table["task"].slice(0, 1), "part": table["part"].slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "task int, part int, counts binary"
    sums, tasks = texts.select("text").mapInArrow(one_task, schema), texts.rdd.getNumPartitions()
    while tasks > 1:
        sums = sums.withColumn("task", F.floor(F.col("task") / FAN).cast("int")).groupBy("task", "part").applyInArrow(add, schema)
        tasks = -(-tasks // FAN)
    out = np.zeros((size // PART, PART), np.int64)
    for row in sums.collect():
        out[row["part"]] += np.frombuffer(row["counts"], np.int64)
    return out.reshape(-1)
