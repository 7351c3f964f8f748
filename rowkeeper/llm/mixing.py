"""Mix sources to target weights by systematic sampling.

Each source gets a target, in words. Its documents stand in order of size; each is
expected target / source size times. A running sum of these expectations, moved by one
random offset, crosses whole numbers, and a document is taken once for each crossing.
Neighbours in this order are of like size, so the words taken come near the target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.tables import WORD, read, whole_text
from rowkeeper.operators.serial import number_rows

#: Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MOST = 3


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MOST) -> list[float]:
    """Split total by weight, no share above most times its size; what is over is split again by weight."""
    shares, open_, rest = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0], float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if rest * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in open_:
                shares[i] = rest * weights[i] / weight
            break
        for i in full:
            shares[i] = float(most * sizes[i])
        rest -= sum(shares[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return shares


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST, seed: int = 7, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per row of docs: doc_id, source, size, source_size, target, copies.

    size counts words; a null text has none. Sources stand in code point order, a null
    source last as a source of its own. A source without words has target 0, and its
    documents aren't taken. Rows equal in id and size share places in the order, so either
    may be taken. The driver holds one row per source. The same rows and seed give the
    same copies.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"), F.regexp_count(whole_text(text_column), F.lit(WORD)).cast("long").alias("size")
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["source_size"] for r in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], sum(sizes), most)
    offset = random.Random(seed)
    sources = spark.createDataFrame(
        [(i, r["source"], r["source_size"], t, offset.random()) for i, (r, t) in enumerate(zip(totals, targets, strict=True))],
        "source_no int, source string, source_size long, target double, offset double",
    )
    placed = sized.join(F.broadcast(sources.select("source_no", F.col("source").alias("_s"))), F.col("source").eqNullSafe(F.col("_s"))).drop("_s", "source")
    placed, _ = number_rows(placed, ["size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"], within=["source_no"])
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = F.floor(F.col("offset") + F.col("_pos") * each) - F.floor(F.col("offset") + (F.col("_pos") - 1) * each)
    return placed.join(F.broadcast(sources), "source_no").select("doc_id", "source", "size", "source_size", "target", crossed.cast("int").alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of docs, each as often as plan_mix takes it; columns as in docs.

    Rows that share an id share its copies: each is taken as often as the first of them.
    """
    key = options.get("id_column", "doc_id")
    copies = plan_mix(docs, **options).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).filter("_copies > 0")
    again = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")
    return docs.join(copies, F.col(key).eqNullSafe(F.col("_id"))).select(again, *docs.columns).drop("_copy")


def mixed_documents(spark, folder: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return plan_mix(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
