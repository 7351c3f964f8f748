"""Exact duplicates by sorting the contents themselves.

Texts are compared without white space. Sampled splitters deal the normalised texts to
range partitions, each partition sorts its texts, and equal neighbours form a run. A text
with very many copies is dealt to SHARES runs, so that no task gets all of them; the runs
of one text then meet by its SHA-256, one short row for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.llm.tables import read, whole_text, without_spaces
from rowkeeper.session import stored

#: Runs that the copies of one text are dealt to.
SHARES = 16


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most characters before normalisation stays, then the
    smallest id; a null id sorts last. A null text counts as empty, and empty texts equal
    one another. Repeated ids are rows of their own; among rows equal in text, length and
    id all count as kept. Other columns of docs are not read.
    """
    text = whole_text(text_column)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.char_length(text).alias("n_chars"), without_spaces(text).alias("content"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Splitters are sampled from the first characters and a hash, so that the driver never gets whole texts.
    keys = {"front": F.substring("content", 1, 32), "mark": F.xxhash64("content"), "share": share}
    ranged = rows.withColumns(keys).repartitionByRange(parts, *keys)
    run = Window.partitionBy(*keys, "content").orderBy(F.desc("n_chars"), F.asc_nulls_last("doc_id"))
    everyone = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = stored(
        ranged.select(
            "doc_id",
            "n_chars",
            F.row_number().over(run).alias("place"),
            F.count(F.lit(1)).over(everyone).alias("run_size"),
            F.sha2("content", 256).alias("text_sha256"),
        ),
        "exact-runs",
    )
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"))
    groups = (
        marked.filter("place = 1")
        .groupBy("text_sha256")
        .agg(F.min(best).alias("best"), F.sum("run_size").alias("group_size"))
        .select("text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size")
    )
    return marked.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def duplicate_documents(spark, folder: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return mark_duplicates(read(spark, folder, "documents"))
