"""Repeated lines across a corpus, found as overlapping windows of three lines.

Single short lines repeat by chance; three in a row hardly do. Every three consecutive
lines that hold a word are hashed, the hashes are grouped over the whole corpus, and each
occurrence after the first gives up the lines it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.tables import SPACES, WORD, read
from rowkeeper.session import stored

#: Consecutive lines of a window.
LINES = 3


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """docs with an array column removed_lines (positions from 0), and text without those lines.

    The first occurrence is that of the smallest id, then the smallest position. Lines are
    compared without white space at their ends; lines without a word belong to no window
    and stay. Texts of fewer than three lines with a word, null texts and rows with a null
    id stay as they are. Rows equal in id and text count as one document. All other
    columns and their names stay.
    """
    lines = F.split(F.col("_text"), "\n", -1)
    edge = rf"^{SPACES}|{SPACES}$"
    texts = docs.select(F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_hash"), F.col(text_column).alias("_text"))
    spoken = F.filter(
        F.transform(lines, lambda line, at: F.struct(at.alias("at"), F.regexp_replace(line, edge, "").alias("line"))),
        lambda x: x["line"] != "",
    )
    spoken_texts = texts.filter(F.col("_id").isNotNull()).select("_id", "_hash", spoken.alias("s")).filter(F.size("s") >= LINES)
    window = lambda i: F.struct(
        *[F.get("s", i + k)["at"].alias(f"at{k}") for k in range(LINES)],
        F.xxhash64(*[F.get("s", i + k)["line"] for k in range(LINES)]).alias("h"),
        F.xxhash64(F.lit(1), *[F.get("s", i + k)["line"] for k in range(LINES)]).alias("g"),
    )
    windows = spoken_texts.select(
        "_id", "_hash", F.inline(F.transform(F.sequence(F.lit(0), F.size("s") - LINES), window))
    )
    windows = stored(windows, "line-windows")
    place = F.struct("_id", "_hash", "at0")
    repeated = (
        windows.groupBy("h", "g")
        .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
        .filter("n > 1")
        .drop("n")
    )
    covered = (
        windows.join(repeated, ["h", "g"])
        .filter(place != F.col("first"))
        .groupBy("_id", "_hash")
        .agg(F.array_distinct(F.flatten(F.collect_list(F.array(*[f"at{k}" for k in range(LINES)])))).alias("removed_lines"))
    )

    def without_removed(all_lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("removed_lines"))
        return F.array_join(F.transform(left, lambda at: F.get(all_lines, at)), "\n")

    # The lines are an argument, so that the text is split once and not for each line.
    kept = F.transform(F.array(F.split(F.col(text_column), "\n", -1)), without_removed)[0]
    names = [F.col(c) if c != text_column else F.when(F.col("removed_lines").isNull(), F.col(c)).otherwise(kept).alias(c) for c in docs.columns]
    return (
        docs.withColumn("_hash", F.xxhash64(text_column))
        .join(covered.withColumnRenamed("_id", "_doc").withColumnRenamed("_hash", "_of"), (F.col(id_column) == F.col("_doc")) & (F.col("_hash") == F.col("_of")), "left")
        .select(*names, F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
    )


def left_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """drop_repeated_lines, without the documents that lost lines and have no word left."""
    return drop_repeated_lines(docs, text_column=text_column).filter((F.size("removed_lines") == 0) | F.col(text_column).rlike(WORD))


def documents_without_repeated_lines(spark, folder: str) -> DataFrame:
    """Every document: its text without repeated lines, and how many lines that took."""
    return drop_repeated_lines(read(spark, folder, "documents")).select(
        "doc_id", F.size("removed_lines").cast("long").alias("n_removed_lines"), "text"
    )
