"""Copies of database dumps that can be shared: staff names give way to invented ones."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.session import pin
from rowkeeper.sources import dump

NAME_COLUMNS = ("first_name", "last_name")
BLOCK = 64  # bytes that SHA-256 takes at a time


def invented_name(name: Column, inner: Column, outer: Column) -> Column:
    """32 letters that stand for a name: the first 128 bits of its keyed hash (HMAC-SHA-256).

    ``inner`` and ``outer`` are the padded keys.  Different names get different letters but for a
    chance of one in 10^18 among ten billion names, and the same chance keeps them apart from real names.
    """
    first = F.unhex(F.sha2(F.concat(inner, name.cast("binary")), 256))
    return F.initcap(F.translate(F.left(F.sha2(F.concat(outer, first), 256), F.lit(32)), "0123456789abcdef", "abcdefghijklmnop"))


def pseudonymize(lines: DataFrame, secret: bytes | None = None) -> DataFrame:
    """The lines of dumps with every first and last name in their employees blocks replaced.

    A name has one replacement in all dumps and both columns.  NULL stays NULL, and all other
    text stays as it is.  Without a ``secret`` (up to 64 bytes) a new one is drawn and kept nowhere, so
    nobody can repeat the replacement.  Don't use one secret again on dumps that it has already changed.
    """
    key = (secret or secrets.token_bytes(BLOCK)).ljust(BLOCK, b"\0")
    if len(key) > BLOCK:
        raise ValueError(f"the secret has more than {BLOCK} bytes")
    pads = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
    pads = lines.sparkSession.createDataFrame(pads, "inner binary, outer binary")

    staff = dump.blocks(lines).where(F.col("table_name") == "employees")
    spans = dump.block_buckets(staff).select(
        F.col("dump_file").alias("_file"), "_b", "columns", F.col("header_line_no").alias("_from"), F.col("end_line_no").alias("_to")
    )
    bucket = F.floor(F.col("line_no") / dump.BUCKET).cast("bigint")
    inside = (F.col("dump_file") == F.col("_file")) & (bucket == F.col("_b")) & (F.col("line_no") > F.col("_from")) & (F.col("line_no") < F.col("_to"))
    # The keys come as subqueries, whose values no printed plan or event log shows.
    rows = lines.join(spans, inside, "left").withColumn("_inner", pads.select("inner").scalar()).withColumn("_outer", pads.select("outer").scalar())

    def field(text: Column, at: Column) -> Column:
        named = F.coalesce(F.get("columns", at).isin(*NAME_COLUMNS), F.lit(False)) & (text != dump.NULL_TEXT)
        return F.when(named, invented_name(dump.decode_field(text), F.col("_inner"), F.col("_outer"))).otherwise(text)

    replaced = F.array_join(F.transform(F.split("line", "\t", -1), field), "\t")
    return rows.select("dump_file", "line_no", F.when(F.col("columns").isNull(), F.col("line")).otherwise(replaced).alias("line"))


def write_dumps(lines: DataFrame, target: str) -> None:
    """Write each dump as text to its own folder under ``target``; its part files in name order are the dump."""
    named = lines.select(F.coalesce("dump_file", F.lit("")).alias("dump_file"), "line_no", F.coalesce("line", F.lit("")).alias("line"))
    ordered = named.repartitionByRange("dump_file", "line_no").sortWithinPartitions("dump_file", "line_no")
    ordered.select("dump_file", "line").write.partitionBy("dump_file").text(target)


def pseudonymize_dumps(lines: DataFrame, target: str, secret: bytes | None = None) -> DataFrame:
    """Write the changed dumps as text files and return their lines."""
    changed = pin(pseudonymize(lines, secret))
    write_dumps(changed, target)
    return changed
