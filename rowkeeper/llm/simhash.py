"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in three bits or fewer.

A bit of a fingerprint is the majority vote of the text's shingle hashes, so texts that
share most shingles get fingerprints that share most bits.

1. Equal fingerprints become one, so copies cost nothing from here on.
2. The 64 bits are dealt into four parts. Two fingerprints within the radius of three agree
   on one part at least, so comparing within buckets that agree on a part misses none.
   A bucket of more than BUCKET fingerprints is split again in the same way, by its free
   bits. Once only 14 bits are free, no bucket can be larger, so the splits always end.
3. Buckets are compared by bit planes: plane p has bit p of all fingerprints, 64 of them in
   a machine word. The exclusive or of a plane and the plane moved on by d places compares
   each fingerprint with the d-th after it. Two words count the differences of 64 pairs, as
   carry-save adders do; a third notes pairs beyond the radius. A word is abandoned once
   all of its pairs are.
4. Of each bucket only the links of a forest leave the task: they connect what all links
   connect, and are fewer than the fingerprints. Pairs connected already aren't compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.components import components
from rowkeeper.llm.tables import read
from rowkeeper.llm.words import blocks
from rowkeeper.session import stored

#: Words of a shingle, seed of its hash, and parts that the bits are dealt into: one more than the radius.
SHINGLE, SEED, PARTS = 3, 42, 4
#: Fingerprints of a bucket that are compared without splitting it again.
BUCKET = 1 << 14
#: Fingerprints that one task compares at a time, about.
TASK_ROWS = 1 << 17
#: Shingle hashes whose votes are counted at once.
VOTES = 1 << 16

FULL = np.uint64(2**64 - 1)


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text; zero without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: only A to Z change, only 0x20 and 0x09 to 0x0D separate
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(SHINGLE, len(words)) - 1
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTES):
        votes += np.unpackbits(hashes[at : at + VOTES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, print) of each row of docs; print is the fingerprint's 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in blocks(batch.column(1)):
                raw = data.tobytes()
                prints = np.array([fingerprint(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.uint64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(prints)), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(run, f"doc_id {kind}, print long")


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, with a spare word at the end."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    out = np.zeros((*packed.shape[:-1], 8 * (-(-packed.shape[-1] // 8) + 1)), np.uint8)
    out[..., : packed.shape[-1]] = packed
    return out.view("<u8")


def _near(planes: np.ndarray, distance: int, wanted: np.ndarray) -> np.ndarray:
    """Places i of the wanted ones where the fingerprints at i and i + distance differ in three bits or fewer."""
    asked = _words(wanted)
    word = np.flatnonzero(asked)
    far = ~asked[word]
    one, two = np.zeros_like(far), np.zeros_like(far)
    skip, shift = distance // 64, np.uint64(distance % 64)
    for p, plane in enumerate(planes):
        moved = plane[word + skip] >> shift
        if shift:
            moved |= plane[word + skip + 1] << (np.uint64(64) - shift)
        differ = plane[word] ^ moved
        carry = one & differ
        one ^= differ
        far |= two & carry
        two ^= carry
        if p % 8 == 7:
            alive = far != FULL
            word, far, one, two = word[alive], far[alive], one[alive], two[alive]
            if not len(word):
                break
    found = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, bit = np.nonzero(found)
    return word[row] * 64 + bit


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the places a[i] and b[i] one root each; root names the smallest place of every place's tree."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def forest(prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """For each fingerprint, the first one that links within its bucket lead to. Buckets are sorted."""
    root = np.arange(len(prints))
    planes = _words(np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T)
    planes = np.concatenate([planes, np.zeros((64, 1), np.uint64)], axis=1)
    for distance in range(1, len(prints)):
        together = bucket[distance:] == bucket[:-distance]
        if not together.any():
            break
        together &= root[distance:] != root[:-distance]
        if together.any():
            i = _near(planes, distance, together)
            _join(root, i, i + distance)
    return root


def split_bits(fixed: int) -> list[int]:
    """The bits fixed so far, with each of the PARTS parts of the free ones."""
    free = [i for i in range(64) if not fixed >> i & 1]
    return [fixed | sum(1 << i for i in free[part::PARTS]) for part in range(PARTS)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect what fingerprints within the radius connect. prints(print) holds each fingerprint once."""

    def compare(table: pa.Table) -> pa.Table:
        prints, fixed = (table[c].to_numpy().view(np.uint64) for c in ("print", "fixed"))
        key = prints & fixed
        order = np.lexsort((prints, key, fixed))
        prints, fixed, key = prints[order], fixed[order], key[order]
        bucket = np.cumsum(np.concatenate([[0], (key[1:] != key[:-1]) | (fixed[1:] != fixed[:-1])])) if len(key) else key
        root = forest(prints, bucket)
        joined = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": prints[root[joined]].view(np.int64), "b": prints[joined].view(np.int64)})

    spark = prints.sparkSession
    bits = F.col("print").bitwiseAND(F.col("fixed"))
    rows, masks, found = prints.select("print", F.lit(0).cast("long").alias("fixed")), [0], None
    while True:
        parts = [(_signed(m), _signed(s)) for m in masks for s in split_bits(m)]
        deal = F.broadcast(spark.createDataFrame(parts, "fixed long, more long"))  # four rows for each mask; there are few masks
        rows = stored(rows.join(deal, "fixed").select("print", F.col("more").alias("fixed")), "fingerprint-buckets")
        crowded = stored(rows.groupBy("fixed", bits.alias("key")).count().filter(F.col("count") > BUCKET).select("fixed", "key"), "crowded-buckets")
        masks = [r["fixed"] % (1 << 64) for r in crowded.select("fixed").distinct().collect()]  # 4,096 at most, after six splits
        fitting = rows.withColumn("key", bits).join(crowded, ["fixed", "key"], "left_anti") if masks else rows
        groups = rows.count() // TASK_ROWS + 1
        links = fitting.select("print", "fixed", F.pmod(F.xxhash64("fixed", bits), F.lit(groups)).alias("task")).groupBy("task").applyInArrow(compare, "a long, b long")
        links = stored(links, "fingerprint-links")
        found = links if found is None else found.union(links)
        if not masks:
            return found
        rows = rows.withColumn("key", bits).join(crowded, ["fixed", "key"], "left_semi").select("print", "fixed")


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, fingerprint (16 hexadecimal digits), component_id.

    component_id is the smallest id that links between fingerprints reach. Null and empty
    texts, and those without words, have the fingerprint zero and are linked like others;
    texts of fewer than three words have one shingle. Ties of a vote give a zero bit. Rows
    with a null id get the component of their fingerprint, which is null if no row of it
    has an id. Repeated rows stay rows of their own. Very long texts are hashed whole. A
    table without rows gives none. Columns other than the two named aren't read.
    """
    rows = stored(fingerprints(docs, id_column, text_column), "fingerprints")
    kinds = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    reached = components(near_links(kinds.select("print")))
    named = kinds.join(reached.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = named.join(firsts, "component").select("print", "component_id")
    return rows.join(of_print, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def simhash_documents(spark, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_groups(read(spark, folder, "documents"))
