"""Near duplicates: a join of texts whose sets of word shingles are alike.

Two texts are linked when their shingles have a Jaccard similarity of PERCENT or more.
Such texts must share one of the first few of their shingles, taken in any common order
(their prefixes). The order here puts shingles first that few texts have.

1. Texts with the same prefix and the same number of shingles form one group; exact
   copies do. Only groups enter the index of prefix shingles.
2. Groups that share a prefix shingle are candidates. At first each is paired only with
   the smallest group that has the shingle, so that a thousand near copies make a thousand
   pairs, not a million. What is linked then needs no more pairs within.
3. Groups expand to their different texts, and pairs are verified on whole shingle sets.
4. Texts that share a prefix shingle but no component yet are paired with each other. A
   parity sketch of 1024 bits, which bounds the difference of two sets from below, keeps
   pairs that can't be linked out of the join's result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.llm.components import components
from rowkeeper.llm.counters import add_up
from rowkeeper.llm.membership import left_join_few
from rowkeeper.llm.tables import read
from rowkeeper.llm.words import LOWER, blocks, find_words, hash_runs, hash_words, mix
from rowkeeper.session import stored

#: Words of a shingle, and the least similarity in hundredths.
SHINGLE, PERCENT = 5, 80
#: Counters of the table that estimates how many texts have a shingle; its size is fixed.
COUNTERS = 1 << 22
#: 64-bit words of a parity sketch.
SKETCH = 16


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(index of the first text, sorted shingle hashes of each text) for consecutive texts."""
    for at, data, offsets in blocks(texts):
        words = find_words(LOWER[data], offsets)
        hashes = hash_words(words)
        runs = hash_runs(hashes, SHINGLE)
        sets = []
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            n = last - first
            sets.append(np.unique(runs[first : last - SHINGLE + 1]) if n >= SHINGLE else hash_runs(hashes[first:last], n)[:1] if n else hashes[:0])
        yield at, sets


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many texts have a shingle of each counter, over all rows of texts(id, text)."""
    return add_up(texts, lambda column: (_counter(np.concatenate(sets)) for _, sets in shingle_sets(column)), COUNTERS)


def describe_sets(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """Of each row of texts(id, text): id, n shingles, set_key, group_key, prefix and sketch."""
    rank = np.searchsorted(np.unique(counts), counts).astype(np.uint32)
    kind = texts.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in shingle_sets(batch.column(1)):
                n = np.array([len(s) for s in sets])
                prefixes, keys = [], np.zeros((2, len(sets)), np.uint64)
                for i, s in enumerate(sets):
                    length = len(s) - -(-PERCENT * len(s) // 100) + 1 if len(s) else 0
                    order = np.argsort(rank[_counter(s)], kind="stable")
                    prefixes.append(np.sort(s[order[:length]]))
                    keys[:, i] = [mix(x ^ np.uint64(len(s))).sum(dtype=np.uint64) for x in (s, prefixes[-1])]
                owner = np.repeat(np.arange(len(sets)), n)
                bit = owner * (64 * SKETCH) + (mix(np.concatenate(sets)) >> np.uint64(54)).astype(np.int64)
                odd = (np.bincount(bit, minlength=len(sets) * 64 * SKETCH) & 1).astype(np.uint8)
                sketch = np.packbits(odd).view(np.int64)
                ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sets)),
                        pa.array(n, pa.int64()),
                        *[pa.array(k.view(np.int64)) for k in keys],
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes).view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, len(sketch) + 1, SKETCH, dtype=np.int32)), pa.array(sketch)),
                    ],
                    ["id", "n", "set_key", "group_key", "prefix", "sketch"],
                )

    return texts.mapInArrow(describe, f"id {kind}, n long, set_key long, group_key long, prefix array<long>, sketch array<long>")


def can_link(n: Column, m: Column, sketch: Column, other: Column) -> Column:
    """False only if sets of n and m shingles with these sketches are surely less alike than PERCENT."""
    apart = sum((F.bit_count(F.get(sketch, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(SKETCH)), F.lit(0))
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & ((100 + PERCENT) * apart <= (100 - PERCENT) * (n + m))


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are alike enough. Ids of pairs are ids of texts(id, text)."""
    pairs = stored(pairs.select("a", "b").distinct(), "candidate-pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("wanted", F.lit(True)), "candidate-ids")
    kind = texts.schema["id"].dataType.simpleString()

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part, keep = batch.slice(at, 64), []
                sides = ([s for _, sets in shingle_sets(part.column(i)) for s in sets] for i in (2, 3))
                for x, y in zip(*sides, strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    # Texts travel, not their shingles: they are shorter and can be compressed.
    found = left_join_few(texts, wanted, "id").filter("wanted").dropDuplicates(["id"]).select("id", "text")
    found = stored(found, "candidate-texts", compression="zstd")
    both = pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return stored(both.mapInArrow(alike, f"a {kind}, b {kind}"), "verified-pairs")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, n_shingles, component_id.

    component_id is the smallest id that links reach. A text of fewer than five words is
    one shingle. A null text, or one without words, has none and is linked with nothing:
    its component is its own id. Rows with a null id are linked with nothing either. Ids
    are taken to name one text; of rows that repeat an id with other texts, each finds its
    own component. Other columns of docs aren't read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sets = stored(describe_sets(texts, shingle_counts(texts)), "shingle-sets")
    some = sets.filter("n > 0 and id is not null")
    key = ["group_key", "set_key"]
    members = stored(some.groupBy(*key).agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "set-members")
    groups = some.groupBy("group_key").agg(F.min("id").alias("head"), F.first("prefix").alias("prefix"), (F.min("set_key") < F.max("set_key")).alias("several"))
    same = Window.partitionBy("shingle").orderBy("head")
    # The index holds nearly all prefix shingles, so its rows are short; the few that are shared get their group's key back.
    index = groups.select("head", "several", F.explode("prefix").alias("shingle")).select(
        "*", F.first("head").over(same).alias("hub"), F.lag("head", 2).over(same).isNotNull().alias("third"), F.lead("head").over(same).alias("next")
    )
    names = members.groupBy("group_key").agg(F.min("id").alias("head"))
    shared = stored(index.filter("next is not null or hub <> head").drop("next").join(names, "head"), "shared-shingles")

    heads = members.select("id", "n", "sketch")
    first = (
        shared.filter("hub <> head").select("hub", "group_key").distinct()
        .unionByName(members.groupBy("group_key").agg(F.min("id").alias("hub"), F.count("*").alias("k")).filter("k > 1").drop("k"))
        .join(members, "group_key")
        .filter("hub <> id")
        .join(heads.toDF("hub", "m", "other"), "hub")
        .filter(can_link(F.col("n"), F.col("m"), F.col("sketch"), F.col("other")))
    )
    links = verify(first.select(F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b")), texts)
    known = components(links)

    # Of two groups, all pairs are candidates already if the hub's has one text; else only those with its smallest id.
    crowded = shared.filter("third or several and hub = head").select("shingle").distinct()
    labelled = members.join(known.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    places = shared.join(crowded, "shingle").select("shingle", "group_key").union(
        members.groupBy("group_key").count().filter("count > 2").select(F.col("group_key").alias("shingle"), "group_key")
    )
    rest = places.join(labelled, "group_key")
    mixed = rest.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("shingle")
    rest = stored(rest.join(mixed, "shingle").select("shingle", "id", "n", "sketch", "component"), "unlinked")
    other = rest.toDF("shingle", "id2", "n2", "sketch2", "component2")
    second = rest.join(other, "shingle").filter(
        (F.col("component") < F.col("component2")) & can_link(F.col("n"), F.col("n2"), F.col("sketch"), F.col("sketch2"))
    )
    more = verify(second.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")), texts)
    known = components(links.union(more))
    of_sets = members.join(known.withColumnRenamed("node", "id"), "id", "left").select(*key, F.coalesce("component", "id").alias("component"))
    of_rows = sets.select("id", "n", *[F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col(k)).alias(k) for k in key])
    return of_rows.join(of_sets, key, "left").select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def first_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of docs whose id is the smallest of their near duplicates, and all rows with a null id."""
    found = near_duplicates(docs, id_column, text_column)
    later = found.filter("component_id <> doc_id").select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(later, F.col(id_column) == F.col("_later"), "left_anti")


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read(spark, folder, "documents"))
