"""Long passages that repeat across or within texts, by compacting a de Bruijn graph.

Every WINDOW consecutive words are an edge of the graph. Edges that follow one another and
share an anchor, the run of ANCHOR words of smallest hash inside them, form a path; equal
passages are cut into equal paths, whatever stands around them.

1. Anchors are counted over the corpus. Where an anchor occurs once, nothing repeats.
2. Equal paths compact to one row with the coordinates of their first occurrence; a join
   marks all later occurrences as repeats, whole.
3. Where an anchor has several paths the graph branches: the edges of each path's first
   occurrence are compared one by one.
4. The repeated spans return to their texts, whose words they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.membership import left_join_few
from rowkeeper.llm.tables import read
from rowkeeper.llm.words import blocks, find_words, hash_runs, hash_spans, hash_words
from rowkeeper.session import stored

#: Words of an edge, and of the runs among which its anchor is chosen: long enough that common phrases rarely repeat one.
WINDOW, ANCHOR = 20, 8
#: Bits of the table that tells which anchors may repeat; of fixed size, and only there to save work.
BITS = 1 << 25


def find_paths(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Of consecutive texts, for each path: text, anchor hash, path hash, first word, number of edges; then the hashes of all edges."""
    for at, data, offsets in blocks(texts):
        words = find_words(data, offsets)
        hashes = hash_words(words)
        if len(hashes) < WINDOW:
            continue
        runs, edges = hash_runs(hashes, ANCHOR), hash_runs(hashes, WINDOW)
        place = np.arange(len(edges))
        anchor = place + np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1).argmin(axis=1)
        text = np.searchsorted(words.first, place, "right") - 1
        whole = place + WINDOW <= words.first[text + 1]
        place, anchor, text = place[whole], anchor[whole], text[whole]
        if not len(place):
            continue
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
        n = np.diff(np.append(new, len(place)))
        start = place[new]
        yield text[new] + at, runs[anchor[new]], hash_spans(hashes, start, start + n + WINDOW - 1), start - words.first[text[new]], n, edges[whole]


def repeated_anchors(texts: DataFrame) -> np.ndarray:
    """A table of BITS bits, packed in 64-bit words, with those set where an anchor of texts(id, text) occurs again."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, anchor, *_ in find_paths(batch.column(1)):
                found, n = np.unique(anchor, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["anchor", "n"])

    bit = F.pmod("anchor", F.lit(BITS))
    again = texts.mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    packed = again.groupBy(F.floor(bit / 64).cast("int").alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))
    table = np.zeros(BITS // 64, np.int64)
    found = packed.toArrow()
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(id, start, end): words of texts(id, text) covered by an edge that also starts earlier, as word positions."""
    table = repeated_anchors(texts)
    kind = texts.schema["id"].dataType.simpleString()

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, anchor, path, start, n, edges in find_paths(batch.column(1)):
                bit = (anchor.view(np.int64) % BITS).astype(np.int64)
                may = (table[bit // 64] >> (bit % 64)) & 1 == 1
                new = np.zeros(len(path), bool)  # equal paths have equal edges, so one of them carries the list
                new[np.unique(path, return_index=True)[1]] = True
                lists = pa.array(edges[np.repeat(may & new, n)].view(np.int64))
                ends = np.concatenate([[0], np.cumsum(np.where(new, n, 0)[may])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), lists, mask=pa.array(~new[may]))
                columns = [batch.column(0).take(pa.array(text[may])), *[pa.array(x[may].view(np.int64)) for x in (anchor, path, start, n)], lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "anchor", "path", "start", "n_edges", "edges"])

    found = stored(texts.mapInArrow(paths, f"id {kind}, anchor long, path long, start long, n_edges long, edges array<long>"), "paths", compression="zstd")
    place = F.struct("id", "start")
    compact = stored(
        found.groupBy("anchor", "path").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.first("edges", ignorenulls=True).alias("edges")), "compact-paths", compression="zstd"
    )
    later = (
        found.select("id", "start", "anchor", "path", "n_edges")
        .join(compact.filter("n > 1").select("anchor", "path", "first"), ["anchor", "path"])
        .filter(place != F.col("first"))
        .select("id", "start", (F.col("start") + F.col("n_edges") + WINDOW - 1).alias("end"))
    )
    branching = compact.groupBy("anchor").agg(F.count(F.lit(1)).alias("k")).filter("k > 1").select("anchor")
    single = compact.join(branching, "anchor").select("anchor", "first", F.posexplode("edges").alias("i", "edge"))
    single = single.select("anchor", "edge", F.struct(F.col("first.id").alias("id"), (F.col("first.start") + F.col("i")).alias("start")).alias("place"))
    earliest = single.groupBy("anchor", "edge").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    branched = single.join(earliest, ["anchor", "edge"]).filter(F.col("place") != F.col("first")).select("place.id", "place.start", (F.col("place.start") + WINDOW).alias("end"))
    return later.union(branched)


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, n_words, n_removed, text (the words that stay, joined by one space).

    Of equal windows of WINDOW words the one with the smallest id, then the first in its
    text stays. Shorter and null texts repeat nothing, nor do rows with a null id; rows
    that repeat both id and text are one text. Other columns of docs aren't read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spans = repeated_spans(texts.filter("id is not null")).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = stored(spans.select("id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")), "repeated-spans", compression="zstd")
    kind = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = (batch.column(i).to_pylist() for i in (2, 3))
            for at, data, offsets in blocks(batch.column(1)):
                words, n, removed, kept = find_words(data, offsets), [], [], []
                raw = data.tobytes()
                for i, (first, last) in enumerate(zip(words.first[:-1], words.first[1:], strict=True), at):
                    depth = np.zeros(last - first + 1, np.int64)
                    np.add.at(depth, starts[i] or [], 1)
                    np.add.at(depth, ends[i] or [], -1)
                    stay = first + np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                    n.append(last - first)
                    removed.append(last - first - len(stay))
                    kept.append(b" ".join([raw[a:b] for a, b in zip(words.start[stay].tolist(), words.end[stay].tolist(), strict=True)]).decode())
                columns = [batch.column(0).slice(at, len(n)), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    return left_join_few(texts, spans, "id").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string")


def documents_without_repeated_passages(spark, folder: str) -> DataFrame:
    """Of every document, how many words repeated passages took, and a digest of the words that stay."""
    return drop_repeated_passages(read(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
