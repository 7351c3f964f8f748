"""Tokens of two vocabularies side by side, and how firmly they belong together in a corpus.

Two tokenizers cut the same bytes at different places. Where both cut, the tokens before
the cut form a group that stands for the same bytes, and the two tokens that end there are
linked. How often a pair is linked in the whole corpus tells which tokens stand for each
other, so the links are counted by pair:

1. A document keeps its links as a short compressed run: each pair once, sorted, with its
   count. Tasks collect these records. Whenever a task's buffer is full, it sorts them,
   deals them out by the second token's id, and leaves each part as a compressed run.
2. Runs of a part are merged by a heap, a bounded number at a time, until one is left. It
   has each pair once, with its count.
3. The merged order has all partners of a second token together, so one pass gives each
   second token's highest count.
4. The counts go back to the documents, whose links look them up as they stream past.

Tokens that end at the same byte have the same last bytes, so the shorter one ends the
longer one. A token of k bytes has k endings, so the vocabularies bound the number of pairs
(a few hundred thousand) however large the corpus is. That is why the counts may be sent
to every task.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.piece_encoding import MARK, default_model, load_model
from rowkeeper.llm.tables import read
from rowkeeper.llm.words import blocks
from rowkeeper.session import stored

#: Parts that pairs are dealt to, records that a task buffers, and runs that are merged at once.
PARTS, BUFFER, FAN = 8, 1 << 20, 128
#: Pairs that a merge takes from a run at a time.
CHUNK = 1 << 12


def shown_bytes() -> dict[str, int]:
    """The byte that each character stands for in entries of byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others are counted on from U+0100.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Aligned(NamedTuple):
    """Per text: tokens of either side, groups, groups as text; and the linked tokens of all texts in a row."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    a: np.ndarray
    b: np.ndarray


#: Where byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Aligner:
    """Aligns a byte-level tokenizer (its JSON description) with a SentencePiece model, which puts a space in front.

    The byte-level vocabulary numbers its entries in the order of its merges, as the encoder
    here takes for granted. Its special tokens are left out, so their strings are plain text.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        described = json.loads(byte_level)
        special = {t["content"] for t in described["added_tokens"]}
        of = shown_bytes()
        ranks = {bytes(of[c] for c in entry): i for entry, i in described["model"]["vocab"].items() if entry not in special}
        self.first = Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.bytes_a[i] = entry
        texts = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_b = [bytes([int(t[3:5], 16)]) if self.second.is_byte(i) else t.encode().replace(MARK, b" ") for i, t in enumerate(texts)]
        self.length_a, self.length_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        # Ids as they stand in the text of groups: within a group, and at the end of its first and second side.
        a, b = ([str(i).encode() for i in range(len(table))] for table in (self.bytes_a, self.bytes_b))
        self.shown = [x + end for ids, end in ((a, b","), (a, b"|"), (b, b","), (b, b";"), (b, b"")) for x in ids]
        self.shown_length = np.array([len(x) for x in self.shown])

    def align(self, texts: list[str]) -> Aligned:
        """Texts whose tokens don't give back a space and the text have none."""
        nothing = np.zeros(0, np.int64)
        ids_a, ids_b = [nothing] * len(texts), self.second.encode_as_numpy(texts, num_threads=1)
        for t, text in enumerate(texts):
            # Bytes merge without a loss, so the first side always gives the text back.
            if text and b"".join(map(self.bytes_b.__getitem__, ids_b[t].tolist())) == b" " + text.encode():
                ids_a[t] = self.first.encode_to_numpy(" " + text, disallowed_special=())
            else:
                ids_b[t] = nothing
        n_a, n_b = (np.array([len(i) for i in ids], np.int64) for ids in (ids_a, ids_b))
        a, b = (np.concatenate([nothing, *ids]).astype(np.int64) for ids in (ids_a, ids_b))
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        cut = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), bool)
        cut[0, end_a], cut[1, end_b] = True, True
        last_a, last_b = cut[1][end_a], cut[0][end_b]  # whether a token ends a group

        # Tokens of a group stand together, those of the first side before those of the second.
        ends = [np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (last_a, last_b)]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + ends[1][group_a]] = a + len(self.bytes_a) * last_a
        of_b = 2 * len(self.bytes_a) + b + len(self.bytes_b) * last_b
        of_b[np.cumsum(n_b)[n_b > 0] - 1] += len(self.bytes_b)
        order[np.arange(len(b)) + ends[0][group_b + 1]] = of_b
        offsets = np.concatenate([[0], np.cumsum(self.shown_length[order])])[np.concatenate([[0], np.cumsum(n_a + n_b)])]
        text = b"".join(map(self.shown.__getitem__, order.tolist()))
        groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())
        so_far = np.concatenate([[0], np.cumsum(last_a)])[np.concatenate([[0], np.cumsum(n_a)])]
        return Aligned(n_a, n_b, np.diff(so_far), groups, a[last_a], b[last_b])


def pack_run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A sorted run of pairs and their counts, compressed. A pair's key has its second token in front."""
    import zstandard

    return zstandard.compress(np.diff(keys, prepend=0).astype("<i8").tobytes() + counts.astype("<i8").tobytes(), 1)


def unpack_run(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    import zstandard

    steps, counts = np.frombuffer(zstandard.decompress(run), "<i8").reshape(2, -1)
    return np.cumsum(steps), counts


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, n_a, n_b, n_groups, groups, links.

    groups has the ids of both sides, `a1,a2|b1;a3|b2,b3`. links is a run of the pairs of
    tokens that end at the same byte (see unpack_run), one for each group. Texts that are null, empty or changed by a tokenizer have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            for at, data, offsets in blocks(batch.column(1)):
                raw = data.tobytes()
                out = aligner.align([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                numbers = [pa.array(n, pa.int64()) for n in (out.n_a, out.n_b, out.n_groups)]
                pairs = np.split(out.b << 32 | out.a, np.cumsum(out.n_groups)[:-1])
                links = pa.array([pack_run(*np.unique(p, return_counts=True)) for p in pairs], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(pairs)), *numbers, out.groups, links], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links binary"
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(run, schema)


def merge_runs(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of some runs in order, with their summed counts."""

    def pairs(run: bytes) -> Iterator[tuple[int, int]]:
        keys, counts = unpack_run(run)
        for at in range(0, len(keys), CHUNK):
            yield from zip(keys[at : at + CHUNK].tolist(), counts[at : at + CHUNK].tolist(), strict=True)

    keys, counts, last = [], [], None
    for key, count in heapq.merge(*map(pairs, runs)):
        if key == last:
            counts[-1] += count
        else:
            keys.append(key)
            counts.append(count)
            last = key
    return np.array(keys, np.int64), np.array(counts, np.int64)


def count_pairs(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every linked pair's key and how many links hold it, over all rows of aligned(links)."""

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, held = [], 0

        def runs() -> pa.RecordBatch:
            records, counts = (np.concatenate(x) for x in zip(*buffer, strict=True))
            keys, place = np.unique(records, return_inverse=True)
            total = np.zeros(len(keys), np.int64)
            np.add.at(total, place, counts)
            part = (keys >> 32) % PARTS
            packed = [pack_run(keys[part == p], total[part == p]) for p in range(PARTS)]
            return pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(packed, pa.binary())], ["part", "run"])

        for batch in batches:
            for links in batch.column(0):
                buffer.append(unpack_run(links.as_py()))
                held += len(buffer[-1][0])
                if held >= BUFFER:
                    yield runs()
                    buffer, held = [], 0
        if held:
            yield runs()

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"part": table["part"].slice(0, 1), "run": pa.array([pack_run(*merge_runs(table["run"].to_pylist()))], pa.binary())})

    runs = stored(aligned.select("links").mapInArrow(spill, "part int, run binary"), "pair-runs")
    left = runs.count() // PARTS
    while left > 1:
        groups = -(-left // FAN)
        dealt = runs.withColumn("turn", F.pmod(F.xxhash64("run"), F.lit(groups)))
        runs = stored(dealt.groupBy("part", "turn").applyInArrow(merge, "part int, run binary"), "pair-runs")
        left = groups
    found = [unpack_run(r["run"]) for r in runs.collect()]  # a run for each part; the vocabularies bound their length
    keys, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found, strict=True) if found else ((), ())))
    order = np.argsort(keys)
    return keys[order], counts[order]


def weigh_links(aligned: DataFrame, keys: np.ndarray, counts: np.ndarray) -> DataFrame:
    """aligned with n_best and count_sum instead of links; keys and counts are those of count_pairs."""
    first = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
    highest = np.maximum.reduceat(counts, first) if len(first) else counts
    best = counts == np.repeat(highest, np.diff(np.append(first, len(keys))))

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def sums(runs: pa.Array) -> pa.Array:
        found = np.zeros((2, len(runs)), np.int64)
        for i, run in enumerate(runs):
            pairs, times = unpack_run(run.as_py())
            at = np.searchsorted(keys, pairs)
            found[:, i] = times[best[at]].sum(), times @ counts[at]
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["n_best", "count_sum"])

    return aligned.withColumn("_sums", sums("links")).select(*[c for c in aligned.columns if c != "links"], "_sums.*")


def weighed_alignment(docs: DataFrame, byte_level: str, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, n_a, n_b, n_groups, groups, n_best, count_sum.

    Each group has one link, between the tokens that end it. n_best counts the links whose pair is the most frequent one of its second token in all
    docs, ties included; count_sum adds up the counts of the links' pairs. Texts that are
    null or empty, or that a tokenizer changes, have zeros and empty groups. Repeated rows
    count again, null ids stay. Very long texts are aligned whole, each in one task. A table
    without rows gives none. Columns of docs other than the two named aren't read.
    """
    aligned = stored(align_tokens(docs, byte_level, pieces, id_column, text_column), "aligned-tokens", compression="zstd")
    return weigh_links(aligned, *count_pairs(aligned))


def default_byte_level() -> str:
    """The description of byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode()


def aligned_documents(spark, folder: str) -> DataFrame:
    """Token alignment of every document, its groups as a digest."""
    found = weighed_alignment(read(spark, folder, "documents"), default_byte_level(), load_model(default_model()))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", digest.alias("groups_sha256"))
