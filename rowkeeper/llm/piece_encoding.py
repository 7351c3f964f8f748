"""SentencePiece ids with the bytes of the original text that each piece stands for.

A model first normalises a text: the longest prefix that its compiled character map knows
is replaced, white space becomes a mark, and a mark is put in front. `align` does the same
and records, for every byte of the normalised text, where it came from. Pieces tile the
normalised text, so their ends project back to byte spans of the original.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.tables import read
from rowkeeper.llm.words import blocks

#: The character that stands for a space in pieces (U+2581).
MARK = "▁".encode()


class CharacterMap:
    """The compiled map of a model: a double-array trie of prefixes, then their replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length and replacement of the longest known prefix of text[at:]; (0, b"") if there is none."""
        found, node, length = (0, b""), 0, 0
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        if self.units:
            node ^= step(self.units[0])
        while self.units and at + length < len(text):
            node ^= text[at + length]
            unit = self.units[node]
            if unit & 0x800000FF != text[at + length]:
                break
            node ^= step(unit)
            length += 1
            if unit & 0x100:
                start = self.units[node] & 0x7FFFFFFF
                found = length, self.replacements[start : self.replacements.index(b"\0", start)]
        return found


def align(text: bytes, spec) -> tuple[bytes, np.ndarray]:
    """The normalised text, and the offset in text of each of its bytes and of its end. spec is the model's normalizer_spec."""
    if not spec.precompiled_charsmap and not spec.remove_extra_whitespaces and spec.escape_whitespaces:
        data = np.frombuffer(text, np.uint8)
        source = np.repeat(np.arange(len(data) + 1), np.append(np.where(data == 0x20, len(MARK), 1), 1))
        front = len(MARK) if spec.add_dummy_prefix and text else 0
        return MARK[:front] + text.replace(b" ", MARK), np.concatenate([np.zeros(front, int), source])
    table, out, source, at = CharacterMap(spec.precompiled_charsmap), [], [], 0
    space = MARK if spec.escape_whitespaces else b" "
    spaced = spec.remove_extra_whitespaces  # whether a space here is one too many
    while at < len(text):
        length, new = table.longest(text, at)
        if not length:
            length = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
            new = text[at : at + length]
        for byte in (new[i : i + 1] for i in range(len(new))):
            if byte != b" ":
                out.append(byte)
                source.append(at)
            elif not spaced:
                out.append(space)
                source.extend([at] * len(space))
            spaced = spec.remove_extra_whitespaces and byte == b" "
        at += length
    end = len(text)
    while spec.remove_extra_whitespaces and out and out[-1] == space:
        out.pop()
        end = source[-1]
        del source[-len(space) :]
    if spec.add_dummy_prefix and out:
        out.insert(0, space)
        source[:0] = [source[0]] * len(space)
    return b"".join(out), np.array([*source, end])


class Encoder:
    """Encodes texts with a model given as bytes, without begin or end ids and without sampling."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.pieces = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec = proto.normalizer_spec
        self.lengths = np.array([1 if self.pieces.is_byte(i) else len(p.piece.encode()) for i, p in enumerate(proto.pieces)])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return self.pieces.encode_as_numpy(texts, num_threads=1)

    def ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Where in the UTF-8 text each piece ends; the next piece begins there."""
        lengths = self.lengths[ids]
        if (unknown := ids == self.pieces.unk_id()).any():
            surfaces = self.pieces.encode(text, out_type=str)
            lengths[unknown] = [len(surfaces[i].encode()) for i in np.flatnonzero(unknown)]
        normalised, source = align(text.encode(), self.spec)
        if lengths.sum() != len(normalised):
            raise ValueError("the pieces do not tile the normalised text")
        return source[np.cumsum(lengths)]


def _list(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *values]).astype(np.int32)))


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, ids, ends, decoded.

    ends has the end of each piece in the bytes of the original text; a piece begins where
    the one before it ends, the first at 0. decoded is the text that the ids give back. A
    null or empty text has no ids. Repeated rows and null ids stay rows of their own, and
    other columns aren't read. The model goes to the executors as bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            for at, data, offsets in blocks(batch.column(1)):
                raw = data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                ids = encoder.ids(texts)
                ends = [encoder.ends(t, i) for t, i in zip(texts, ids, strict=True)]
                decoded = encoder.pieces.decode([i.tolist() for i in ids], num_threads=1)
                columns = [batch.column(0).slice(at, len(texts)), _list(ids), _list(ends), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "ends", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(run, f"doc_id {kind}, ids array<int>, ends array<int>, decoded string")


def load_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def token_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids joined by commas and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_model() -> str:
    """piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark, folder: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's tokens."""
    return token_digests(encode_texts(read(spark, folder, "documents"), load_model(model_path or default_model())))
