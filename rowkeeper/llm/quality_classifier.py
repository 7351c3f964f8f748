"""Text quality from random-indexing word vectors and a small network.

Every token kind has a fixed random index vector; its word vector adds up the index vectors
of the tokens beside it over the whole corpus. A document pools the vectors of its tokens,
and a two-layer network, fitted to labelled documents, turns the pool into a probability,
whose temperature is set on labelled documents that the fit left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.counters import add_up
from rowkeeper.llm.tables import read
from rowkeeper.llm.words import SPACE, Words, blocks, hash_words
from rowkeeper.session import stored

#: Kinds of tokens (hashed), and numbers in a vector.
KINDS, WIDTH = 1 << 10, 32
#: At most so many labelled documents fit the network, those with the smallest hash of their id.
MOST_LABELLED = 20_000
#: Texts with a score from here on count as good.
GOOD = 0.3

#: Byte classes: white space, lower case and non-ASCII, upper case, digits, and each other character by itself.
CLASSES = np.arange(256, dtype=np.uint8)
CLASSES[SPACE] = 0
CLASSES[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1
CLASSES[ord("A") : ord("Z") + 1] = 2
CLASSES[ord("0") : ord("9") + 1] = 3


def token_kinds(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, number of texts, text of each token, its kind). A token is a run of one byte class; long ones count by their last three bytes."""
    for at, data, offsets in blocks(texts):
        kind = CLASSES[data]
        edge = np.concatenate([[True], kind[1:] != kind[:-1]])[: len(data)]
        edge[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(edge)
        end = np.append(start[1:], len(data))[: len(start)]
        start, end = start[kind[start] > 0], end[kind[start] > 0]
        tokens = Words(data, np.maximum(start, end - 3), end, start)
        hashes = hash_words(tokens) + np.minimum(end - start, 4).astype(np.uint64)
        yield at, len(offsets) - 1, np.searchsorted(offsets, start, "right") - 1, (hashes % np.uint64(KINDS)).astype(np.int64)


def word_vectors(texts: DataFrame, seed: int = 7) -> np.ndarray:
    """A vector of each token kind, from its neighbours in all texts."""

    def neighbours(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, text, kind in token_kinds(column):
            beside = text[1:] == text[:-1]
            yield kind[:-1][beside] * KINDS + kind[1:][beside]

    pairs = add_up(texts, neighbours, KINDS * KINDS).reshape(KINDS, KINDS)
    index = np.random.default_rng(seed).choice([-1.0, 0.0, 1.0], (2, KINDS, WIDTH), p=[0.1, 0.8, 0.1])
    vectors = np.log1p(pairs) @ index[0] + np.log1p(pairs.T) @ index[1]
    vectors += np.random.default_rng(seed + 1).standard_normal(vectors.shape) * (vectors.std() + 1e-9) / 2  # kinds with like neighbours stay apart
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)


def pool(texts: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(id, pooled) for texts(id, text): mean and spread of the token vectors, length, and shares of different and of repeated tokens."""
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n, text, token in token_kinds(batch.column(1)):
                counts = np.bincount(text * KINDS + token, minlength=n * KINDS).reshape(n, KINDS)
                total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
                share = counts / total
                mean = share @ vectors
                again = np.bincount(text[2:][(token[2:] == token[:-2]) & (text[2:] == text[:-2])], minlength=n)[:, None] / total
                spread = np.sqrt(np.maximum(share @ vectors**2 - mean**2, 0))
                out = np.hstack([mean, spread, np.log1p(total) / 10, (share**2).sum(axis=1, keepdims=True), again]).astype(np.float32)
                ends = np.arange(0, out.size + 1, out.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), pa.ListArray.from_arrays(pa.array(ends), pa.array(out.reshape(-1)))], ["id", "pooled"])

    return texts.select("id", "text").mapInArrow(run, f"id {kind}, pooled array<float>")


class Network:
    """Two layers, fitted by Adam; probabilities after division of the last sum by a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 60, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-6, 1.0
        self.weights = [draw.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden), draw.standard_normal(hidden) / np.sqrt(hidden), np.zeros(1)]
        x = (x - self.mean) / self.scale
        order = draw.permutation(len(x))
        fit, rest = order[len(x) // 5 :], order[: len(x) // 5]
        first, second, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(rounds):
            draw.shuffle(fit)
            for i in range(0, len(fit), 128):
                step += 1
                for k, slope in enumerate(self._slopes(x[fit[i : i + 128]], y[fit[i : i + 128]])):
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope**2
                    self.weights[k] -= 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        if len(rest):
            logits = self._logits(x[rest])[1]
            loss = lambda t: np.logaddexp(0, np.where(y[rest] > 0, -logits, logits) / t).mean()
            self.temperature = float(min(np.geomspace(0.5, 8, 41), key=loss))

    def _logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = np.tanh(x @ self.weights[0] + self.weights[1])
        return middle, middle @ self.weights[2] + self.weights[3]

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        middle, logits = self._logits(x)
        off = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - y) / len(y)
        back = off[:, None] * self.weights[2] * (1 - middle**2)
        return [x.T @ back + 1e-4 * self.weights[0], back.sum(axis=0), middle.T @ off + 1e-4 * self.weights[2], np.array([off.sum()])]

    def scores(self, x: np.ndarray) -> np.ndarray:
        logits = self._logits((x - self.mean) / self.scale)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def score_quality(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """One row per row of docs: doc_id and score, the probability of label 1.

    labelled has ids and a column label (0 or 1; rows with a null are left out). Of these
    at most most_labelled fit the network; vectors and scores use all of docs. A null text
    counts as empty and gets the score of a text without tokens. If fewer than two labels
    differ, every score is the share of label 1, or 0.5 without labels. Rows with null or
    repeated ids are scored by their text. Other columns of docs aren't read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pooled = stored(pool(texts, word_vectors(texts)), "pooled-texts")
    sample = (
        labelled.select(F.col(id_column).alias("id"), "label").dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most_labelled)
    )
    rows = pooled.join(sample, "id").orderBy(F.xxhash64("id"), "id", "pooled").limit(most_labelled).toArrow()
    y = rows["label"].to_numpy().astype(float)
    network = Network(np.array(rows["pooled"].to_pylist()), y) if len(np.unique(y)) > 1 else None
    share = float(y.mean()) if len(y) else 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            scores = network.scores(x) if network and len(x) else np.full(len(x), share)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return pooled.mapInArrow(run, f"doc_id {texts.schema['id'].dataType.simpleString()}, score double")


def scored_documents(spark, folder: str) -> DataFrame:
    """Every document's quality score. A fifth of the ids, chosen by checksum, never lend their labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(read(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted"))
