"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before it kept and returns the documents that
it keeps itself; the last returns their tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm import line_dedup, mixing, near_duplicates, piece_encoding, quality_rules
from rowkeeper.llm.tables import read
from rowkeeper.session import stored


def beside(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *seen: str) -> DataFrame:
    """What work keeps of docs, with all columns of docs.

    work sees doc_id, text and the columns named in seen. The others travel in a column of
    their own, so they may have any name.
    """
    seen = ("doc_id", "text", *seen)
    others = [c for c in docs.columns if c not in seen]
    rest = F.struct(*[F.col(f"`{c}`") for c in others] or [F.lit(0).alias("none")])
    kept = work(docs.select(*seen, rest.alias("_rest")))
    return kept.select(*[F.col("_rest")[c].alias(c) if c in others else F.col(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null and empty texts fail them. Repeated rows are judged alike, and an empty table stays
    empty. Very long texts are judged whole.
    """

    def passing(rows: DataFrame) -> DataFrame:
        judged = quality_rules.judge(rows, quality_rules.trusted_ids(spark, sf_dir))
        # A filter would move towards the scan and judge every text once more for each use of its words.
        row = F.struct("doc_id", "text", "_rest")
        return judged.select(F.inline(F.filter(F.array(F.struct("kept", row.alias("row"))), lambda x: x["kept"]))).select("row.*")

    return beside(docs, passing)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those left without a word go.

    Null texts and texts of fewer than three lines stay as they are. Of repeated rows each
    keeps its lines if the first one does. An empty table stays empty.
    """
    return beside(docs, line_dedup.left_documents)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id of each group of near duplicates.

    Null texts, texts without words and rows without an id are near nothing and stay. Rows
    that repeat the smallest id stay all. An empty table stays empty.
    """
    return beside(docs, near_duplicates.first_of_each_group)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, repeated or not at all.

    A null source is one of its own. Texts without words have no weight and go. An empty
    table stays empty.
    """
    return beside(docs, mixing.mix, "source")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the end of each token in the text's bytes.

    Null and empty texts have none. Repeated rows stay rows of their own, and very long
    texts are encoded whole.
    """
    return piece_encoding.encode_texts(docs, piece_encoding.load_model(piece_encoding.default_model())).select("doc_id", "ids", "ends")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of sf_dir; each result is stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
