"""Nearest strings: for each text asked for, the known texts at the smallest edit distance.

Comparing every asked text with every known one would take the product of both tables.
Instead the search widens: it looks for texts within a distance of 1, then 2, 4, 8 and so
on, and texts that have found their nearest leave it.

An edit changes two pairs of neighbouring characters at most. Texts within distance d thus
lack at most 2d of each other's pairs, so if one has more than 2d, both have a common pair
among their 2d + 1 rarest: those few are the keys of a join. Texts of 2d pairs or fewer
have fewer than 2d characters, and meet by length. Candidates are then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.session import pin

#: Stands before and behind a text, so that its ends count as neighbours too.
EDGE = "\u0001"


def _pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring characters of a text."""
    padded = F.concat(F.lit(EDGE), text, F.lit(EDGE))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(text) + 1), lambda i: padded.substr(i, F.lit(2))))


def _by_rarity(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """texts(text) with the length and the pairs of each, pairs of few known texts first."""
    pairs = texts.select("text", F.explode(_pairs(F.col("text"))).alias("pair")).join(counts, "pair", "left")
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "pair")))
    return pairs.groupBy("text").agg(ordered["pair"].alias("pairs")).withColumn("length", F.char_length("text"))


def _candidates(asked: DataFrame, known: DataFrame, distance: int) -> DataFrame:
    """(asked, known) texts that may lie within the distance; none that do are left out."""
    few = 2 * distance

    def keyed(side: DataFrame, name: str) -> DataFrame:
        return side.select(F.col("text").alias(name), F.col("length").alias(f"{name}_length"), F.explode(F.slice("pairs", 1, few + 1)).alias("pair"))

    alike = keyed(asked, "asked").join(keyed(known, "known"), "pair").where(F.abs(F.col("asked_length") - F.col("known_length")) <= distance)
    short = asked.where(F.size("pairs") <= few).select(
        F.col("text").alias("asked"), F.explode(F.sequence(F.greatest(F.col("length") - distance, F.lit(0)), F.col("length") + distance)).alias("length")
    ).join(known.where(F.size("pairs") <= few).select(F.col("text").alias("known"), "length"), "length")
    return alike.select("asked", "known").union(short.select("asked", "known")).distinct()


def nearest_strings(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(text, distance, nearest) for each different text of asked(text): the texts of known(text) nearest to it.

    The distance is the least number of inserted, deleted and replaced characters. All
    texts at that distance are listed. NULL texts are left out on both sides; if nothing is
    known, there are no rows.
    """
    known = known.where("text is not null").select("text").distinct()
    counts = pin(known.select(F.explode(_pairs(F.col("text"))).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
    known = pin(_by_rarity(known, counts))
    left = pin(_by_rarity(asked.where("text is not null").select("text").distinct(), counts))
    found = left.sparkSession.createDataFrame([], "text string, distance int, nearest array<string>")
    distance = 1
    while not (left.isEmpty() or known.isEmpty()):
        measured = _candidates(left, known, distance).withColumn("apart", F.levenshtein("asked", "known", distance)).where("apart >= 0")
        # Names at each distance meet first, so the smallest distance can be taken without sorting all names.
        near = measured.groupBy("asked", "apart").agg(F.collect_list("known").alias("nearest"))
        near = near.groupBy("asked").agg(F.min_by(F.struct("apart", "nearest"), "apart").alias("best"))
        near = pin(near.select(F.col("asked").alias("text"), F.col("best.apart").alias("distance"), "best.nearest"))
        found = found.union(near)
        left = pin(left.join(near, "text", "left_anti"))
        distance *= 2
    return found
