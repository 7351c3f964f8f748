"""Quality rules: counts of each text, and a likelihood ratio of hashed word n-grams.

Words and word pairs are hashed to BINS buckets. Their shares in trusted texts and in the
whole raw corpus make two multinomials; a text's score is the mean logarithm of the ratio
of the two over its own words and pairs. Junk is common in the raw corpus and rare in the
trusted texts, so its score is low, and one threshold decides on every text. Only the part
of a ratio that chance can't explain counts, whatever the number of trusted texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.tables import SPACES, WORD, read, whole_text

#: Hash buckets for words and word pairs together.
BINS = 1 << 14
#: Bits of the table that tells which ids may be trusted; of fixed size, and only there to save a shuffle.
ID_BITS = 1 << 20
#: Texts whose mean log ratio is below this are dropped.
LEAST_SCORE = -0.04
#: Standard errors that a log ratio must exceed to count, and how much more than their words'
#: number says texts differ: a word of one language in four varies by 3 / texts.
SURE, TOPICS = 2, 3
#: Rules on counts: fewest words, and the largest share of words in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def bin_of(*words: Column) -> Column:
    """The bucket of a word, or of a pair of neighbouring words."""
    return F.pmod(F.xxhash64(*words), F.lit(BINS)).cast("int")


def with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: the words in three-word windows that the array column words holds twice or more.

    Each window becomes one number, its hash with its position in the low bits. Sorted,
    equal windows are neighbours; the words of neighbours with one hash are compared in full.
    """
    shift = lambda name, x: F.call_function(name, x, F.col("_bits"))
    window = lambda w, i: shift("shiftleft", F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).bitwiseOR(i)
    rows = rows.withColumn("_bits", F.length(F.bin(F.size("words")))).withColumn(
        "_windows", F.sort_array(F.slice(F.transform("words", window), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    )
    met = F.filter(
        F.transform("_windows", lambda x, k: F.when(shift("shiftright", x) == shift("shiftright", F.get("_windows", k + 1)), k)),
        lambda k: k.isNotNull(),
    )
    position = lambda k: F.get("_windows", k).bitwiseAND(shift("shiftleft", F.lit(1).cast("long")) - 1).cast("int")
    three = lambda p: F.array(*[F.get("words", p + k) for k in range(3)])  # slice would copy all words for each window
    pairs = F.filter(F.transform(met, lambda k: F.array(position(k), position(k + 1))), lambda p: three(p[0]) == three(p[1]))
    rows = rows.withColumn("_again", F.array_distinct(F.flatten(pairs)))
    covered = F.flatten(F.transform("_again", lambda p: F.array(p, p + 1, p + 2)))
    return rows.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("_bits", "_windows", "_again")


def with_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the array column words and the counts n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = whole_text(text_column)
    spoken = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    rows = (
        docs.withColumn("words", words_of(text))
        .withColumn("_lines", spoken)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .drop("_lines")
    )
    return with_repeat_words(rows)


def log_ratios(raw: list[int], good: list[int], squares: float) -> list[float]:
    """Of each bucket, the logarithm of its share in the trusted texts over its share in all, as far as it is sure.

    raw and good are the counts in all and in the trusted texts; squares is the sum of the
    squared sizes of the trusted texts. A bucket is compared with the count that its raw share
    lets expect, both with one more, and the logarithm is drawn towards 0 by SURE standard
    errors. So few trusted texts say little about any text, and many say what the shares say.
    """
    share = sum(good) / max(sum(raw), 1)
    between = TOPICS * squares / max(sum(good), 1) ** 2  # one over the number of trusted texts, if all are of one size
    ratios = []
    for r, g in zip(raw, good, strict=True):
        expected = share * r + 1
        ratio = math.log((g + 1) / expected)
        ratios.append(math.copysign(max(0.0, abs(ratio) - SURE * math.sqrt(1 / expected + between)), ratio))
    return ratios


def id_bits(ids: DataFrame) -> Column:
    """An array of longs in which bit number id_bit(id) is set for each id in the column _trusted."""
    bit = id_bit(F.col("_trusted"))
    found = ids.groupBy(F.floor(bit / 64).cast("int").alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))
    table = [0] * (ID_BITS // 64)
    for r in found.collect():
        table[r["at"]] = r["bits"]
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<long>")


def id_bit(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(ID_BITS))


def bin_weights(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> list[float]:
    """The log_ratios of all buckets, counted over all rows of docs.

    trusted has the ids of the trusted texts. The result has BINS numbers at any size. Only
    texts whose id may be trusted, by a table of ID_BITS bits, are shuffled to meet the ids.
    """
    ids = trusted.select(F.col(id_column).alias("_trusted")).filter("_trusted is not null").distinct()
    bit = id_bit(F.col("_id"))
    may = F.coalesce(F.getbit(F.get(id_bits(ids), F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1, F.lit(False)) & F.col("_id").isNotNull()
    texts = docs.select(F.col(id_column).alias("_id"), whole_text(text_column).alias("_text"))
    met = texts.filter(may).join(ids.hint("merge"), F.col("_id") == F.col("_trusted"), "left")
    marked = met.select(F.col("_trusted").isNotNull().cast("long").alias("good"), "_text").union(texts.filter(~may).select(F.lit(0).cast("long"), "_text"))
    whole = F.lit(BINS)  # stands once in each text with a word and brings its size
    # Each word becomes a row with the word after it, so that hashing and counting are compiled; a lambda over arrays isn't.
    words, first, second = F.col("words"), F.col("pair.one"), F.col("pair.two")
    neighbours = F.arrays_zip(words.alias("one"), F.slice(words, F.lit(2), F.size(words)).alias("two"))
    bins = F.array(bin_of(first), F.when(second.isNotNull(), bin_of(first, second)), F.when(F.col("at") == 0, whole))
    counts = (
        marked.select("good", words_of(F.col("_text")).alias("words"))
        .select("good", (2 * F.size("words") - 1).cast("double").alias("size"), F.posexplode(neighbours).alias("at", "pair"))
        .select("good", "size", F.explode(bins).alias("bin"))
        .filter("bin is not null")
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum(F.when(F.col("bin") == whole, F.col("good") * F.col("size") ** 2)).alias("squares"))
        .collect()
    )
    raw, good, squares = [0] * BINS, [0] * BINS, 0.0
    for r in counts:
        if r["bin"] == BINS:
            squares = r["squares"]
        else:
            raw[r["bin"]], good[r["bin"]] = r["n"], r["good"]
    return log_ratios(raw, good, squares)


def judge(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """docs with the counts of with_counts, base_failed, score and kept.

    A null or empty text has no words, score 0 and fails the base rules. Without trusted
    ids every score is 0 and the base rules alone decide. Rows with a null id are never
    trusted; repeated rows are judged alike. Columns of docs with the names of results are
    replaced by them.
    """
    weights = bin_weights(docs, trusted, id_column, text_column)
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")
    weight = lambda *words: F.get(table, bin_of(*words))
    following = lambda i: F.get("words", i + 1)
    ratios = F.transform("words", lambda w, i: weight(w) + F.when(following(i).isNull(), 0.0).otherwise(weight(w, following(i))))
    score = F.aggregate(ratios, F.lit(0.0), lambda total, ratio: total + ratio) / F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words"))
    return (
        with_counts(docs, text_column)
        .withColumn("base_failed", failed)
        .withColumn("score", score)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
        .drop("words")
    )


def trusted_ids(spark, folder: str) -> DataFrame:
    """Documents that readers marked as good."""
    return read(spark, folder, "labels").filter("quality = 1").select("doc_id")


def judged_documents(spark, folder: str) -> DataFrame:
    """Every document with its counts, its score and the verdict."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, trusted_ids(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
