"""Fill-in-the-middle training texts: a text cut in three and put in an order that asks for its middle.

A text is cut between units: a unit is a word with the white space before it, or white
space that ends the text. Finding the cuts means finding the k-th unit end of each text.
The UTF-8 bytes of many texts are read as 64-bit words, eight bytes at a time, and
arithmetic on whole words marks the bytes that end a unit. Counting the marks of each
word and adding them up leads straight to the word that holds a cut, and a few more
operations to the byte in it. No loop runs over characters or units.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.tables import read, whole_text
from rowkeeper.llm.words import blocks

#: Marks before the three parts. Texts that hold one of them stay plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

ONES = np.uint64(0x0101010101010101)
HIGH = np.uint64(0x8080808080808080)
LOW7 = np.uint64(0x7F7F7F7F7F7F7F7F)


def _u(n: int) -> np.uint64:
    return np.uint64(n)


def space_bytes(x: np.ndarray) -> np.ndarray:
    """The top bit of every byte of x that is white space: 0x20 or 0x09 to 0x0D."""
    low = x & LOW7
    from_tab = low + ONES * _u(0x80 - 0x09)
    past_return = low + ONES * _u(0x80 - 0x0E)
    not_blank = (low ^ (ONES * _u(0x20))) + LOW7
    return ((from_tab & ~past_return) | ~not_blank) & ~x & HIGH


def within(x: np.ndarray) -> np.ndarray:
    """The top bit of every byte of x that continues a character."""
    return x & ~(x << _u(1)) & HIGH


class Marks:
    """Marked bytes of a text block: how many lie before a byte, and where the k-th is."""

    def __init__(self, marks: np.ndarray):
        self.marks = np.append(marks, _u(0))
        self.before = np.zeros(len(self.marks) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.marks), out=self.before[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Marks before each byte offset."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        earlier = (_u(1) << (byte * _u(8))) - _u(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & earlier)

    def select(self, k: np.ndarray) -> np.ndarray:
        """Byte offset of mark number k, counted from 1."""
        word = np.searchsorted(self.before, k, "left") - 1
        left = (k - self.before[word]).astype(np.uint64)  # 1 to 8: which mark of the word
        sums = (self.marks[word] >> _u(7)) * ONES  # byte j: marks in bytes 0 to j
        fewer = ((left - _u(1)) * ONES | HIGH) - sums  # top bit of byte j: its sum is still below left
        return word * 8 + np.bitwise_count(fewer & HIGH)


def unit_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """Marks of the last bytes of units and of bytes that continue a character, in texts data[offsets[t]:offsets[t + 1]]."""
    padded = np.zeros(-(-len(data) // 8) * 8, np.uint8)
    padded[: len(data)] = data
    x = padded.view("<u8")
    spaces = space_bytes(x)
    following = spaces >> _u(8)
    following[:-1] |= spaces[1:] << _u(56)
    ends = ~spaces & following
    last = offsets[1:][np.diff(offsets) > 0] - 1
    np.bitwise_or.at(ends, last >> 3, _u(0x80) << ((last & 7) * 8).astype(np.uint64))
    # Bytes behind the data aren't marked: they are zero, and no white space follows them.
    return Marks(ends), Marks(within(x))


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text, form, first, second) to (doc_id, n, form, prefix_chars, middle_chars, output)."""
    for at, data, offsets in blocks(batch.column(1)):
        here = batch.slice(at, len(offsets) - 1)
        ends, inner = unit_ends(data, offsets)
        start, stop = offsets[:-1], offsets[1:]
        before = ends.rank(start)
        n = ends.rank(stop) - before
        cuts = np.sort([h.to_numpy(zero_copy_only=False) % (n + 1) for h in here.columns[3:]], axis=0)
        at_cut = np.where(cuts > 0, ends.select(np.maximum(before + cuts, 1)) + 1, start) if ends.before[-1] else cuts * 0
        chars = [b - a - (inner.rank(b) - inner.rank(a)) for a, b in ((start, at_cut[0]), (at_cut[0], at_cut[1]))]
        forms, raw, out = here.column(2).to_pylist(), data.tobytes(), []
        for form, a, b, c, d in zip(forms, start.tolist(), *at_cut.tolist(), stop.tolist(), strict=True):
            prefix, middle, suffix = raw[a:b], raw[b:c], raw[c:d]
            if form == "psm":
                out.append(b"".join((PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle)))
            elif form == "spm":
                out.append(b"".join((SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle)))
            else:
                out.append(raw[a:d])
        plain = np.array([f == "plain" for f in forms], bool)
        columns = [here.column(0), pa.array(n, pa.int64()), here.column(2), *[pa.array(c, pa.int64(), mask=plain) for c in chars], pa.array(out, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """One row per row of docs: doc_id, n, form, prefix_chars, middle_chars, output.

    percent of the texts are cut in prefix, middle and suffix; of these, spm_percent get the
    form spm (suffix, prefix, middle), the others psm (prefix, suffix, middle). All choices
    follow from the seed and the id alone, so reruns agree and repeated rows give repeated
    results. n is the number of units. The rest stays plain, with null lengths: texts not
    chosen, texts that are null or empty (their output is empty) and texts that hold one of
    the marks. A text of white space only is one unit. A null id chooses like an empty one.
    Very long texts are cut whole, each in one task; a table without rows gives none.
    Columns of docs other than the two named aren't read, whatever their names.
    """
    text = whole_text(text_column)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    first, second, chosen, order = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (chosen % 100 >= percent), "plain").when(order % 100 < spm_percent, "spm").otherwise("psm")
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), form.alias("form"), first.alias("first"), second.alias("second"))
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(lambda batches: (out for batch in batches for out in _cut(batch)), schema)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of fill_in_middle was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm = F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))
    spm = F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def cut_documents(spark, folder: str) -> DataFrame:
    """Digests of every document's training text and of the text restored from it."""
    cut = fill_in_middle(read(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
