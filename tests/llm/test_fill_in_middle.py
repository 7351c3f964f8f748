"""Fill-in-the-middle texts against cuts found with a regular expression."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rowkeeper.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

# Texts made up for the test: odd spaces, marks, characters of one to four bytes.
TEXTS = [
    "one two  three\nfour", " lead", "trail \t", "   ", "", None, "a", "é 漢字 😀 end", "has <P> mark", "a<S>", "x <M", "\x0b\x0c\x1c\x85 \xa0 y",
    "wörd " * 5000, "nospace" * 3000, "a < P> b", "<P", *[f"text {i} of many words with ends {i}\n" for i in range(60)],
]


def expected(doc_id, text, seed=42):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_those_of_a_regular_expression(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(7, TEXTS[7], "clash", 1), (None, "null id here", "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    out = fim.fill_in_middle(docs)
    got = sorted(map(tuple, out.collect()), key=str)
    assert got == sorted((expected(i, t) for i, t, *_ in rows), key=str)
    assert {r[2] for r in got} == {"plain", "spm", "psm"}
    back = out.select("doc_id", fim.restored(out["output"], out["form"]).alias("text")).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((i, t or "") for i, t, *_ in rows), key=str)


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(alphabet="a \t\n\x1f\x08\x0eé漢😀\x21\xa0", max_size=40), min_size=1, max_size=6))
def test_unit_ends_of_any_texts(texts):
    raw = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    ends, inner = fim.unit_ends(np.frombuffer(b"".join(raw), np.uint8), offsets)
    want = [o + len(t[: m.end()].encode()) - 1 for o, t in zip(offsets, texts) for m in UNIT.finditer(t)]
    assert ends.select(np.arange(1, len(want) + 1)).tolist() == want
    assert ends.rank(offsets).tolist() == [sum(w < o for w in want) for o in offsets]
    assert (offsets[-1] - inner.rank(offsets[-1:])[0]) == sum(map(len, texts))
