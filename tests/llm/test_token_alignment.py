"""Token alignment against a plain walk over the tokens of each text."""

from collections import Counter

import numpy as np
import pytest

from rowkeeper.llm import token_alignment as ta
from rowkeeper.llm.piece_encoding import default_model, load_model

# Texts made up for the test: special tokens as text, marks of pieces, odd spaces, long and repeated ones.
TEXTS = [
    None, "", " ", "a", "Hello world, this is text.", " led by a space", "<|endoftext|> and <s> </s>", "a▁b", "漢字かな 😀 naïve\r\n\tx",
    "é ﬁ Å", "\x00\x01 tab\t", "word " * 9000, "x" * 5000, *["the cat sat on the mat, and the dog ate the cat's food"] * 3,
]


@pytest.fixture(scope="module")
def models():
    return ta.default_byte_level(), load_model(default_model())


def plain(models, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1])
    first.encode_special_tokens = True
    of = ta.shown_bytes()
    rows, links = [], []
    for text in texts:
        sides = []
        for ids, content in (
            (first.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(of[c] for c in first.id_to_token(i))),
            (second.encode(text or ""), lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()),
        ):
            ends, at = {}, 0
            for i in ids:
                at += len(content(i))
                ends[at] = i
            sides.append((ids, ends, b"".join(map(content, ids))))
        raw = (" " + (text or "")).encode()
        if not text or any(side[2] != raw for side in sides):
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        common = sorted(sides[0][1].keys() & sides[1][1].keys())
        parts = [[",".join(str(i) for e, i in side[1].items() if low < e <= high) for side in sides] for low, high in zip([0, *common], common)]
        rows.append((len(sides[0][0]), len(sides[1][0]), len(common), ";".join("|".join(p) for p in parts)))
        links.append([(sides[0][1][e], sides[1][1][e]) for e in common])
    return rows, links


def test_alignment_equals_a_plain_walk(spark, models, monkeypatch):
    monkeypatch.setattr(ta, "FAN", 2)  # so that runs are merged in several steps
    monkeypatch.setattr(ta, "BUFFER", 50)
    rows = [(i, t, 5) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], 5), (None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(6)
    want, links = plain(models, [t for _, t, _ in rows])
    total = Counter(pair for found in links for pair in found)
    highest = Counter()
    for (_, b), n in total.items():
        highest[b] = max(highest[b], n)
    want = [
        (i, *w, sum(total[p] == highest[p[1]] for p in found), sum(total[p] for p in found))
        for (i, *_), w, found in zip(rows, want, links, strict=True)
    ]
    got = ta.weighed_alignment(docs, *models)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_best", "count_sum"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert sum(w[1] > 0 for w in want) > 10


def test_linked_tokens_end_alike(models):
    """The number of pairs is bounded because the shorter of two linked tokens ends the longer one."""
    aligner = ta.Aligner(*models)
    found = aligner.align([t for t in TEXTS if t])
    for a, b in set(zip(found.a.tolist(), found.b.tolist())):
        a, b = aligner.bytes_a[a], aligner.bytes_b[b]
        assert a.endswith(b) or b.endswith(a)


def test_first_side_encodes_like_its_own_library(models):
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(models[0])
    own.encode_special_tokens = True
    aligner = ta.Aligner(*models)
    texts = [f"a{chr(c)}b {chr(c)}1{chr(c)}{chr(c)} ." for c in [*range(0x3000), *range(0xE000, 0x11000), 0x1F600]] + [" " * 5000 + "a", "\n \t" * 900]
    assert all(aligner.first.encode_ordinary(t) == e.ids for t, e in zip(texts, own.encode_batch(texts, add_special_tokens=False)))


def test_merged_runs_sum_counts():
    rng = np.random.default_rng(3)
    runs, want = [], Counter()
    for _ in range(7):
        keys = np.unique(rng.integers(0, 60_000, 9_000))
        counts = rng.integers(1, 9, len(keys))
        runs.append(ta.pack_run(keys, counts))
        want.update(dict(zip(keys.tolist(), counts.tolist())))
    keys, counts = ta.merge_runs(runs)
    assert dict(zip(keys.tolist(), counts.tolist())) == want
    assert (np.diff(keys) > 0).all()


def test_texts_without_tokens(spark, models):
    for rows in ([], [(1, None), (2, "")]):
        got = ta.weighed_alignment(spark.createDataFrame(rows, "doc_id long, text string"), *models).collect()
        assert [tuple(r)[1:] for r in got] == [(0, 0, 0, "", 0, 0)] * len(rows)
