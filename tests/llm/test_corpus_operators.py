"""Each operator against a plain version of what it computes, on small texts made up here."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowkeeper.llm import (
    exact_dedup,
    html_text,
    license_scan,
    line_dedup,
    mixing,
    near_duplicates,
    piece_encoding,
    quality_classifier,
    quality_rules,
    substring_dedup,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string, kept string"


def made_up_texts():
    """Copies, near copies, shared passages, repeated words, and odd rows; all invented."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    say = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage = say(45)
    texts = []
    for i in range(30):
        words = say(draw.randint(1, 160))
        texts.append("\n".join(" ".join(words[k : k + 12]) for k in range(0, len(words), 12)))
        if i % 3 == 0:
            changed = list(words)
            changed[draw.randrange(len(words))] = "Changed"
            texts += [" ".join(words).upper() if i % 2 else " ".join(words), " ".join(changed)]
        if i % 4 == 0:
            texts.append(" ".join(say(20) + passage[draw.randint(0, 5) :] + say(9)))
    texts += [None, "", " \t\n", "one", "one", "der " * 70, "a b c a b c a b c " * 9, "x\x0by\x0cz", " ".join(say(4000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def test_exact_duplicates(docs, texts, empty):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups["".join(words(text))].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    got = {r[0]: tuple(r[1:]) for r in exact_dedup.mark_duplicates(docs).collect()}
    assert got == want
    assert exact_dedup.mark_duplicates(empty).count() == 0


def shingles(text):
    said = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(said[k : k + 5]) for k in range(max(1, len(said) - 4))} if said else set()


def test_near_duplicates(docs, texts, empty):
    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(sets) - 10
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicate_of_a_later_text_in_a_group(spark):
    """Texts 1 and 2 differ in common shingles only, so they share a prefix; 3 is like 2, but not like 1."""
    draw = random.Random(5)
    say = lambda n: ["".join(draw.choices("abcdefgh", k=8)) for _ in range(n)]
    core, one, two = say(54), say(10), say(10)
    texts = [core + one, core + two, core[3:] + two] + [say(90) + core[-4:] + tail for tail in (one, two) for _ in range(5)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts, 1)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 2 if i == 3 else i for i, _ in rows}


def test_repeated_passages(docs, texts, empty):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        said = words(text)
        gone = set()
        for k in range(len(said) - 19):
            window = tuple(said[k : k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        want[i] = (len(said), len(gone), " ".join(w for k, w in enumerate(said) if k not in gone))
    got = {r[0]: tuple(r[1:]) for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert got == want
    assert substring_dedup.drop_repeated_passages(empty).count() == 0


def test_repeated_lines(docs, texts, empty):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        spoken = [(k, line.strip(" \t\n\r\x0b\x0c")) for k, line in enumerate(lines) if words(line)]
        gone = set()
        for three in zip(spoken, spoken[1:], spoken[2:], strict=False):
            window = tuple(line for _, line in three)
            if window in seen:
                gone |= {k for k, _ in three}
            seen.add(window)
        want[i] = None if text is None else "\n".join(line for k, line in enumerate(lines) if k not in gone)
    result = line_dedup.drop_repeated_lines(docs)
    assert {r.doc_id: r.text for r in result.collect()} == want
    assert result.columns == [*docs.columns, "removed_lines"]
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_quality_counts_and_verdicts(docs, texts, empty):
    trusted = docs.filter("doc_id < 20").select("doc_id")
    for r in quality_rules.judge(docs, trusted).collect():
        said, text = words(texts[r.doc_id]), texts[r.doc_id] or ""
        places = defaultdict(list)
        for k in range(len(said) - 2):
            places[tuple(said[k : k + 3])].append(k)
        again = {k + j for p in places.values() if len(p) > 1 for k in p for j in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(said), sum(map(len, said)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(said) < 50 or 2 * len(again) > len(said))
        assert r.kept == (not r.base_failed and r.score >= quality_rules.LEAST_SCORE)
    assert quality_rules.judge(empty, trusted).count() == 0


@pytest.mark.parametrize(("part", "n_trusted"), [(1, 200), (1, 100), (2, 100), (2, 50)])
def test_good_texts_stay_with_few_trusted_ones(spark, sf_dir, part, n_trusted):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).filter(F.col("doc_id") % part == 0)
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet")).join(docs.select("doc_id"), "doc_id")
    good = sorted((r.doc_id for r in labels.filter("quality = 1").collect()), key=lambda i: hashlib.sha256(str(i).encode()).digest())
    trusted = spark.createDataFrame([(i,) for i in good[:n_trusted]], "doc_id long")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, trusted).select("doc_id", "base_failed", "kept").collect() if not r.base_failed}
    others = [kept[i] for i in good[n_trusted:] if i in kept]
    junk = [kept[r.doc_id] for r in labels.filter("quality = 0").collect() if r.doc_id in kept]
    assert len(others) > 20 and sum(others) >= 0.97 * len(others)
    assert sum(junk) <= 0.2 * len(junk)


def test_mix_takes_whole_copies_near_the_targets(docs, texts, empty):
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == len(texts)
    taken, size = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
        size[r.source] = (r.source_size, r.target, max(size.get(r.source, (0, 0, 0))[2], r.size))
    assert sum(t for _, t, _ in size.values()) == pytest.approx(sum(s for s, _, _ in size.values()))
    assert all(abs(taken[s] - target) <= 2 * largest and target <= 3 * own + 1e-6 for s, (own, target, largest) in size.items())
    assert sorted(rows) == sorted(mixing.plan_mix(docs.repartition(2)).collect())
    assert mixing.mix(docs).count() == sum(r.copies for r in rows)
    assert mixing.plan_mix(empty).count() == 0


def test_shares_stop_at_three_times_the_size():
    assert mixing.share_out([10, 100, 90], [5, 2, 1], 200) == pytest.approx([30, 2 / 3 * 170, 1 / 3 * 170])
    assert mixing.share_out([0, 0], [5, 2], 0) == [0, 0]


def test_pieces_decode_and_tile_the_text(docs, texts, empty):
    from sentencepiece import SentencePieceProcessor

    model = piece_encoding.load_model(piece_encoding.default_model())
    pieces = SentencePieceProcessor(model_proto=model)
    for r in piece_encoding.encode_texts(docs, model).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == pieces.encode(text) and r.decoded == pieces.decode(r.ids) == text
        assert r.ends == sorted(r.ends) and (r.ends or [0])[-1] == len(text.encode())
    assert piece_encoding.encode_texts(empty, model).count() == 0


def test_alignment_through_a_compiled_character_map():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    normaliser = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(normaliser.serialized_model_proto()).normalizer_spec
    for text in ("ＡＢ ｶﾞ ①", "plain", "ﬁne  ½ é"):
        normalised, source = piece_encoding.align(text.encode(), spec)
        assert normalised.decode() == normaliser.normalize(text)
        assert len(source) == len(normalised) + 1 and list(source) == sorted(source)


def test_main_text_of_pages(spark):
    said = "This is the story of a man who was in the house with the dog and the cat."
    page = (
        "<body><nav><a href=/a>Home</a></nav><article><h1>Title &amp; more</h1><p>" + said + "<br>On.<p>Short</p>"
        '<div class="comments"><p>' + said + "</p></div></article><script>var t='</p>';</script><footer>(c) us</footer>"
    )
    plain = f"<div class=menu><a href=/a>One</a></div><h2>Title</h2><p>{said}</p><div id=sidebar>{said}</div>"
    rows = [(1, page, "clash"), (2, plain, None), (3, None, None), (4, "", None), (5, "<p", None)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()}
    assert got == {1: f"Title & more\n\n{said} On.\n\nShort", 2: f"Title\n\n{said}", 3: "", 4: "", 5: ""}


@pytest.mark.parametrize(
    "before",
    [
        "<html><head><title>T</title><meta charset=utf-8><body>",
        "<head><title>T</title><style>p {}</style>",
        "<body><svg viewBox='0 0 1 1'/>",
        "<body><svg><title/><path d='M0 0'/><text>Drawn</text></svg>",
        "<body><svg><path d='M0 0'><text>Drawn</text>",
        "<body><button>Press",
        "<body><select><option>One<option>Two",
        "<body><svg><foreignObject><p>Drawn</p></foreignObject></svg>",
    ],
)
def test_text_after_unseen_elements_without_an_end_tag(before):
    said = "This is the story of a man who was in the house with the dog and the cat."
    assert html_text.main_text(f"{before}<p>{said}</p><p>{said}</p>") == f"{said}\n\n{said}"
    assert html_text.main_text(f"<p>{said}</p><script>{before}<p>{said}</p>") == said


STORY = "The story of a man who was in the town and saw that it is good for all."
ARTICLE = f"<article><h1>Title</h1><p>{STORY}</p><p>Short.</p></article>"


@pytest.mark.parametrize(
    "page",
    [
        "<body class='page with-sidebar'><nav>Home</nav>{0}{1}",
        "<html class=no-banner><body class=no-comments>{0}{1}",
        "<div class='content has-sidebar'>{0}</div>{1}",
        "<div class='sidebar-left layout'>{0}</div>",
        "<form><nav>Home</nav>{0}<input></form>",
        "<div class=ad>" + STORY[:40] + "</div>{0}<footer>" + STORY + "</footer>",
    ],
)
def test_class_names_and_forms_around_an_article_do_not_hide_it(page):
    """Made-up pages, with the article in its own element and in a plain one."""
    comments = f"<div class=comments>{f'<p>{STORY}</p>' * 9}</div>"
    assert html_text.main_text(page.format(ARTICLE, comments)) == f"Title\n\n{STORY}\n\nShort."
    if "layout" not in page:  # only the article element tells that the sidebar holds the article
        assert html_text.main_text(page.format(ARTICLE.replace("article", "div"), comments)) == f"Title\n\n{STORY}\n\nShort."


def test_density_decides_where_elements_mislead():
    """Made-up pages: an article named like a teaser, a teaser as the only article, a list of links, and a language without known stop words."""
    assert html_text.main_text(ARTICLE.replace("<article", "<article class='post related'")) == f"Title\n\n{STORY}\n\nShort."
    assert html_text.main_text(f"<article><p>{STORY}</p></article>" + f"<div><p>{STORY}</p></div>" * 3) == "\n\n".join([STORY] * 4)
    assert html_text.main_text(f"<p>{STORY}</p><p>One.</p><p>Two.</p><p><a href=x>More</a></p><p>Three.</p><p><a href=y>Less</a></p>") == f"{STORY}\n\nOne."
    russian = "Старый дом стоял на самом краю деревни, и никто не помнил, кто его построил много лет назад."
    assert html_text.main_text(f"<nav>Дом</nav><p>{russian}</p><p>Да.</p>") == f"{russian}\n\nДа."


def test_pages_keep_their_text_without_article_elements(spark, sf_dir):
    pages = html_text.read(spark, sf_dir, "pages").select("page_id", "html")
    plain = pages.withColumn("html", F.regexp_replace("html", "<(/?)(article|main)\\b", "<$1div"))
    assert sorted(html_text.extract_text(pages).collect()) == sorted(html_text.extract_text(plain).collect())
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_files_inherit_the_nearest_licence(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/COPYING.txt", "x\nThis work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/main.c", "no word of it"),
        ("a/x.c", None),
        ("a/b/own.c", "# Licensed under the Apache License, Version 2.0."),
        ("z.c", "a license to print money is what the company was looking for"),
        (None, "Released under the MIT License."),
    ]
    got = {r.path: (r.license, r.declared_in) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    gpl = ("GPL-3.0", "a/b/COPYING.txt")
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/COPYING.txt": gpl, "a/b/c/main.c": gpl, "a/x.c": ("MIT", "a/LICENSE"),
        "a/b/own.c": ("Apache-2.0", "a/b/own.c"), "z.c": (None, None), None: (None, None),
    }  


def test_licences_of_whole_texts_and_notices():
    templates = license_scan.Templates(license_scan.STATEMENTS)
    for name, text in license_scan.STATEMENTS:
        if text.count("\n") > 10:
            own = "Copyright (c) 2020 Some Holder\n\n" + text.replace("\n", "\r\n")
            assert templates.match(own)[1] == name and templates.match(own)[0] < -0.95
            if len(text) < 3000:
                header = "\n".join(f" * {line}" for line in text.splitlines())
                assert templates.match(f"/*\n{header}\n */\n" + "int first = second + third;\n" * 90)[1] == name
    for short, family, version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1")):
        notice = f"""# Copyright (C) 2020  Some Holder
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {family} Public License as published by
# the Free Software Foundation, either version {version} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
import os
"""
        score, name = templates.match(notice)
        assert name == short and score < -license_scan.LEAST_COSINE


def test_classifier_on_held_out_labels(spark, sf_dir, docs, empty):
    scores = quality_classifier.scored_documents(spark, sf_dir)
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    told = scores.filter("held_out").join(labels, "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in told if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) >= 0.9 * len(good) * len(bad) > 0
    unlabelled = quality_classifier.score_quality(docs, empty.select("doc_id", F.lit(1).alias("label")))
    assert {r.score for r in unlabelled.collect()} == {0.5}
