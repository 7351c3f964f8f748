"""The corpus pipeline as a whole, and each stage on odd rows and columns."""

import random

import pytest

import corpus_pipeline

#: Names that stages give to columns of their own.
CLASHING = ["kept", "words", "score", "n_words", "removed_lines", "_copy", "component_id", "row"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up texts: clean ones, a copy, a near copy, shared lines, junk, and odd rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(900)]
    say = lambda n: "\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(n // 12))
    texts = [say(120) for _ in range(40)]
    shared = say(60)
    texts += [texts[0], texts[1].replace(vocabulary[5], "x") + " end", say(120) + "\n" + shared, say(120) + "\n" + shared]
    texts += ["buy now " * 80, "too short", "", None, " \n ", " ".join(rng.choices(vocabulary, k=60_000))]
    rows = [(i, t, None if i % 9 == 0 else "ab"[i % 2], *range(len(CLASHING))) for i, t in enumerate(texts)]
    rows += [rows[2], (None, say(120), "a", *range(len(CLASHING)))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} int" for c in CLASHING))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i != 44), 0) for i in range(0, 46, 3)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet"), texts


@pytest.mark.parametrize("stage", range(4))
def test_stages_keep_all_columns(spark, corpus, stage):
    folder, docs, _ = corpus
    out = corpus_pipeline.STAGES[stage][1](spark, docs, folder)
    assert out.columns == docs.columns
    assert {tuple(r)[3:] for r in out.collect()} == {tuple(range(len(CLASHING)))}
    assert corpus_pipeline.STAGES[stage][1](spark, docs.limit(0), folder).count() == 0
    plain = docs.select("doc_id", "text", "source")
    assert corpus_pipeline.STAGES[stage][1](spark, plain, folder).columns == plain.columns


def test_decisions_take_effect(spark, corpus):
    folder, docs, texts = corpus
    run = lambda n, rows: corpus_pipeline.STAGES[n][1](spark, rows, folder)
    ids = lambda rows: {r["doc_id"] for r in rows.select("doc_id").collect()}
    good = run(0, docs)
    assert ids(good) == {*range(44), 49, None} and good.count() == 47  # one row is there twice
    lines = run(1, docs).where("doc_id in (42, 43)").collect()
    assert {r["doc_id"]: r["text"] == texts[r["doc_id"]] for r in lines} == {42: True, 43: False}
    assert ids(docs) - ids(run(2, docs)) == {40, 41}


def test_whole_pipeline(spark, corpus):
    folder, _, texts = corpus
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "ids", "ends"]
    rows = out.collect()
    assert rows and {r["doc_id"] for r in rows} <= {*range(40), 41, 42, 43, 49, None}  # of 41 only the changed last line is left
    assert all(r["ends"][-1] == len(texts[r["doc_id"]].encode()) for r in rows if r["doc_id"] in range(40))


def test_pipeline_on_an_empty_table(spark, corpus, tmp_path):
    folder, docs, _ = corpus
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
