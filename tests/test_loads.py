"""Batch loads against a batch-by-batch Python model, on small and odd tables."""

import os
from decimal import Decimal

import pytest

from rowkeeper.operators import load as L
from rowkeeper.plans import jobs
from rowkeeper.plans.loading import incremental_load, load_if_absent, load_rejections
from rowkeeper.sources import fs, snapshot
from tests.bags import assert_same_bag
from tests.batchsim import simulate


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    tables = jobs.staff_tables(spark, folder)
    raw = {k: _rows(v) for k, v in tables.items()}
    return folder, tables, raw


def test_incremental_load_matches_model(spark, case, tmp_path):
    folder, tables, raw = case
    stored, decisions, _ = simulate(raw["departments"], raw["employees"], raw["salaries"], interleaved=True)
    got, store = incremental_load(spark, tables, str(tmp_path / "store"))
    assert_same_bag([tuple(r) for r in got.collect()], decisions, "decisions")
    for name in ("departments", "employees", "salaries"):
        want = [tuple(r.values()) for r in stored[name]]
        assert_same_bag([tuple(r) for r in store.read(name).collect()], want, name)


def test_incremental_load_resumes_without_recommitting(spark, case, tmp_path):
    folder, tables, raw = case
    root = str(tmp_path / "store")
    first, store = incremental_load(spark, tables, root)
    before = {n: store.committed(n) for n in ("departments", "employees", "salaries")}
    again, store2 = incremental_load(spark, tables, root)
    after = {n: store2.committed(n) for n in ("departments", "employees", "salaries")}
    assert before == after
    assert_same_bag(first.collect(), again.collect(), "decisions")


def test_parents_first_matches_model(spark, case):
    folder, tables, raw = case
    for drop in (True, False):
        stored, decisions, _ = simulate(raw["departments"], raw["employees"], raw["salaries"], interleaved=False, drop_orphans=drop)
        res = L.load_database(spark, tables, L.PARENTS_FIRST, drop_orphans=drop)
        for name in ("departments", "employees", "salaries"):
            want = [tuple(r.values()) for r in stored[name]]
            assert_same_bag([tuple(r) for r in res.tables()[name].stored.collect()], want, f"{name} drop={drop}")


def test_rejections_match_model(spark, case):
    folder, tables, raw = case
    _, _, reasons = simulate(raw["departments"], raw["employees"], raw["salaries"], interleaved=True)
    want = []
    for t, b, rule, keys in reasons:
        present = [k for k in keys if k is not None]
        want.append((t, b, rule, len(keys), None if not present else str(min(present))))
    got = [tuple(r) for r in load_rejections(spark, tables).collect()]
    assert_same_bag(got, want, "rejections")


def test_snapshot_restore_and_load_if_absent(spark, case, tmp_path):
    folder, tables, raw = case
    target = str(tmp_path / "snap")
    first = load_if_absent(spark, tables, target, str(tmp_path / "work1"))
    manifest = snapshot.read_manifest(spark, target)
    second = load_if_absent(spark, tables, target, str(tmp_path / "work2"))
    assert sorted(first.collect()) == sorted(second.collect())
    assert snapshot.read_manifest(spark, target) == manifest
    restored = {r["table_name"]: r for r in snapshot.restore(spark, target, str(tmp_path / "restored")).collect()}
    assert all(r["n_violations"] == 0 for r in restored.values())
    with pytest.raises(FileExistsError):
        snapshot.write_snapshot(spark, snapshot.read_snapshot(spark, target)[0], target)
    with pytest.raises(snapshot.MissingManifest):
        snapshot.restore(spark, str(tmp_path / "nothing"), str(tmp_path / "unused"))


def test_stopped_load_resumes_to_same_tables(spark, case, tmp_path):
    folder, tables, raw = case
    from pyspark.sql import functions as F

    root = str(tmp_path / "store")
    # A first run that saw only the early batches, as if stopped there.
    early = {n: df.where(F.col("batch_id") <= 2) for n, df in tables.items()}
    incremental_load(spark, early, root)
    resumed, store = incremental_load(spark, tables, root)
    stored, decisions, _ = simulate(raw["departments"], raw["employees"], raw["salaries"], interleaved=True)
    assert_same_bag([tuple(r) for r in resumed.collect()], decisions, "decisions")
    for name in ("departments", "employees", "salaries"):
        want = [tuple(r.values()) for r in stored[name]]
        assert_same_bag([tuple(r) for r in store.read(name).collect()], want, name)


def test_batch_conflicts_match_model(spark, case):
    from rowkeeper.plans.loading import batch_conflicts

    folder, tables, raw = case
    _, decisions, _ = simulate(raw["departments"], raw["employees"], raw["salaries"], interleaved=True)
    accepted = {(t, b) for t, b, _, _, ok in decisions if ok}
    rejected = {(t, b) for t, b, _, _, ok in decisions if not ok}
    got = batch_conflicts(spark, tables).collect()
    for r in got:
        assert (r["table_name"], r["batch_id"]) in rejected
        assert (r["table_name"], r["stored_batch_id"]) in accepted
        assert r["stored_batch_id"] < r["batch_id"] and r["n_rows"] > 0


def test_conflict_chain_settles_in_order(spark):
    from rowkeeper.spec import BATCH_SCHEMAS

    # Made-up department batches: 1 breaks a rule, 2 repeats 1's id, 3 repeats 2's name, 4 repeats 3's id,
    # 5 repeats a name inside itself, 6 repeats 5's id.
    rows = [
        (1, None, 1),
        (1, "A", 2),
        (2, "A", 3),
        (2, "B", 4), (5, "E", 4),
        (6, "F", 5), (7, "F", 5),
        (8, "G", 6), (6, "H", 6),
    ]
    deps = spark.createDataFrame(rows, BATCH_SCHEMAS["departments"])
    result = L.load_departments(spark, deps)
    stored = [(1, "A"), (2, "B"), (5, "E"), (6, "H"), (8, "G")]
    assert result.accepted == {2, 4, 6}
    assert sorted(tuple(r) for r in result.stored.collect()) == stored
    want = simulate([dict(zip(("department_id", "department_name", "batch_id"), r)) for r in rows], [], [])[0]["departments"]
    assert sorted(tuple(r.values()) for r in want) == stored


def test_a_long_chain_of_overlapping_batches_takes_no_more_jobs(spark):
    from rowkeeper.spec import BATCH_SCHEMAS

    # Made-up department batches: each repeats an id of the one before, so every second one is rejected.
    def jobs_for(n):
        rows = [(i + k, f"{i}-{k}", i) for i in range(n) for k in (0, 1)]
        group = f"chain-{n}"
        spark.sparkContext.setJobGroup(group, group)
        result = L.load_departments(spark, spark.createDataFrame(rows, BATCH_SCHEMAS["departments"]))
        assert result.accepted == set(range(0, n, 2))
        spark.sparkContext.setJobGroup("", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_for(50) <= jobs_for(2) + 1


def test_readers_get_all_tables_of_one_version(spark, case, tmp_path):
    folder, tables, raw = case
    _, store = incremental_load(spark, tables, str(tmp_path / "store"))
    ids = sorted({r["batch_id"] for rows in raw.values() for r in rows})
    assert store.state().version == len(ids)
    for n, last in enumerate(ids, 1):
        stored, _, _ = simulate(*[[r for r in raw[t] if r["batch_id"] <= last] for t in ("departments", "employees", "salaries")])
        for name, rows in store.tables(n).items():
            assert_same_bag(rows.collect(), [tuple(r.values()) for r in stored[name]], f"{name} at {n}")


def test_a_withdrawn_batch_leaves_no_trace(spark, case):
    folder, tables, raw = case
    names = ("departments", "employees", "salaries")
    second = sorted({r["batch_id"] for r in raw["employees"]})[1]
    whole, without = (simulate(*[[r for r in raw[t] if r["batch_id"] != gone] for t in names])[0] for gone in (None, second))
    want = []
    for t in names:
        old, new = ({next(iter(r.values())): r for r in stored[t]} for stored in (whole, without))
        for k in old.keys() | new.keys():
            if old.get(k) != new.get(k):
                want.append((t, k, "removed" if k not in new else "added" if k not in old else "changed"))
    assert_same_bag(jobs.withdraw_batch_job(spark, folder).collect(), want)


def test_withdrawing_lets_later_batches_in(spark, tmp_path):
    from rowkeeper.plans.loading import withdraw_batch
    from rowkeeper.spec import BATCH_SCHEMAS

    # Made-up batches: 2 takes the id that 3 brings again, and 4 pays an employee of 2.
    rows = {
        "departments": [(1, "A", 1)],
        "employees": [(1, "Ann", "Lee", 1, 1), (2, "Bo", "Ray", 1, 2), (5, "Ed", "Orr", 1, 2), (2, "Cy", "Day", 1, 3)],
        "salaries": [(1, Decimal("5.000"), 1), (5, Decimal("7.000"), 4)],
    }
    tables = {n: spark.createDataFrame(r, BATCH_SCHEMAS[n]) for n, r in rows.items()}
    _, store = incremental_load(spark, tables, str(tmp_path))
    version = store.state().version
    changes = withdraw_batch(store, tables, 2)
    assert sorted(map(tuple, changes.collect())) == [("employees", 2, "changed"), ("employees", 5, "removed"), ("salaries", 5, "removed")]
    assert sorted(r["first_name"] for r in store.read("employees").collect()) == ["Ann", "Cy"]
    assert sorted(r["first_name"] for r in store.read("employees", version).collect()) == ["Ann", "Bo", "Ed"]
    assert store.state().version == version + 1


def test_long_logs_are_summed_up(spark, tmp_path, monkeypatch):
    from rowkeeper.sources import store as S
    from rowkeeper.spec import BATCH_SCHEMAS

    monkeypatch.setattr(S, "SUMMARY", 3)
    deps = spark.createDataFrame([(i, str(i), i) for i in range(8)], BATCH_SCHEMAS["departments"])
    kept = S.BatchStore(spark, str(tmp_path))
    decided = [{"batch_id": i, "n_rows": 1, "n_kept": 1, "accepted": True} for i in range(8)]
    assert kept.commit({"departments": deps}, {"departments": decided}) == list(range(8))
    assert [kept.read("departments", v).count() for v in range(1, 9)] == list(range(1, 9))
    assert kept.commit({"departments": deps}, {"departments": decided}) == []


def test_filter_batches_short_and_long_lists(spark):
    from rowkeeper.sources.store import filter_batches

    df = spark.range(0, 3000).withColumnRenamed("id", "batch_id")
    short = [1, 5, 9]
    long = list(range(0, 3000, 2))
    assert sorted(r[0] for r in filter_batches(df, short).collect()) == short
    assert filter_batches(df, short, keep=False).count() == 2997
    assert sorted(r[0] for r in filter_batches(df, long).collect()) == long
    assert filter_batches(df, long, keep=False).count() == 1500
    assert filter_batches(df, []).count() == 0 and filter_batches(df, [], keep=False).count() == 3000


def test_load_stopped_between_tables_ends_like_an_uninterrupted_one(spark, tmp_path):
    from rowkeeper.spec import BATCH_SCHEMAS

    # Made-up batches: employee 1 of batch 1 names a department that only arrives in batch 2. Batch -1 is a batch like others.
    rows = {
        "departments": [(10, "A", -1), (20, "B", 2)],
        "employees": [(1, "Ann", "Lee", 20, 1), (2, "Bo", "Ray", 10, 1), (3, "Cy", "Day", 20, 2), (4, "Di", "Fox", 10, -1)],
        "salaries": [(3, None, 1), (3, "5.000", 2), (4, "7.005", 2)],
    }
    rows["salaries"] = [(e, None if s is None else Decimal(s), b) for e, s, b in rows["salaries"]]
    tables = {n: spark.createDataFrame(r, BATCH_SCHEMAS[n]) for n, r in rows.items()}
    whole, want = incremental_load(spark, tables, str(tmp_path / "whole"))
    assert [r["accepted"] for r in whole.where("table_name = 'employees'").orderBy("batch_id").collect()] == [True, False, True]

    nothing = {n: df.limit(0) for n, df in tables.items()}
    root = str(tmp_path / "stopped")
    incremental_load(spark, dict(nothing, departments=tables["departments"]), root)
    resumed, store = incremental_load(spark, tables, root)
    assert_same_bag(resumed.collect(), whole.collect(), "decisions")
    for name in tables:
        assert_same_bag(store.read(name).collect(), want.read(name).collect(), name)


def test_overlong_names_are_not_repeats_of_each_other(spark):
    from rowkeeper.spec import BATCH_SCHEMAS

    # Made-up names that differ only after 255 characters.
    deps = spark.createDataFrame([(1, "x" * 255 + "a", 1), (2, "x" * 255 + "b", 1)], BATCH_SCHEMAS["departments"])
    assert [(r["rule"], r["n_rows"]) for r in L.rejections(L.load_departments(spark, deps)).collect()] == [("length", 2)]


def test_a_long_load_writes_the_whole_state_once(spark, tmp_path, monkeypatch):
    """Otherwise the log grows with the square of the number of batches."""
    from rowkeeper.sources import store as S

    monkeypatch.setattr(S, "SUMMARY", 2)
    store = S.BatchStore(spark, str(tmp_path))
    store.commit({}, {"departments": [{"batch_id": b, "n_rows": 1, "n_kept": 1, "accepted": False} for b in range(7)]})
    assert [p.name for p in (tmp_path / "_log").glob("0*.whole.json")] == [f"{7:020d}.whole.json"]
    assert len(store.state(5).batches["departments"]) == 5 and len(store.committed("departments")) == 7


def test_versions_are_published_in_order_up_to_one_that_exists(spark, tmp_path):
    texts = [(f"{tmp_path}/{i:02d}.json", str(i)) for i in range(40)]
    fs.publish_texts(spark, texts[30:31])
    with pytest.raises(FileExistsError):
        fs.publish_texts(spark, texts)
    assert sorted(p.name for p in tmp_path.glob("[0-9]*.json")) == [f"{i:02d}.json" for i in range(31)]
    assert fs.read_text(spark, texts[7][0]) == "7"
