"""Restored, merged and numbered databases against plain-Python models."""

import glob
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowkeeper.operators import load as L
from rowkeeper.plans import jobs, restoring
from rowkeeper.plans.loading import incremental_load, load_staff_without_ids, load_without_ids
from rowkeeper.session import checkpoint_root
from rowkeeper.sources import snapshot
from rowkeeper.sources.store import BatchStore
from rowkeeper.sources.tables import read_table
from rowkeeper.spec import BATCH_SCHEMAS
from tests.bags import assert_same_bag
from tests.batchsim import simulate


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _raw(spark, folder):
    return {n: [r.asDict() for r in df.collect()] for n, df in jobs.staff_tables(spark, folder).items()}


def test_a_load_broken_in_the_middle_ends_like_an_unbroken_one(spark, folder):
    raw = _raw(spark, folder)
    stored, _, _ = simulate(raw["departments"], raw["employees"], raw["salaries"])
    salary = {r["employee_id"]: r["salary"] for r in stored["salaries"]}
    want = [(*r.values(), salary.get(r["employee_id"])) for r in stored["employees"]]
    assert_same_bag(jobs.restore_and_continue_load_job(spark, folder).collect(), want)


def test_restored_counters_and_odd_names(spark, tmp_path):
    # Made-up names with everything that a dump has to escape; the counter is ahead of the largest id.
    names = ["tab\there", "line\nbreak\r", "back\\slash \\N", " outer ", "", "naïve 漢字", "\\.", "\\N"]
    departments = spark.createDataFrame([(1, "A", 1)], BATCH_SCHEMAS["departments"])
    staff = spark.createDataFrame([(i, n, n, 1, 1) for i, n in enumerate(names, 1)], BATCH_SCHEMAS["employees"])
    store = BatchStore(spark, str(tmp_path / "first"))
    incremental_load(spark, {"departments": departments, "employees": staff, "salaries": spark.createDataFrame([], BATCH_SCHEMAS["salaries"])}, store.root)
    store._log(store.state(), {"counters": {"employees": 50}})
    back = restoring.restore_dump(restoring.back_up(store, str(tmp_path / "dump")), str(tmp_path / "second"))
    assert {n: sorted(map(tuple, df.collect())) for n, df in back.tables().items()} == {n: sorted(map(tuple, df.collect())) for n, df in store.tables().items()}
    assert snapshot.stored_counters(back) == {"departments": 1, "employees": 50, "salaries": None}
    with pytest.raises(FileExistsError):
        back.restore(store.tables(), {})

    # The next rows without ids follow the restored counter.
    known = L.load_departments(spark, departments.limit(0), back.read_with_batch("departments"))
    more = L.load_employees(spark, spark.createDataFrame([(9, "New", "One", 1, 7), (8, "New", "Two", None, 7)], BATCH_SCHEMAS["employees"]), known, L.PARENTS_FIRST, ids=False)
    rows = load_without_ids(back, "employees", more, ["employee_id"], snapshot.stored_counters(back)["employees"])
    assert sorted(tuple(r)[:4] for r in rows.collect()) == [(7, 1, 51, "New"), (7, 2, 52, "New")]
    assert back.state().counters["employees"] == 52 and back.read("employees").count() == len(names) + 2


def test_broken_dumps_are_refused(spark, tmp_path):
    text = ["COPY public.salaries (employee_id, salary) FROM stdin;", "1\t70000", "\\."]  # nobody has this id
    lines = spark.createDataFrame([("d", i, t) for i, t in enumerate(text, 1)], "dump_file string, line_no bigint, line string")
    with pytest.raises(restoring.RuleBroken, match="salaries"):
        restoring.restore_dump(lines, str(tmp_path))


def test_staff_without_ids(spark, folder):
    raw = _raw(spark, folder)
    stored, _, _ = simulate(raw["departments"], [], [])
    known = {r["department_id"] for r in stored["departments"]} | {None}
    batches = defaultdict(list)
    for r in raw["employees"]:
        batches[r["batch_id"]].append(r)
    last, want = 1000, []
    for b, rows in sorted(batches.items()):
        fits = all(r[c] is not None and len(r[c].rstrip(" ")) <= 100 for r in rows for c in ("first_name", "last_name"))
        if not fits or any(r["department_id"] not in known for r in rows):
            continue
        order = lambda r: [(r[c] is not None, r[c]) for c in ("employee_id", "first_name", "last_name", "department_id")]
        for i, r in enumerate(sorted(rows, key=order), 1):
            want.append((b, i, last + i, r["first_name"][:100], r["last_name"][:100], r["department_id"]))
        last += len(rows)
    assert_same_bag(jobs.load_staff_without_ids_job(spark, folder).collect(), want)
    assert want or "odd" in folder  # every odd batch breaks a rule


def test_rows_sent_twice_and_rejected_batches_without_ids(spark, tmp_path):
    departments = spark.createDataFrame([(1, "A", 1)], BATCH_SCHEMAS["departments"])
    rows = [(5, "B", "B", 1, 1), (5, "B", "B", 1, 1), (None, "C", "C", None, 1), (1, None, "X", 1, 2), (3, "D", "D", 9, 3), (2, "E", "E", None, 4)]
    got = load_staff_without_ids(spark, departments, spark.createDataFrame(rows, BATCH_SCHEMAS["employees"]), str(tmp_path), 10)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 11, "C", "C", None), (1, 2, 12, "B", "B", 1), (1, 3, 13, "B", "B", 1), (4, 1, 14, "E", "E", None)]
    store = BatchStore(spark, str(tmp_path))
    assert store.state().counters == {"employees": 14}
    assert_same_bag(store.read("employees").collect(), [tuple(r)[2:] for r in got.collect()])

    # Departments can come without ids too; their names must still be unique.
    more = spark.createDataFrame([(None, "C", 5), (None, "B", 5), (None, "A", 6)], BATCH_SCHEMAS["departments"])
    load = L.load_departments(spark, more, store.read_with_batch("departments"), ids=False)
    load_without_ids(store, "departments", load, ["department_name"], 1)
    assert sorted(map(tuple, store.read("departments").collect())) == [(1, "A"), (2, "B"), (3, "C")]


def test_merged_dumps(spark, folder):
    lines = read_table(spark, folder, "dump_lines")
    bad = {r["dump_file"] for r in jobs.dump_restore_validate_job(spark, folder).where("n_violations > 0").collect()}
    rows = [r for r in jobs.dump_import_job(spark, folder).collect() if r["dump_file"] not in bad]
    of = lambda table: [(r["dump_file"], r["fields"]) for r in rows if r["table_name"] == table]
    names = {(d, f["department_id"]): f["department_name"] for d, f in of("departments")}
    pay = {(d, f["employee_id"]): Decimal(f["salary"]).quantize(Decimal("0.01")) for d, f in of("salaries")}
    staff = sorted(of("employees"), key=lambda r: (r[0], int(r[1]["employee_id"])))
    want = [
        (i, d, int(f["employee_id"]), f["first_name"], f["last_name"], names.get((d, f["department_id"])), pay.get((d, f["employee_id"])))
        for i, (d, f) in enumerate(staff, 1)
    ]
    assert_same_bag(jobs.merge_dumps_job(spark, folder).collect(), want)
    assert lines.count() and Counter(r[1] for r in want).keys().isdisjoint(bad)


def test_a_dump_with_a_violation_stays_out_whole(spark, tmp_path):
    def company(name, salary):  # a made-up dump of two people in departments that other dumps number differently
        return [
            "COPY public.departments (department_id, department_name) FROM stdin;", f"{len(name)}\tSales", "9\tOnly " + name, "\\.",
            "COPY public.employees (employee_id, first_name, last_name, department_id) FROM stdin;", f"2\t{name}\tX\t{len(name)}", "1\tAnn\tLee\t\\N", "\\.",
            "COPY public.salaries (employee_id, salary) FROM stdin;", f"2\t{salary}", "\\.",
        ]

    texts = {"c": company("ccc", "7.50"), "a": company("a", "5"), "b": company("bb", "100000000")}
    lines = spark.createDataFrame([(d, i, t) for d, text in texts.items() for i, t in enumerate(text, 1)], "dump_file string, line_no bigint, line string")
    merged, left_out = restoring.merge_dumps(lines.orderBy(F.rand(1)), str(tmp_path))
    assert sorted(tuple(r) for r in merged.collect()) == [
        (1, "a", 1, "Ann", "Lee", None, None), (2, "a", 2, "a", "X", "Sales", Decimal("5.00")),
        (3, "c", 1, "Ann", "Lee", None, None), (4, "c", 2, "ccc", "X", "Sales", Decimal("7.50")),
    ]
    assert {r["dump_file"] for r in left_out.collect()} == {"b"}
    store = BatchStore(spark, str(tmp_path))
    assert sorted(r["department_name"] for r in store.read("departments").collect()) == ["Only a", "Only ccc", "Sales"]
    assert store.state().counters == {"departments": 3, "employees": 4}


def _written(spark, pattern):
    """The newest folder that a job left in the shared work folder."""
    return max(glob.glob(f"{checkpoint_root(spark)}/rowkeeper/{pattern}"), key=os.path.getmtime)


def test_jobs_write_counters_and_typed_tables(spark, folder):
    n = jobs.assign_serial_job(spark, folder).count()
    assert spark.read.parquet(_written(spark, "numbered-*") + "/counters").collect()[0]["counter"] == 1000 + n
    rows = jobs.dump_import_job(spark, folder)
    target = _written(spark, "dump-import-*")
    for table in ("departments", "employees", "salaries"):
        assert spark.read.parquet(f"{target}/{table}").count() == rows.where(F.col("table_name") == table).count()
    assert spark.read.parquet(f"{target}/_counters").count() == jobs.dump_counters_job(spark, folder).count()
