"""Backup comparison, report changes, the standing run, and number texts of any length."""

import glob
import os
import random

import pytest
from pyspark.sql import functions as F
from rowkeeper.plans import backup_check, jobs, reports
from rowkeeper.plans.loading import incremental_load
from rowkeeper.spec import BATCH_SCHEMAS
from tests.bags import assert_same_bag


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _small_company(spark, names=("Twin", "Solo")):
    # Made-up staff in two batches.
    departments = spark.createDataFrame([(i + 1, n, i + 1) for i, n in enumerate(names)], BATCH_SCHEMAS["departments"])
    employees = spark.createDataFrame([(10, "A", "B", 1, 1), (11, "C", "D", 1, 2), (12, "E", "F", 2, 2)], BATCH_SCHEMAS["employees"])
    salaries = spark.createDataFrame([(10, 5, 1), (11, 9, 2), (12, 7, 2)], "employee_id bigint, amount int, batch_id bigint")
    salaries = salaries.select("employee_id", F.col("amount").cast("decimal(12,3)").alias("salary"), "batch_id")
    return {"departments": departments, "employees": employees, "salaries": salaries}


def test_dump_compared_with_live_tables(spark):
    # A made-up dump: equal rows, a changed name, a missing row, an unreadable id and odd number spellings.
    text = [
        "COPY public.departments (department_name, department_id) FROM stdin;", "Sales\t1", "Ops \t2", "\\N\t3", "\\.",
        "COPY public.employees (employee_id, first_name, last_name, department_id) FROM stdin;", "1\tA\tB\t\\N", "x\tA\tB\t1", "\\.",
        "COPY public.salaries (employee_id, salary) FROM stdin;", "1\t70000", "2\t70000.0000000000001", "\\N\t5", "3\t070000.000", "4\t7e4", "\\.",
    ]
    lines = spark.createDataFrame([("d", i + 1, t) for i, t in enumerate(text)], "dump_file string, line_no bigint, line string")
    live = {
        "departments": spark.createDataFrame([("d", 1, "Sales"), ("d", 2, "Ops"), ("d", 3, None), ("e", 1, "Sales")], "dump_file string, department_id bigint, department_name string"),
        "employees": spark.createDataFrame([("d", 1, "A", "B", None), ("d", 4, "A", "B", 1)], "dump_file string, employee_id bigint, first_name string, last_name string, department_id bigint"),
        "salaries": spark.sql("select 'd' dump_file, id employee_id, 70000.00bd salary from range(1, 5)"),
    }
    assert sorted(_rows(backup_check.dump_store_diff(lines, live)), key=str) == sorted([
        ("d", "departments", "2", "changed"), ("e", "departments", "1", "live_only"), ("d", "employees", "x", "dump_only"),
        ("d", "employees", "4", "live_only"), ("d", "salaries", "2", "changed"), ("d", "salaries", None, "dump_only"),
    ], key=str)
    nothing = {n: df.where("false") for n, df in live.items()}
    assert backup_check.dump_store_diff(lines.where("false"), nothing).count() == 0


def test_report_changes_add_up_to_the_report(spark, sf_dir, tmp_path):
    _, store = incremental_load(spark, jobs.staff_tables(spark, sf_dir), str(tmp_path / "store"))
    stored = {n: store.read_with_batch(n) for n in ("departments", "employees", "salaries")}
    changes = reports.salary_report_changes(**stored).collect()
    lines, before = {}, {}
    for batch in sorted({r["batch_id"] for r in changes}):
        for r in (r for r in changes if r["batch_id"] == batch):
            before = lines.get(r["department_name"], (None, None))
            assert before == (r["old_min_salary"], r["old_max_salary"]) != (r["min_salary"], r["max_salary"])
            lines[r["department_name"]] = (r["min_salary"], r["max_salary"])
        so_far = {n: df.where(F.col("batch_id") <= batch) for n, df in stored.items()}
        if batch <= 2:
            assert_same_bag([(k, *v) for k, v in lines.items()], _rows(reports.salary_range_by_department(**so_far)), batch)
    assert_same_bag([(k, *v) for k, v in lines.items()], _rows(reports.salary_range_by_department(**stored)), "last")


def test_an_ambiguous_name_leaves_no_roster(spark, tmp_path):
    t = _small_company(spark)
    reports.report_bundle(*t.values(), "Twin", str(tmp_path))
    assert reports.has_report(spark, f"{tmp_path}/employees_in_department")
    t["departments"] = t["departments"].union(t["departments"])
    reports.report_bundle(*t.values(), "Twin", str(tmp_path))
    assert not reports.has_report(spark, f"{tmp_path}/employees_in_department")
    with pytest.raises(FileNotFoundError):
        reports.read_current_report(spark, f"{tmp_path}/employees_in_department")


def test_stored_batches_have_few_files(spark, sf_dir, tmp_path):
    _, store = incremental_load(spark, jobs.staff_tables(spark, sf_dir), str(tmp_path))
    folders = glob.glob(os.path.join(store.root, "salaries", "*", "batch_id=*"))
    assert folders and all(len(glob.glob(f"{f}/*.parquet")) <= 2 for f in folders)
