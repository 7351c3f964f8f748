"""Reports, lookups, saved bundles and strict scans."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowkeeper.operators import relational
from rowkeeper.plans import jobs, reports
from rowkeeper.sources.tables import SchemaMismatch, table_scan
from rowkeeper.spec import BATCH_SCHEMAS
from tests.bags import assert_same_bag
from tests.calcmodel import evaluate, js_number


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_report_bundle_saves_current_versions(spark, sf_dir, tmp_path):
    t = jobs.staff_tables(spark, sf_dir)
    target = str(tmp_path / "reports")
    first = {r["report_name"]: r["n_rows"] for r in reports.report_bundle(t["departments"], t["employees"], t["salaries"], "Store Floor", target).collect()}
    second = {r["report_name"]: r["n_rows"] for r in reports.report_bundle(t["departments"], t["employees"], t["salaries"], "Store Floor", target).collect()}
    assert first == second and first["total_employees"] == 1
    saved = reports.read_current_report(spark, f"{target}/salary_range_by_department")
    assert_same_bag(_rows(saved), _rows(reports.salary_range_by_department(t["departments"], t["employees"], t["salaries"])), "saved")
    roster = reports.read_current_report(spark, f"{target}/employees_in_department")
    assert roster.count() == first["employees_in_department"]


def test_ambiguous_name_fails_roster_but_not_bundle(spark, tmp_path):
    # Made-up departments: two rows share a name.
    deps = spark.createDataFrame([(1, "Twin", 1), (2, "Twin", 1), (3, "Solo", 1)], BATCH_SCHEMAS["departments"])
    emps = spark.createDataFrame([(10, "A", "B", 1, 1), (11, "C", "D", 3, 1), (12, "E", "F", 3, 1)], BATCH_SCHEMAS["employees"])
    sals = spark.createDataFrame([], BATCH_SCHEMAS["salaries"])
    with pytest.raises(relational.AmbiguousLookup):
        reports.employees_in_department(deps, emps, "Twin").collect()
    assert reports.employees_in_department(deps, emps, "Nobody").count() == 0
    assert sorted(_rows(reports.employees_in_department(deps, emps, "Solo"))) == [("C", "D"), ("E", "F")]
    out = {r[0]: r[1] for r in reports.report_bundle(deps, emps, sals, "Twin", str(tmp_path / "b")).collect()}
    assert out == {"total_employees": 1, "salary_range_by_department": 0, "employees_in_department": None}
    assert relational.exists_where(emps.where("false"), F.col("department_id") == 7).first()["found"] is False
    assert relational.count_rows(emps.where("false")).first()[0] == 0


def test_table_scan_refuses_mismatched_files(spark, tmp_path):
    good = spark.createDataFrame([(1, "a", "b", 1, 1)], BATCH_SCHEMAS["employees"])
    path = str(tmp_path / "emp")
    good.write.parquet(path)
    assert table_scan(spark, path, BATCH_SCHEMAS["employees"]).count() == 1
    good.select(F.col("employee_id").cast("int"), "first_name", "last_name", "department_id", "batch_id").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        table_scan(spark, path, BATCH_SCHEMAS["employees"])
    path2 = str(tmp_path / "emp2")
    good.drop("batch_id").write.parquet(path2)
    with pytest.raises(SchemaMismatch):
        table_scan(spark, path2, BATCH_SCHEMAS["employees"])


def test_calc_error_summary_matches_model(spark, sf_dir):
    rows = spark.read.parquet(os.path.join(sf_dir, "calc_requests.parquet")).collect()
    n, ids = Counter(), {}
    for r in rows:
        status, err, _, _ = evaluate(r["body"])
        k = (r["received_at"].date(), status, err)
        n[k] += 1
        ids.setdefault(k, set()).add(r["request_id"])
    want = [(*k, v, len(ids[k])) for k, v in n.items()]
    assert_same_bag(_rows(jobs.calc_error_summary_job(spark, sf_dir)), want, "summary")


def test_encode_requests_round_trip(spark, sf_dir):
    forms = {r["request_id"]: r for r in spark.read.parquet(os.path.join(sf_dir, "form_inputs.parquet")).collect()}
    for r in jobs.encode_requests_job(spark, sf_dir).collect():
        body = json.loads(r["body"])
        src = forms[r["request_id"]]
        assert body["operation"] == src["operation"]
        assert body["numbers"] == [js_number(t) for t in (src["numbers_text"] or "").split(",")]


def test_tasks_share_the_roster_of_a_large_department(spark):
    # Made-up staff: one department has nearly everybody, and nearly all requests name it.
    deps = spark.createDataFrame([(1, "Big", 1), (2, "Small", 1), (3, "Nobody", 1)], BATCH_SCHEMAS["departments"])
    staff = spark.range(0, 6000, 1, 1).select(
        F.col("id").alias("employee_id"), F.lit("A").alias("first_name"), F.lit("B").alias("last_name"), F.when(F.col("id") < 5, 2).otherwise(1).alias("department_id")
    )
    names = {0: "Small", 1: "Nobody", 2: "None such"}
    lookups = spark.createDataFrame([(i, names.get(i, "Big")) for i in range(30)], "lookup_id bigint, department_name string").coalesce(1)
    rows = reports.roster_lookups(deps, staff, lookups).withColumn("task", F.spark_partition_id()).collect()
    want = [(0, "ok", i) for i in range(5)] + [(1, "empty", None), (2, "unknown", None)] + [(n, "ok", i) for n in range(3, 30) for i in range(5, 6000)]
    assert Counter((r.lookup_id, r.status, r.employee_id) for r in rows) == Counter(want)
    assert max(Counter(r.task for r in rows).values()) < len(rows) / 2


def test_answers_about_a_large_department_take_little_space(spark, tmp_path):
    # Made-up staff of one department that every request names.
    deps = spark.createDataFrame([(1, "Big", 1)], BATCH_SCHEMAS["departments"])
    staff = spark.range(0, 8_000, 1, 1).select(
        F.col("id").alias("employee_id"),
        F.concat(F.lit("First"), F.col("id") * 7 % 101).alias("first_name"),
        F.concat(F.lit("Last"), F.col("id") * 11 % 1009).alias("last_name"),
        F.lit(1).alias("department_id"),
    )
    lookups = spark.range(0, 200, 1, 1).select(F.col("id").alias("lookup_id"), F.lit("Big").alias("department_name"))
    reports.roster_lookups(deps, staff, lookups).write.parquet(str(tmp_path / "answers"))
    answers = spark.read.parquet(str(tmp_path / "answers"))
    asked = answers.groupBy("employee_id", "first_name", "last_name").count().where("count = 200").drop("count")
    assert answers.count() == 200 * 8_000
    assert sorted(asked.collect()) == sorted(staff.drop("department_id").collect())
    size = sum(f.stat().st_size for f in (tmp_path / "answers").glob("*.parquet"))
    assert size < 0.5 * 200 * 8_000, size
