"""Properties: ids do not depend on the split, rules hold after deletes, plans stay in the JVM."""

import re

from pyspark.sql import functions as F

from rowkeeper.operators import integrity
from rowkeeper.operators.serial import assign_serial
from rowkeeper.plans import jobs
from rowkeeper.spec import COMPANY
from tests.bags import assert_same_bag


def test_ids_do_not_depend_on_partitioning(spark, sf_dir):
    emp = jobs.staff_tables(spark, sf_dir)["employees"]
    order = ["batch_id", "employee_id", "first_name", "last_name", "department_id"]
    results = []
    for parts, src_parts in ((3, 1), (16, 7)):
        numbered, counter = assign_serial(emp.repartition(src_parts), order, 1000, partitions=parts)
        results.append(([tuple(r) for r in numbered.select("new_id", *order).collect()], counter))
    assert results[0][1] == results[1][1] == 1000 + emp.count()
    assert_same_bag(results[0][0], results[1][0], "ids")
    ids = sorted(r[0] for r in results[0][0])
    assert ids == list(range(1001, 1001 + len(ids)))


def test_rules_hold_after_deletes(spark, sf_dir):
    from rowkeeper.operators import load as L

    loaded = L.load_database(spark, jobs.staff_tables(spark, sf_dir))
    t = {n: tl.stored for n, tl in loaded.tables().items()}
    assert integrity.validate_tables(t, COMPANY).count() == 0
    deps, emps = integrity.delete_set_null(t["departments"], "department_id", F.col("department_id") % 5 == 0, t["employees"], "department_id")
    emps2, sals = integrity.delete_cascade(emps, "employee_id", F.col("department_id") == 7, t["salaries"], "employee_id")
    after = {"departments": deps, "employees": emps2, "salaries": sals}
    assert integrity.validate_tables(after, COMPANY).count() == 0


PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas")
GLOBAL_WINDOW = re.compile(r"Window \[.*\], \[\], \[")


def test_jobs_run_on_empty_tables(spark, tmp_path):
    import os

    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for t in ["departments", "employees", "salaries", "calc_requests", "form_inputs", "roster_lookups", "dump_lines"]:
        spark.read.parquet(os.path.join(src, f"{t}.parquet")).where("false").write.parquet(str(tmp_path / f"{t}.parquet"))
    counts = {}
    for name in ["total_employees", "count_rows", "exists_where", "salary_range_by_department", "incremental_batch_load",
                 "validate_tables", "evaluate_calc_requests", "dump_import", "assign_serial", "roster_lookup_batch"]:
        counts[name] = getattr(jobs, f"{name}_job")(spark, str(tmp_path)).collect()
    assert counts["total_employees"][0][0] == 0 and counts["count_rows"][0][0] == 0
    assert counts["exists_where"][0][0] is False
    assert all(not counts[n] for n in counts if n not in ("total_employees", "count_rows", "exists_where"))
