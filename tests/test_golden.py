"""The staff database's recorded history, replayed with generated names.

Eight departments and 53 employees load; the 76-row salary batch is
rejected for its orphans (the smallest is 54); the repair load keeps the 53
matching rows; loading everything again adds 53 employees under new ids and
rejects the departments and salaries.  Names and amounts are made up; the
counts, id ranges and salary bounds are the recorded ones.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from rowkeeper.operators import load as L
from rowkeeper.operators.serial import assign_serial
from rowkeeper.plans import reports
from rowkeeper.spec import BATCH_SCHEMAS

DEPARTMENTS = [
    # (name, first id, last id, lowest salary, highest salary)
    ("HR", 1, 5, 50000, 60000), ("IT", 6, 15, 67000, 94000), ("Finance", 16, 21, 62000, 76000),
    ("Marketing", 22, 27, 78000, 91000), ("Sales", 28, 35, 93000, 107000), ("Customer Support", 36, 41, 109000, 119000),
    ("Operations", 42, 47, 121000, 131000), ("Legal", 48, 53, 91000, 143000),
]


def _seed():
    deps, emps, sals = [], [], []
    for d, (name, lo_id, hi_id, lo, hi) in enumerate(DEPARTMENTS, start=1):
        deps.append((name,))
        for i in range(lo_id, hi_id + 1):
            emps.append((f"Given{i}", f"Family{i}", d))
            if name == "Legal":
                amount = {48: 120000, 49: lo, 53: hi}.get(i, 100000)
            else:
                amount = lo if i == lo_id else hi if i == hi_id else (lo + hi) // 2
            sals.append((i, Decimal(amount)))
    for i in range(54, 77):  # the batch also names 23 employees that do not exist
        sals.append((i, Decimal(70000)))
    return deps, emps, sals


def _ids(spark, rows, schema, order, counter):
    df = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], schema)
    numbered, new_counter = assign_serial(df, [order], counter)
    return numbered, new_counter


def test_recorded_history(spark):
    deps, emps, sals = _seed()
    d1, dc = _ids(spark, deps, "seq int, department_name string", "seq", 0)
    e1, ec = _ids(spark, emps, "seq int, first_name string, last_name string, department_id int", "seq", 0)
    assert (dc, ec) == (8, 53)
    dep_batch = d1.select(F.col("new_id").cast("int").alias("department_id"), "department_name", F.lit(1).cast("bigint").alias("batch_id"))
    emp_batch = e1.select(F.col("new_id").alias("employee_id"), "first_name", "last_name", "department_id", F.lit(1).cast("bigint").alias("batch_id"))
    sal_rows = spark.createDataFrame([(i, a, 1) for i, a in sals], BATCH_SCHEMAS["salaries"])

    # Step 1 and 2: the checked salary batch is rejected, its smallest orphan is 54.
    checked = L.load_database(spark, {"departments": dep_batch, "employees": emp_batch, "salaries": sal_rows}, L.PARENTS_FIRST, drop_orphans=False)
    assert checked.departments.stored.count() == 8 and checked.employees.stored.count() == 53
    assert checked.salaries.stored.count() == 0
    why = {r["rule"]: r["first_key"] for r in L.rejections(checked.salaries).collect()}
    assert why["foreign_key"] == "54"

    # Step 3: the repair load keeps the 53 matching salaries.
    repaired = L.load_database(spark, {"departments": dep_batch, "employees": emp_batch, "salaries": sal_rows}, L.PARENTS_FIRST, drop_orphans=True)
    tables = {n: t.stored for n, t in repaired.tables().items()}
    assert tables["salaries"].count() == 53
    assert reports.total_employees(tables["employees"]).first()[0] == 53
    ranges = {r[0]: (r[1], r[2]) for r in reports.salary_range_by_department(tables["departments"], tables["employees"], tables["salaries"]).collect()}
    assert ranges == {name: (Decimal(lo), Decimal(hi)) for name, _, _, lo, hi in DEPARTMENTS}
    assert reports.employees_in_department(tables["departments"], tables["employees"], "Sales").count() == 8

    # Step 4: everything again, checked: employees get ids 54..106; departments and salaries are rejected.
    d2, _ = _ids(spark, deps, "seq int, department_name string", "seq", dc)
    e2, ec2 = _ids(spark, emps, "seq int, first_name string, last_name string, department_id int", "seq", ec)
    assert ec2 == 106
    again = {
        "departments": d2.select(F.col("new_id").cast("int").alias("department_id"), "department_name", F.lit(2).cast("bigint").alias("batch_id")),
        "employees": e2.select(F.col("new_id").alias("employee_id"), "first_name", "last_name", "department_id", F.lit(2).cast("bigint").alias("batch_id")),
        "salaries": spark.createDataFrame([(i, a, 2) for i, a in sals], BATCH_SCHEMAS["salaries"]),
    }
    prior = {n: t.stored for n, t in repaired.tables().items()}
    second = L.load_database(spark, again, L.PARENTS_FIRST, drop_orphans=False, prior=prior)
    assert {r["table_name"]: r["accepted"] for r in second.decisions().collect()} == {"departments": False, "employees": True, "salaries": False}
    final = {n: t.stored for n, t in second.tables().items()}
    assert [final[n].count() for n in ("departments", "employees", "salaries")] == [8, 106, 53]
    ranges2 = {r[0]: (r[1], r[2]) for r in reports.salary_range_by_department(final["departments"], final["employees"], final["salaries"]).collect()}
    assert ranges2 == ranges
    sales = reports.employees_in_department(final["departments"], final["employees"], "Sales").groupBy("first_name", "last_name").count()
    assert sales.count() == 8 and sales.where("count != 2").count() == 0


def test_database_value_api(spark, tmp_path):
    from rowkeeper.plans.database import Database

    deps, emps, sals = _seed()
    db = Database.empty(spark)
    db, d = db.append_checked("departments", spark.createDataFrame([(i + 1, n) for i, (n,) in enumerate(deps)], "department_id int, department_name string"))
    db, e = db.append_checked("employees", spark.createDataFrame([(i + 1, *r) for i, r in enumerate(emps)], "employee_id bigint, first_name string, last_name string, department_id int"))
    db, s1 = db.append_checked("salaries", spark.createDataFrame(sals, "employee_id bigint, salary decimal(12,3)"))
    assert [r["accepted"] for r in s1.collect()] == [False]
    db, s2 = db.append_matching("salaries", spark.createDataFrame(sals, "employee_id bigint, salary decimal(12,3)"))
    assert [r["accepted"] for r in s2.collect()] == [True]
    assert [db.tables[n].count() for n in ("departments", "employees", "salaries")] == [8, 53, 53]
    assert db.validate().count() == 0
    gone = db.delete_where("departments", F.col("department_name") == "Sales")
    assert gone.tables["employees"].where("department_id is null").count() == 8
    assert gone.tables["salaries"].count() == 53
    fired = db.delete_where("employees", F.col("department_id") == 5)
    assert fired.tables["salaries"].count() == 45
    assert gone.validate().count() == 0 and fired.validate().count() == 0
    db.snapshot(str(tmp_path / "snap"))
    back = Database.restore(spark, str(tmp_path / "snap"))
    assert back.counters == {"departments": 8, "employees": 53, "salaries": None}


def test_dump_counter_ahead_of_ids_sets_next_id(spark):
    from rowkeeper.plans.database import Database

    # A made-up dump: eight departments, a counter left at 9 by a rejected insert.
    text = ["SET client_encoding = 'UTF8';", "COPY public.departments (department_id, department_name) FROM stdin;"]
    text += [f"{i}\t{name}" for i, (name, *_rest) in enumerate(DEPARTMENTS, start=1)]
    text += ["\\.", "SELECT pg_catalog.setval('public.departments_department_id_seq', 9, true);"]
    lines = spark.createDataFrame([("d.sql", i + 1, t) for i, t in enumerate(text)], "dump_file string, line_no bigint, line string")
    db = Database.from_dump(spark, lines, "d.sql")
    assert db.tables["departments"].count() == 8 and db.counters["departments"] == 9
    new = spark.createDataFrame([(0, "Research")], "seq int, department_name string")
    numbered, db2 = db.assign_ids("departments", new, ["seq"])
    assert [r["department_id"] for r in numbered.collect()] == [10]
    assert db2.counters["departments"] == 10
