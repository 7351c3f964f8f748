"""The staff reports and the questions asked next to them.

Each function takes DataFrames and returns a lazy DataFrame; nothing is
collected except the single key of a by-name lookup.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.operators import integrity, relational
from rowkeeper.operators.nearest import nearest_strings
from rowkeeper.session import pin
from rowkeeper.sources import fs

ROSTER_PAGE = 128
"""Employees that answers to roster requests repeat together; a multiple of 8, since column files pack values by eights."""

ROSTER_SHARE = 8192
"""Employees of one department that a task answers for at a time, at most, about."""


def total_employees(employees: DataFrame) -> DataFrame:
    """Every employee row counts: repeats, repeated ids and NULLs included."""
    return relational.count_rows(employees, alias="total_employees")


def salary_range_by_department(departments: DataFrame, employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Lowest and highest salary per department name over the inner join chain.

    Equivalent to grouping salaries ⋈ employees ⋈ departments by name, but
    the min/max is taken per department id before the small departments
    table is joined, so only one row per department reaches that join.
    Minimum and maximum ignore repeats, so no de-duplication is needed.  The
    one large join (salaries to employees on employee_id) is a shuffle join
    on a near-unique key; the hot department only meets partial aggregates.
    """
    paid = salaries.where(F.col("employee_id").isNotNull()).select("employee_id", "salary")
    staff = employees.where(F.col("employee_id").isNotNull() & F.col("department_id").isNotNull()).select("employee_id", "department_id")
    per_dept = paid.join(staff, "employee_id").groupBy("department_id").agg(
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"), F.count(F.lit(1)).alias("_n")
    )
    named = per_dept.join(departments.select("department_id", "department_name"), "department_id")
    return named.groupBy("department_name").agg(F.min("min_salary").alias("min_salary"), F.max("max_salary").alias("max_salary"))


def employees_in_department(departments: DataFrame, employees: DataFrame, name: str) -> DataFrame:
    """First and last names of the one department called ``name`` (exact match).

    No such department gives no rows; two departments with that name fail.
    """
    return relational.filter_by_lookup(employees, "department_id", departments, "department_name", name, "department_id").select(
        "first_name", "last_name"
    )


def department_headcount(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee rows and distinct ids per department id, NULL included, with the name."""
    counts = employees.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n_employees"), F.countDistinct("employee_id").alias("n_distinct_ids")
    )
    names = departments.select("department_id", "department_name")
    return counts.join(names, "department_id", "left").select("department_id", "department_name", "n_employees", "n_distinct_ids")


def unpaid_employees(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Employees with no salary row (a NULL amount still counts as a salary)."""
    paid = salaries.select("employee_id").where(F.col("employee_id").isNotNull())
    return employees.join(paid, "employee_id", "left_anti").select("employee_id", "first_name", "last_name", "department_id")


def orphan_salaries(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Salary ids with no employee anywhere, with their row count and first batch."""
    per_id = salaries.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("batch_id").alias("first_batch_id")
    )
    ids = employees.select("employee_id").where(F.col("employee_id").isNotNull())
    return per_id.join(ids, "employee_id", "left_anti")


def duplicate_people(employees: DataFrame) -> DataFrame:
    """People (same names and department) stored under two or more ids."""
    keys = ["first_name", "last_name", "department_id"]
    return (
        employees.groupBy(*keys)
        .agg(
            F.countDistinct("employee_id").alias("n_ids"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("employee_id").alias("min_employee_id"),
            F.max("employee_id").alias("max_employee_id"),
        )
        .where(F.col("n_ids") >= 2)
    )


def employees_without_department(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Employees with a NULL department ('none') or one that does not exist ('missing')."""
    ids = departments.select(F.col("department_id").alias("_d")).where("_d is not null").distinct().withColumn("_hit", F.lit(True))
    joined = employees.join(ids, F.col("department_id") == F.col("_d"), "left")
    return joined.where(F.col("_hit").isNull()).select(
        "employee_id",
        "first_name",
        "last_name",
        "department_id",
        F.when(F.col("department_id").isNull(), "none").otherwise("missing").alias("reason"),
    )


def roster_lookups(departments: DataFrame, employees: DataFrame, lookups: DataFrame, name_column: str = "department_name") -> DataFrame:
    """Answer many roster requests at once.

    Departments are first reduced to one row per name (how many rows carry
    it and their id), so each request needs one equality join and no
    grouping of its own.  The staff of each department is dealt out in shares,
    and a request meets each share of its department by itself.  So all tasks
    share the answers about a large department that many ask for.  Shares grow
    with the staff, up to about ``ROSTER_SHARE`` employees, so that requests
    are shuffled few times.

    Within a share, a page of ``ROSTER_PAGE`` employees, sorted by name,
    follows for request after request before the next page begins.  Column
    files store such repeats in little space.  Requests that resolve to no
    staff, or to no single department, are added back as rows without an
    employee.
    """
    by_name = departments.where(F.col("department_name").isNotNull()).groupBy(F.col("department_name").alias("_name")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("department_id").alias("_dept")
    )
    staff = employees.select(F.col("department_id").alias("_dept"), "employee_id", "first_name", "last_name").where(
        F.col("_dept").isNotNull()
    )
    # A fixed number of tasks: a few short rows can stand for millions of answers, so partitions must not be merged by their size.
    session = employees.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), 4 * session.sparkContext.defaultParallelism)
    share = F.greatest(F.lit(ROSTER_PAGE), F.least(F.lit(ROSTER_SHARE), F.col("_all") / (16 * tasks)))
    # One short row per department.
    shares = F.broadcast(
        staff.groupBy("_dept").agg(F.count(F.lit(1)).alias("_staff"))
        .crossJoin(staff.agg(F.count(F.lit(1)).alias("_all")))
        .select("_dept", F.ceil(F.col("_staff") / share).cast("int").alias("_shares"))
    )
    asked = lookups.select("lookup_id", F.col(name_column).alias("_asked"))
    resolved = (
        asked.join(by_name, F.col("_asked") == F.col("_name"), "left")
        .select("lookup_id", "_n", F.when(F.col("_n") == 1, F.col("_dept")).alias("_dept"))
        .join(shares, "_dept", "left")
        .select(
            "lookup_id",
            F.when(F.col("_n").isNull(), "unknown").when(F.col("_n") > 1, "ambiguous").when(F.col("_shares").isNull(), "empty").otherwise("ok").alias("status"),
            "_dept",
            "_shares",
        )
    )
    requests = resolved.where(F.col("status") == "ok").select(
        "lookup_id", "_dept", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias("_share")
    )
    dealt = staff.join(shares, "_dept").select(
        "_dept",
        F.pmod(F.xxhash64("employee_id", "first_name", "last_name"), F.col("_shares")).cast("int").alias("_share"),
        F.struct("first_name", "last_name", "employee_id").alias("_employee"),
    )
    sorted_shares = dealt.repartition(tasks, "_dept", "_share").groupBy("_dept", "_share").agg(F.sort_array(F.collect_list("_employee")).alias("_sorted"))
    pages = sorted_shares.select(
        "_dept", "_share",
        F.explode(F.transform(F.sequence(F.lit(1), F.size("_sorted"), F.lit(ROSTER_PAGE)), lambda first: F.slice("_sorted", first, ROSTER_PAGE))).alias("_page"),
    )
    # A merge join takes each page on its left through all requests on its right.
    matched = pages.hint("merge").join(requests.repartition(tasks, "_dept", "_share"), ["_dept", "_share"]).select("lookup_id", F.inline("_page"))
    blank = [F.lit(None).cast("bigint").alias("employee_id"), F.lit(None).cast("string").alias("first_name"), F.lit(None).cast("string").alias("last_name")]
    return matched.select("lookup_id", F.lit("ok").alias("status"), "employee_id", "first_name", "last_name").unionByName(
        resolved.where(F.col("status") != "ok").select("lookup_id", "status", *blank)
    )


def department_delete_impact(departments: DataFrame, employees: DataFrame, salaries: DataFrame, predicate: Column) -> DataFrame:
    """Delete departments (references set to NULL) and measure the staff tables after it."""
    left, changed = integrity.delete_set_null(departments, "department_id", predicate, employees, "department_id")
    parts = [
        left.agg(F.count(F.lit(1)).alias("v")).withColumn("m", F.lit("n_departments_left")),
        changed.agg(F.count(F.lit(1)).alias("v"), F.count(F.when(F.col("department_id").isNull(), 1)).alias("u")).select(
            F.explode(F.array(
                F.struct(F.col("v").alias("v"), F.lit("n_employees").alias("m")),
                F.struct(F.col("u").alias("v"), F.lit("n_unassigned").alias("m")),
            )).alias("s")
        ).select("s.v", "s.m"),
        salaries.agg(F.count(F.lit(1)).alias("v")).withColumn("m", F.lit("n_salaries")),
        salary_range_by_department(left, changed, salaries).agg(F.count(F.lit(1)).alias("v")).withColumn("m", F.lit("n_report_groups")),
    ]
    metrics = parts[0].select("m", "v")
    for p in parts[1:]:
        metrics = metrics.unionByName(p.select("m", "v"))
    names = ["n_departments_left", "n_employees", "n_unassigned", "n_salaries", "n_report_groups"]
    return metrics.agg(*[F.max(F.when(F.col("m") == n, F.col("v"))).cast("bigint").alias(n) for n in names])


def save_report(df: DataFrame, folder: str) -> tuple[str, int]:
    """Save a report as a new version under ``folder`` and make it the current one.

    Each run writes to a fresh ``run-<id>`` folder, then adds a version
    marker ``_versions/<time>-<id>`` naming it; the newest marker is the
    current report.  A reader never sees a half-written report, and the
    previous output is replaced without deleting or overwriting any file.
    Returns the run folder and its row count.
    """
    spark = df.sparkSession
    base = folder.rstrip("/")
    tag = uuid.uuid4().hex
    run = f"{base}/run-{tag}"
    df.write.parquet(run)
    n = spark.read.parquet(run).count()
    publish(spark, base, run)
    return run, n


def publish(spark, folder: str, run: str) -> None:
    """Make ``run`` the current version under ``folder``; an empty ``run`` says that there is none now."""
    fs.write_text(spark, f"{folder.rstrip('/')}/_versions/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", run)


def current_version(spark, folder: str) -> str:
    """The run folder of the current version, empty if there is none."""
    versions = f"{folder.rstrip('/')}/_versions"
    names = fs.list_names(spark, versions)
    return fs.read_text(spark, f"{versions}/{max(names)}").strip() if names else ""


def has_report(spark, folder: str) -> bool:
    """Whether a report is current under ``folder``."""
    return bool(current_version(spark, folder))


def read_current_report(spark, folder: str) -> DataFrame:
    """The current version of a report."""
    run = current_version(spark, folder)
    if not run:
        raise FileNotFoundError(f"no current report under {folder}")
    return spark.read.parquet(run)


def report_bundle(departments: DataFrame, employees: DataFrame, salaries: DataFrame, name: str, target: str) -> DataFrame:
    """Run the three reports for one department name and save each in its own folder.

    The name is passed as a value.  If the roster's name is ambiguous, no
    roster is current afterwards, an earlier one neither, and its row count
    is NULL; the other two are saved still.
    """
    spark = departments.sparkSession
    rows = []
    _, n = save_report(total_employees(employees), f"{target}/total_employees")
    rows.append(("total_employees", n))
    _, n = save_report(salary_range_by_department(departments, employees, salaries), f"{target}/salary_range_by_department")
    rows.append(("salary_range_by_department", n))
    try:
        _, n = save_report(employees_in_department(departments, employees, name), f"{target}/employees_in_department")
    except relational.AmbiguousLookup:
        publish(spark, f"{target}/employees_in_department", "")
        n = None
    rows.append(("employees_in_department", n))
    return spark.createDataFrame(rows, "report_name string, n_rows bigint")


def department_salary_stats(departments: DataFrame, employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per department name: salary rows, their total, average, lowest and highest raw amount.

    The companion of the salary range report: same inner join chain and
    exact name grouping, with sums taken per department id first so only
    one partial row per department reaches the small departments join.
    """
    paid = salaries.where(F.col("employee_id").isNotNull()).select("employee_id", "salary")
    staff = employees.where(F.col("employee_id").isNotNull() & F.col("department_id").isNotNull()).select("employee_id", "department_id")
    per_dept = paid.join(staff, "employee_id").groupBy("department_id").agg(
        F.count("salary").alias("n"), F.sum("salary").alias("total"), F.min("salary").alias("lo"), F.max("salary").alias("hi")
    )
    named = per_dept.join(departments.select("department_id", "department_name"), "department_id")
    out = named.groupBy("department_name").agg(
        F.sum("n").alias("n_salaries"), F.sum("total").alias("total_salary"), F.min("lo").alias("min_salary"), F.max("hi").alias("max_salary")
    )
    return out.select(
        "department_name", "n_salaries", "total_salary",
        (F.col("total_salary").cast("double") / F.col("n_salaries")).alias("avg_salary"), "min_salary", "max_salary",
    )


def error_summary(answered: DataFrame) -> DataFrame:
    """Rows and distinct request ids of answered(day, status, error, request_id) per day, status and error."""
    return answered.groupBy("day", "status", "error").agg(F.count(F.lit(1)).alias("n_requests"), F.countDistinct("request_id").alias("n_distinct_ids"))


def salary_report_changes(departments: DataFrame, employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Lines of the salary range report that each load batch added or changed, with the amounts before it.

    Takes the stored tables with the batch that added each row.  A salary
    counts from the batch in which the last of its three rows was stored.
    Amounts meet per department and batch before the window, so that it
    orders one row for each of them, however large a department is.
    """
    staff = employees.select("employee_id", "department_id", F.col("batch_id").alias("_staff"))
    paid = salaries.join(staff, "employee_id").groupBy("department_id", F.greatest("batch_id", "_staff").alias("_since")).agg(
        F.min("salary").alias("lo"), F.max("salary").alias("hi")
    )
    named = paid.join(departments.select("department_id", "department_name", F.col("batch_id").alias("_named")), "department_id")
    lines = named.groupBy("department_name", F.greatest("_since", "_named").alias("batch_id")).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    before = Window.partitionBy("department_name").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    report = lines.withColumns({"old_min_salary": F.min("lo").over(before), "old_max_salary": F.max("hi").over(before)}).select(
        "batch_id", "department_name",
        F.least("lo", "old_min_salary").alias("min_salary"), F.greatest("hi", "old_max_salary").alias("max_salary"),
        "old_min_salary", "old_max_salary",
    )
    return report.where("not (min_salary <=> old_min_salary and max_salary <=> old_max_salary)")


def salary_history(salaries: DataFrame) -> DataFrame:
    """Per employee id: salary rows sent, distinct amounts, first, last and all batches, lowest and highest amount.

    Shows employees whose salary was sent more than once or changed
    between batches, which the one-salary-per-employee rule rejects.
    """
    return salaries.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("salary").alias("n_amounts"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.array_join(F.sort_array(F.collect_set("batch_id")), ",").alias("batch_ids"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    ).where("n_rows > 1")


def failed_lookup_suggestions(departments: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per name that lookups asked for in vain: the stored names most likely meant.

    Names compare in lower case and without outer spaces; all stored names at the smallest
    edit distance are suggested, by code point.  Without stored names the distance is NULL.
    """
    plain = F.lower(F.trim("department_name"))
    stored = departments.select("department_name").where("department_name is not null").distinct()
    vain = lookups.where("department_name is not null").groupBy("department_name").agg(F.count(F.lit(1)).alias("n_lookups")).join(stored, "department_name", "left_anti")
    vain = pin(vain.withColumn("text", plain))
    stored = stored.withColumn("text", plain)
    near = nearest_strings(vain.select("text"), stored.select("text"))
    names = near.select("text", "distance", F.explode("nearest").alias("known")).join(stored.withColumnRenamed("text", "known"), "known")
    suggested = names.groupBy("text", "distance").agg(F.array_sort(F.collect_set("department_name")).alias("suggestions"))
    return vain.join(suggested, "text", "left").select(
        F.col("department_name").alias("asked_name"), "n_lookups", "distance", F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions")
    )
