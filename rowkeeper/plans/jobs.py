"""Runnable jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
table per name (``departments.parquet``, ``employees.parquet``, ...).  The
batch tables are read with their declared schemas, never inferred.  Keyword
parameters give the standing values the scheduled reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.functions import calculator
from rowkeeper.operators import integrity, relational
from rowkeeper.plans import reports
from rowkeeper.session import spread
from rowkeeper.sources.tables import read_table, table_scan, values_source
from rowkeeper.spec import BATCH_SCHEMAS, COMPANY

STORE_FLOOR = "Store Floor"
HOT_DEPARTMENT_ID = 7


def _batch(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, BATCH_SCHEMAS[name])


def staff_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _batch(spark, data_dir, name) for name in ("departments", "employees", "salaries")}


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "calc_requests"))


def _forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "form_inputs"))


# --- reads and simple operators -------------------------------------------------

def table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employees table under its declared schema; mismatching files fail."""
    return table_scan(spark, f"{data_dir.rstrip('/')}/employees.parquet", BATCH_SCHEMAS["employees"])


def values_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal salary rows conformed to decimal(10,2), kept where the employee exists."""
    rows = [(1, "75000"), (2, "68000.5"), (3, None), (999999999, "1.005"), (1, "75000")]
    literal = values_source(spark, rows, "employee_id bigint, salary string")
    typed = literal.select(
        "employee_id", integrity.round_half_away(F.col("salary").cast("decimal(20,3)"), 2).cast("decimal(10,2)").alias("salary")
    )
    ids = _batch(spark, data_dir, "employees").select("employee_id")
    return typed.join(ids, "employee_id", "left_semi")


def project_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with first and last name renamed to given and family, every row kept."""
    return relational.project(_batch(spark, data_dir, "employees"), {"given": "first_name", "family": "last_name"})


def filter_equals_job(spark: SparkSession, data_dir: str, name: str = STORE_FLOOR) -> DataFrame:
    """Departments whose name equals ``name`` exactly (case and spaces count)."""
    return relational.filter_equals(_batch(spark, data_dir, "departments"), "department_name", name)


def filter_by_lookup_job(spark: SparkSession, data_dir: str, name: str = "Valley Warehouse") -> DataFrame:
    """Employees of the one department called ``name``; none if absent, an error if the name is shared."""
    t = staff_tables(spark, data_dir)
    return relational.filter_by_lookup(t["employees"], "department_id", t["departments"], "department_name", name, "department_id")


def exists_where_job(spark: SparkSession, data_dir: str, department_id: int = HOT_DEPARTMENT_ID) -> DataFrame:
    """Whether any employee belongs to ``department_id``, stopping at the first match."""
    return relational.exists_where(_batch(spark, data_dir, "employees"), F.col("department_id") == department_id)


def inner_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee paired with its department; unmatched and NULL references drop out."""
    t = staff_tables(spark, data_dir)
    return relational.inner_join(
        t["employees"].select("employee_id", "first_name", "last_name", "department_id"),
        t["departments"].select("department_id", "department_name"),
        "department_id",
    ).select("employee_id", "first_name", "last_name", "department_id", "department_name")


def join_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries followed to their employee and on to the department; only complete chains."""
    t = staff_tables(spark, data_dir)
    chain = relational.join_chain(
        t["salaries"].select("employee_id", "salary"),
        [
            (t["employees"].select("employee_id", "department_id"), "employee_id"),
            (t["departments"].select("department_id", "department_name"), "department_id"),
        ],
    )
    return chain.select("employee_id", "salary", "department_id", "department_name")


def count_rows_job(spark: SparkSession, data_dir: str, department_id: int = HOT_DEPARTMENT_ID) -> DataFrame:
    """Number of employee rows in ``department_id``, always one row."""
    return relational.count_rows(_batch(spark, data_dir, "employees"), F.col("department_id") == department_id)


def group_min_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest raw salary amount per load batch."""
    return relational.group_min_max(_batch(spark, data_dir, "salaries"), ["batch_id"], "salary")


# --- reports ------------------------------------------------------------------------

def total_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of employee rows, repeats and NULLs included."""
    return reports.total_employees(_batch(spark, data_dir, "employees"))


def salary_range_by_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest salary per department name (the flagship report)."""
    t = staff_tables(spark, data_dir)
    return reports.salary_range_by_department(t["departments"], t["employees"], t["salaries"])


def employees_in_department_job(spark: SparkSession, data_dir: str, name: str = STORE_FLOOR) -> DataFrame:
    """First and last names of the staff of the department called ``name``."""
    t = staff_tables(spark, data_dir)
    return reports.employees_in_department(t["departments"], t["employees"], name)


def department_headcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows and distinct ids per department id, NULL department included."""
    t = staff_tables(spark, data_dir)
    return reports.department_headcount(t["departments"], t["employees"])


def unpaid_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with no salary row: the people the salary report leaves out."""
    t = staff_tables(spark, data_dir)
    return reports.unpaid_employees(t["employees"], t["salaries"])


def orphan_salaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary ids with no employee anywhere, with row counts and first batch."""
    t = staff_tables(spark, data_dir)
    return reports.orphan_salaries(t["employees"], t["salaries"])


def duplicate_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People stored under two or more ids, as a repeated load leaves them."""
    return reports.duplicate_people(_batch(spark, data_dir, "employees"))


def employees_without_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose department is NULL ('none') or does not exist ('missing')."""
    t = staff_tables(spark, data_dir)
    return reports.employees_without_department(t["departments"], t["employees"])


def roster_lookup_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged roster request answered: the staff of the named department, or why not."""
    t = staff_tables(spark, data_dir)
    return reports.roster_lookups(t["departments"], t["employees"], spread(read_table(spark, data_dir, "roster_lookups")))


def department_delete_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff and report counts after deleting departments whose id is a multiple of 5."""
    t = staff_tables(spark, data_dir)
    return reports.department_delete_impact(t["departments"], t["employees"], t["salaries"], F.col("department_id") % 5 == 0)


# --- integrity rules ----------------------------------------------------------------

def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the required columns of the three tables."""
    t = staff_tables(spark, data_dir)
    parts = [integrity.check_not_null(t[n], n, COMPANY[n].key, COMPANY[n].not_null) for n in ("departments", "employees", "salaries")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names over their length limit once trailing spaces are ignored."""
    t = staff_tables(spark, data_dir)
    return integrity.check_length(t["departments"], "departments", "department_id", COMPANY["departments"].max_length).unionByName(
        integrity.check_length(t["employees"], "employees", "employee_id", COMPANY["employees"].max_length)
    )


def check_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary amounts that do not fit decimal(10,2) after rounding half away from zero."""
    return integrity.check_numeric(_batch(spark, data_dir, "salaries"), "salaries", "employee_id", "salary", 10, 2)


def check_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated primary keys of the three tables."""
    t = staff_tables(spark, data_dir)
    parts = [integrity.check_primary_key(t[n], n, COMPANY[n].key) for n in ("departments", "employees", "salaries")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department names held by more than one row."""
    return integrity.check_unique(_batch(spark, data_dir, "departments"), "departments", "department_name")


def check_foreign_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees naming a missing department and salaries naming a missing employee."""
    t = staff_tables(spark, data_dir)
    return integrity.check_foreign_key(t["employees"], "employees", "department_id", t["departments"], "department_id").unionByName(
        integrity.check_foreign_key(t["salaries"], "salaries", "employee_id", t["employees"], "employee_id")
    )


def validate_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared rule of the three tables, in one violation report."""
    return integrity.validate_tables(staff_tables(spark, data_dir), COMPANY)


def conform_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rows fitted to decimal(10,2), with a flag for amounts that do not fit."""
    conformed = integrity.conform_amounts(_batch(spark, data_dir, "salaries"), "salary", 10, 2)
    return conformed.select("employee_id", "salary", "fits", "batch_id")


def _write_tables(spark: SparkSession, purpose: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the changed tables to a new folder and read them back from there."""
    from rowkeeper.session import new_work_dir

    root = new_work_dir(spark, purpose)
    out = {}
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}")
        out[name] = spark.read.schema(df.schema).parquet(f"{root}/{name}")
    return out


def delete_set_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete departments whose id is a multiple of 5; their employees keep a NULL department.

    Both changed tables are written; the employees are returned.
    """
    t = staff_tables(spark, data_dir)
    left, changed = integrity.delete_set_null(t["departments"], "department_id", F.col("department_id") % 5 == 0, t["employees"], "department_id")
    return _write_tables(spark, "delete-set-null", {"departments": left, "employees": changed})["employees"]


def delete_cascade_job(spark: SparkSession, data_dir: str, department_id: int = HOT_DEPARTMENT_ID) -> DataFrame:
    """Delete the employees of one department and, with them, their salaries.

    Both changed tables are written; the salaries are returned.
    """
    t = staff_tables(spark, data_dir)
    left, kept = integrity.delete_cascade(t["employees"], "employee_id", F.col("department_id") == department_id, t["salaries"], "employee_id")
    return _write_tables(spark, "delete-cascade", {"employees": left, "salaries": kept})["salaries"]


# --- calculator ----------------------------------------------------------------------

def parse_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request body decoded: strict JSON, keys present, operation, typed numbers."""
    parsed = calculator.parse_requests(_requests(spark, data_dir))
    return parsed.select("request_id", "valid_json", "has_keys", "operation", "numbers", "all_integers")


def array_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and double sums of every request whose numbers are all numbers or booleans."""
    return calculator.array_sum(calculator.parse_requests(_requests(spark, data_dir)))


def array_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and double products of every request whose numbers are all numbers or booleans."""
    return calculator.array_product(calculator.parse_requests(_requests(spark, data_dir)))


def calculate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum or product chosen by each well-formed request's operation; other operations are errors."""
    return calculator.calculate(calculator.parse_requests(_requests(spark, data_dir)))


def evaluate_calc_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request body answered; the responses are written as a table and read back."""
    responses = calculator.evaluate_requests(_requests(spark, data_dir))
    return _write_tables(spark, "responses", {"responses": responses})["responses"]


def encode_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request answered as the JSON response, status and label the service shows."""
    return calculator.encode_responses(calculator.evaluate_requests(_requests(spark, data_dir)))


def calc_error_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses counted by day of arrival, status and error, to watch input quality."""
    req = _requests(spark, data_dir)
    evaluated = calculator.evaluate(calculator.parse_requests(req))
    return reports.error_summary(evaluated.withColumn("day", F.to_date("received_at")))


def parse_number_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers typed into the form, read as the browser reads them."""
    return calculator.parse_number_list(_forms(spark, data_dir)).select("request_id", "numbers", "n_null")


def encode_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON request body the form sends for each submission."""
    return calculator.encode_requests(calculator.parse_number_list(_forms(spark, data_dir)))


def evaluate_form_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each form submission parsed, evaluated and labelled as the page displays it."""
    return calculator.evaluate_form(_forms(spark, data_dir))


# --- loads, snapshots and restores -------------------------------------------------------

def _load(spark: SparkSession, data_dir: str, mode: str, drop_orphans: bool):
    from rowkeeper.operators import load as L

    return L.load_database(spark, staff_tables(spark, data_dir), mode, drop_orphans)


def _store_and_read(spark: SparkSession, table) -> DataFrame:
    """Commit a table's batches to a fresh store, write why rejected batches were rejected, read the table back.

    The store keeps each batch's row counts (so rows dropped as orphans are
    ``n_rows - n_kept``); ``_rejections`` holds one row per broken rule of a
    rejected batch with its smallest offending key.
    """
    from rowkeeper.operators import load as L
    from rowkeeper.session import new_work_dir
    from rowkeeper.sources.store import BatchStore

    root = new_work_dir(spark, "store")
    store = BatchStore(spark, root)
    store.commit({table.name: table.added}, {table.name: table.decisions.collect()})
    L.rejections(table).write.parquet(f"{root}/_rejections/{table.name}")
    return store.read(table.name)


def append_department_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored departments after every department batch, each all-or-nothing."""
    from rowkeeper.operators import load as L

    return _store_and_read(spark, L.load_departments(spark, _batch(spark, data_dir, "departments")))


def append_employee_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored employees after every batch, with all department batches stored first."""
    from rowkeeper.operators import load as L

    d = L.load_departments(spark, _batch(spark, data_dir, "departments"))
    return _store_and_read(spark, L.load_employees(spark, _batch(spark, data_dir, "employees"), d, L.PARENTS_FIRST))


def append_salary_batch_checked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored salaries when any orphan rejects its batch."""
    from rowkeeper.operators import load as L

    return _store_and_read(spark, _load(spark, data_dir, L.PARENTS_FIRST, drop_orphans=False).salaries)


def append_salary_batch_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored salaries when orphans are dropped before the batch is checked (the repair load)."""
    from rowkeeper.operators import load as L

    return _store_and_read(spark, _load(spark, data_dir, L.PARENTS_FIRST, drop_orphans=True).salaries)


def incremental_batch_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (table, batch): rows, rows kept after dropping orphans, accepted; stored tables committed."""
    from rowkeeper.plans.loading import incremental_load
    from rowkeeper.session import new_work_dir

    decisions, _ = incremental_load(spark, staff_tables(spark, data_dir), new_work_dir(spark, "store"))
    return decisions


def load_rejections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each batch the incremental load rejected was rejected, rule by rule."""
    from rowkeeper.plans.loading import load_rejections

    return load_rejections(spark, staff_tables(spark, data_dir))


def load_if_absent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load into a new location: build, snapshot, and report stored row counts."""
    from rowkeeper.plans.loading import load_if_absent
    from rowkeeper.session import new_work_dir

    work = new_work_dir(spark, "initial-load")
    return load_if_absent(spark, staff_tables(spark, data_dir), f"{work}/snapshot", work)


def _snapshot_of_load(spark: SparkSession, data_dir: str) -> str:
    from rowkeeper.plans.loading import incremental_load
    from rowkeeper.session import new_work_dir
    from rowkeeper.sources import snapshot

    work = new_work_dir(spark, "backup")
    _, store = incremental_load(spark, staff_tables(spark, data_dir), f"{work}/store")
    snapshot.write_snapshot(spark, store.tables(), f"{work}/snapshot")
    return f"{work}/snapshot"


def database_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of a snapshot of the incrementally loaded database."""
    from rowkeeper.sources import snapshot

    return snapshot.manifest_rows(spark, _snapshot_of_load(spark, data_dir))


def database_restore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore that snapshot into a new store, with counters, and count rows breaking any rule."""
    from rowkeeper.session import new_work_dir
    from rowkeeper.sources import snapshot

    return snapshot.restore(spark, _snapshot_of_load(spark, data_dir), new_work_dir(spark, "restored"))


def restore_and_continue_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff and salaries after a load that lost its database halfway and went on from the restored dump."""
    from rowkeeper.plans.restoring import paid_staff, restore_and_continue
    from rowkeeper.session import new_work_dir

    return paid_staff(restore_and_continue(spark, staff_tables(spark, data_dir), new_work_dir(spark, "recovery")))


def withdraw_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changes in the loaded database when the second batch of staff is taken back."""
    from rowkeeper.plans.loading import incremental_load, withdraw_batch
    from rowkeeper.session import new_work_dir

    batches = staff_tables(spark, data_dir)
    _, store = incremental_load(spark, batches, new_work_dir(spark, "store"))
    ids = sorted(r["batch_id"] for r in batches["employees"].select("batch_id").distinct().collect())
    if len(ids) < 2:
        return spark.createDataFrame([], "table_name string, key bigint, change string")
    return withdraw_batch(store, batches, ids[1])


def load_valid_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that a load judging each row by itself keeps out, with the rules they broke; all others are stored."""
    from rowkeeper.plans.row_loading import load_valid_rows
    from rowkeeper.session import new_work_dir

    work = new_work_dir(spark, "valid-rows")
    return load_valid_rows(spark, staff_tables(spark, data_dir), f"{work}/store", f"{work}/set-aside")


def load_staff_without_ids_job(spark: SparkSession, data_dir: str, counter: int = 1000) -> DataFrame:
    """Staff batches stored under new ids that follow ``counter``, with each row's place in its batch."""
    from rowkeeper.plans.loading import load_staff_without_ids
    from rowkeeper.session import new_work_dir

    return load_staff_without_ids(spark, _batch(spark, data_dir, "departments"), _batch(spark, data_dir, "employees"), new_work_dir(spark, "store"), counter)


def assign_serial_job(spark: SparkSession, data_dir: str, counter: int = 1000) -> DataFrame:
    """Employees numbered from ``counter + 1`` by batch, id, names and department; the new counter is written beside them."""
    from rowkeeper.operators.serial import assign_serial

    order = ["batch_id", "employee_id", "first_name", "last_name", "department_id"]
    numbered, last = assign_serial(_batch(spark, data_dir, "employees"), order, counter)
    numbered = numbered.select("new_id", "employee_id", "first_name", "last_name", "department_id", "batch_id")
    counters = spark.createDataFrame([("employees", last)], "table_name string, counter bigint")
    return _write_tables(spark, "numbered", {"employees": numbered, "counters": counters})["employees"]


def rounding_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculator answers that are off by rounding, with the right ones."""
    from rowkeeper.functions.rounding import rounding_errors

    return rounding_errors(_requests(spark, data_dir))


# --- plain-text dumps ------------------------------------------------------------------

def _dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def dump_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of every COPY block of every dump, decoded, keyed by file, table and line.

    The typed tables of each dump and its id counters are written too.
    """
    from rowkeeper.plans.dumps import write_restored
    from rowkeeper.session import new_work_dir, pin
    from rowkeeper.sources import dump

    lines = _dump_lines(spark, data_dir)
    rows = pin(dump.dump_import(lines))
    write_restored(lines, new_work_dir(spark, "dump-import"), rows=rows)
    return rows


def dump_counters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id counters of every dump, with the next id each hands out."""
    from rowkeeper.sources import dump

    return dump.counters(_dump_lines(spark, data_dir))


def dump_table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows per COPY block of every dump, empty blocks included."""
    from rowkeeper.sources import dump

    return dump.block_row_counts(_dump_lines(spark, data_dir))


def dump_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees as COPY text lines; the block is also written as text files."""
    from rowkeeper.session import new_work_dir
    from rowkeeper.sources import dump

    cols = ["employee_id", "first_name", "last_name", "department_id"]
    employees = _batch(spark, data_dir, "employees")
    dump.write_dump_block(employees, "employees", cols, f"{new_work_dir(spark, 'export')}/employees")
    return dump.export_lines(employees, cols)


def database_backup_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incrementally loaded database backed up as one plain-text dump, read back as lines."""
    from rowkeeper.plans.loading import incremental_load
    from rowkeeper.plans.restoring import back_up
    from rowkeeper.session import new_work_dir

    work = new_work_dir(spark, "backup-dump")
    _, store = incremental_load(spark, staff_tables(spark, data_dir), f"{work}/store")
    return back_up(store, f"{work}/dump")


def dump_restore_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dump restored into typed tables (with its counters) and checked against every rule."""
    from rowkeeper.plans.dumps import restore_and_validate
    from rowkeeper.session import new_work_dir

    return restore_and_validate(_dump_lines(spark, data_dir), new_work_dir(spark, "dump-restore"))


def merge_dumps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff of all sound dumps merged into one database, whose tables are written; the dumps left out are listed beside them."""
    from rowkeeper.plans.restoring import merge_dumps
    from rowkeeper.session import new_work_dir

    work = new_work_dir(spark, "merged")
    merged, left_out = merge_dumps(_dump_lines(spark, data_dir), f"{work}/store")
    left_out.write.parquet(f"{work}/left-out")
    return merged


def pseudonymize_dumps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dumps with invented staff names, so that they can be shared; each is also written as text."""
    from rowkeeper.plans.pseudonyms import pseudonymize_dumps
    from rowkeeper.session import new_work_dir

    return pseudonymize_dumps(_dump_lines(spark, data_dir), f"{new_work_dir(spark, 'shared-dumps')}/dumps")


def report_bundle_job(spark: SparkSession, data_dir: str, name: str = STORE_FLOOR) -> DataFrame:
    """The three reports for one department, each saved as the current version in its own folder."""
    from rowkeeper.session import new_work_dir

    t = staff_tables(spark, data_dir)
    return reports.report_bundle(t["departments"], t["employees"], t["salaries"], name, new_work_dir(spark, "reports"))


def failed_lookup_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each department name that a roster lookup asked for in vain, the stored names most likely meant."""
    return reports.failed_lookup_suggestions(_batch(spark, data_dir, "departments"), read_table(spark, data_dir, "roster_lookups"))


def department_salary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary count, total, average and range per department name."""
    t = staff_tables(spark, data_dir)
    return reports.department_salary_stats(t["departments"], t["employees"], t["salaries"])


def salary_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose salary arrived more than once, with how it varied across batches."""
    return reports.salary_history(_batch(spark, data_dir, "salaries"))


def batch_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected batches of the incremental load that repeat keys stored by an earlier batch."""
    from rowkeeper.plans.loading import batch_conflicts

    return batch_conflicts(spark, staff_tables(spark, data_dir))


def salary_report_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each batch of the incremental load changed the salary range report."""
    from rowkeeper.plans.loading import incremental_load
    from rowkeeper.session import new_work_dir

    _, store = incremental_load(spark, staff_tables(spark, data_dir), new_work_dir(spark, "store"))
    return reports.salary_report_changes(**store.tables_with_batch())


def late_request_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the requests that arrived after later-stamped ones, and how late they were."""
    from rowkeeper.plans.arrivals import late_request_share

    return late_request_share(read_table(spark, data_dir, "request_arrivals"))


def dump_store_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose rows differ between each dump and its live database."""
    from rowkeeper.plans.backup_check import COMPARED, dump_store_diff

    return dump_store_diff(_dump_lines(spark, data_dir), {n: read_table(spark, data_dir, f"live_{n}") for n in COMPARED})


def load_report_backup_run_job(spark: SparkSession, data_dir: str, name: str = STORE_FLOOR) -> DataFrame:
    """The log of the second of two standing runs on one target: the first loads the database, the second finds it."""
    from rowkeeper.plans.standing_run import read_log, run
    from rowkeeper.session import new_work_dir

    target = new_work_dir(spark, "standing-run")
    for _ in range(2):
        run(spark, staff_tables(spark, data_dir), target, name)
    return read_log(spark, target)
