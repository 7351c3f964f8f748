"""Row-by-row loads against a model that offers one row after another."""

import glob
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from rowkeeper.plans import jobs
from rowkeeper.plans.row_loading import load_valid_rows
from rowkeeper.session import checkpoint_root
from rowkeeper.sources.store import BatchStore
from rowkeeper.spec import BATCH_SCHEMAS
from tests.bags import assert_same_bag


def _in_turn(rows, columns):
    return sorted(rows, key=lambda r: [(r[c] is not None, r[c] if r[c] is not None else 0) for c in ["batch_id", *columns]])


def offer_rows(departments, employees, salaries):
    stored, out = {"departments": {}, "employees": {}, "salaries": {}}, []

    def offer(table, key, row, value, rules):
        if row[key] in stored[table]:
            rules.add("primary_key")
        if rules:
            out.append((table, row["batch_id"], row[key], sorted(rules)))
        else:
            stored[table][row[key]] = value

    def too_long(name, most):
        return name is not None and len(name.rstrip(" ")) > most

    for r in _in_turn(departments, ["department_id", "department_name"]):
        name = r["department_name"]
        rules = {"not_null"} if name is None or r["department_id"] is None else set()
        rules |= {"length"} if too_long(name, 255) else set()
        rules |= {"unique"} if name is not None and name[:255] in stored["departments"].values() and not too_long(name, 255) else set()
        offer("departments", "department_id", r, name and name[:255], rules)
    for r in _in_turn(employees, ["employee_id", "first_name", "last_name", "department_id"]):
        names = [r["first_name"], r["last_name"]]
        rules = {"not_null"} if None in names or r["employee_id"] is None else set()
        rules |= {"length"} if any(too_long(n, 100) for n in names) else set()
        rules |= {"foreign_key"} if r["department_id"] is not None and r["department_id"] not in stored["departments"] else set()
        offer("employees", "employee_id", r, (*[n and n[:100] for n in names], r["department_id"]), rules)
    for r in _in_turn(salaries, ["employee_id", "salary"]):
        cents = None if r["salary"] is None else r["salary"].quantize(Decimal("0.01"), ROUND_HALF_UP)
        rules = {"not_null"} if cents is None or r["employee_id"] is None else set()
        rules |= {"numeric"} if cents is not None and abs(cents) >= 10**8 else set()
        rules |= {"foreign_key"} if r["employee_id"] is not None and r["employee_id"] not in stored["employees"] else set()
        offer("salaries", "employee_id", r, cents, rules)
    return stored, out


def _check(spark, batches, root):
    got = load_valid_rows(spark, batches, f"{root}/store", f"{root}/aside")
    raw = [[r.asDict() for r in batches[n].collect()] for n in ("departments", "employees", "salaries")]
    stored, out = offer_rows(*raw)
    assert_same_bag(got.collect(), out)
    tables = BatchStore(spark, f"{root}/store").tables()
    assert_same_bag(tables["departments"].collect(), stored["departments"].items())
    assert_same_bag(tables["employees"].collect(), [(k, *v) for k, v in stored["employees"].items()])
    assert_same_bag(tables["salaries"].collect(), stored["salaries"].items())
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, folder, tmp_path):
    assert _check(spark, jobs.staff_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)), tmp_path)


def test_rows_that_depend_on_each_other(spark, tmp_path):
    """Made-up rows: chains of shared ids and names, copies, rows without values, and a salary before its employee."""
    long = "n" * 255
    rows = {
        "departments": [
            (1, "a", 1), (1, "b", 1), (2, "b", 1), (2, "c", 2), (3, "c", 2), (3, "d", 2), (3, "d", 2), (4, None, 1), (4, "e", 3),
            (None, "f", 3), (5, long + "  ", 3), (6, long, 4), (7, long + "x", 4), (8, "", 4), (9, " ", 4),
        ],
        "employees": [
            (1, None, "x", 1, 1), (1, "a", "x", 99, 1), (1, "a", "x", 1, 1), (1, "a", "x", 1, 1), (2, "b", "y", None, 5), (None, None, "z", 3, 2), (3, "", "", 3, 2),
        ],
        "salaries": [(2, Decimal("1.005"), 1), (2, Decimal("1.005"), 1), (1, None, 1), (1, Decimal("99999999.995"), 1), (1, Decimal("-1.005"), 2), (7, None, 2), (None, None, 2)],
    }
    batches = {n: spark.createDataFrame(r, BATCH_SCHEMAS[n]) for n, r in rows.items()}
    out = _check(spark, batches, tmp_path / "full")
    assert ("employees", 1, 1, ["not_null"]) in out and ("salaries", 2, 7, ["foreign_key", "not_null"]) in out
    _check(spark, {n: df.limit(0) for n, df in batches.items()}, tmp_path / "empty")


def test_rows_set_aside_keep_their_columns(spark, sf_dir):
    before = set(glob.glob(f"{checkpoint_root(spark)}/rowkeeper/valid-rows-*"))
    n = jobs.load_valid_rows_job(spark, sf_dir).count()
    (work,) = set(glob.glob(f"{checkpoint_root(spark)}/rowkeeper/valid-rows-*")) - before
    aside = {t: spark.read.parquet(f"{work}/set-aside/{t}") for t in BATCH_SCHEMAS}
    assert all(aside[t].columns == [*BATCH_SCHEMAS[t].names, "rules"] for t in aside)
    tables, given = BatchStore(spark, f"{work}/store").tables(), jobs.staff_tables(spark, sf_dir)
    assert sum(df.count() for df in aside.values()) == n > 0
    assert all(tables[t].count() + aside[t].count() == given[t].count() for t in aside)
