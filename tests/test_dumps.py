"""Dump reading and writing against a line-by-line Python reader, and round trips."""

import os
import re

import pytest
from tests.bags import assert_same_bag

HEADER = re.compile(r"^COPY [A-Za-z_][A-Za-z0-9_]*\.([A-Za-z_][A-Za-z0-9_]*) \(([^)]*)\) FROM stdin;$")
ESC = {"\\": "\\", "t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}


def decode(field):
    if field == "\\N":
        return None
    out, i = [], 0
    while i < len(field):
        ch = field[i]
        if ch == "\\" and i + 1 < len(field):
            out.append(ESC.get(field[i + 1], field[i + 1]))
            i += 2
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def python_import(rows):
    """Walk each file's lines in order, as a dump reader does."""
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, []).append((n, line))
    data, blocks = [], []
    for f, lines in by_file.items():
        current = None
        for n, line in sorted(lines):
            if current is None:
                m = HEADER.match(line)
                if m:
                    current = (m.group(1), [c.strip() for c in m.group(2).split(",")], n, [0])
                    blocks.append((f, current[0], n, current[3]))
            elif line == "\\.":
                current = None
            else:
                vals = [decode(v) for v in line.split("\t")]
                data.append((f, current[0], n, dict(zip(current[1], vals))))
                current[3][0] += 1
    return data, [(f, t, n, c[0]) for f, t, n, c in blocks]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def lines(request, spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], request.param, "dump_lines.parquet"))


def _typed(value, kind):
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    if value is None:
        return None, False
    try:
        if kind == "int":
            v = int(value.strip())
            return (v, False) if -(2**31) <= v < 2**31 else (None, True)
        if kind == "dec":
            v = Decimal(value.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            return (v, False) if abs(v) < Decimal("100000000") else (None, True)
    except (ValueError, InvalidOperation):
        return None, True
    return value, False


TYPES = {
    "departments": {"department_id": "int", "department_name": "str"},
    "employees": {"employee_id": "int", "first_name": "str", "last_name": "str", "department_id": "int"},
    "salaries": {"employee_id": "int", "salary": "dec"},
}
REQUIRED = {"departments": ["department_id", "department_name"], "employees": ["employee_id", "first_name", "last_name"], "salaries": ["employee_id", "salary"]}
LIMITS = {"departments": {"department_name": 255}, "employees": {"first_name": 100, "last_name": 100}, "salaries": {}}
KEYS = {"departments": "department_id", "employees": "employee_id", "salaries": "employee_id"}


def python_validate(raw):
    from collections import Counter

    data, blocks = python_import(raw)
    out = {}
    tables = {}
    for f, t, n, fields in data:
        if t not in TYPES:
            continue
        row, bad = {}, False
        for c, kind in TYPES[t].items():
            v, failed = _typed(fields.get(c), kind)
            row[c] = v
            bad = bad or failed
        tables.setdefault((f, t), []).append((row, bad))
    for f, t, n, c in blocks:
        out.setdefault((f, t), (0, 0))
    for (f, t), rows in tables.items():
        key = KEYS[t]
        counts = Counter(r[key] for r, _ in rows if r[key] is not None)
        names = Counter(r["department_name"] for r, _ in rows if t == "departments" and r["department_name"] is not None)
        dept_ids = {r["department_id"] for r, _ in tables.get((f, "departments"), []) if r["department_id"] is not None}
        emp_ids = {r["employee_id"] for r, _ in tables.get((f, "employees"), []) if r["employee_id"] is not None}
        nviol = 0
        for r, bad in rows:
            v = bad or any(r[c] is None for c in REQUIRED[t])
            v = v or any(r[c] is not None and len(r[c].rstrip(" ")) > n for c, n in LIMITS[t].items())
            v = v or (r[key] is not None and counts[r[key]] > 1)
            if t == "departments":
                v = v or (r["department_name"] is not None and names[r["department_name"]] > 1)
            if t == "employees":
                v = v or (r["department_id"] is not None and r["department_id"] not in dept_ids)
            if t == "salaries":
                v = v or (r["employee_id"] is not None and r["employee_id"] not in emp_ids)
            nviol += v
        out[(f, t)] = (len(rows), nviol)
    return [(f, t, n, v) for (f, t), (n, v) in out.items()]


def test_restore_validate_matches_python(spark, lines):
    from rowkeeper.plans.dumps import restore_and_validate

    raw = [tuple(r) for r in lines.select("dump_file", "line_no", "line").collect()]
    got = [tuple(r) for r in restore_and_validate(lines).collect()]
    assert_same_bag(got, python_validate(raw), "restore_validate")
