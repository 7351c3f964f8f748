"""A plain-Python, batch-by-batch model of the staff loads, used as a brute-force check."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal


def _tlen(s):
    return len(s.rstrip(" "))


def _fit(s, n):
    return s[:n] if s is not None and _tlen(s) <= n else s


def _round(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def simulate(deps, emps, sals, interleaved=True, drop_orphans=True):
    """deps/emps/sals: lists of dict rows with batch_id. Returns stored tables and decisions."""
    stored = {"departments": [], "employees": [], "salaries": []}
    dep_batch, emp_batch = {}, {}
    decisions = []
    reasons = []
    batches = sorted({r["batch_id"] for r in deps + emps + sals})

    def dept_step(b):
        rows = [dict(r, department_name=_fit(r["department_name"], 255)) for r in deps if r["batch_id"] == b]
        if not rows:
            return
        ids = {r["department_id"] for r in stored["departments"]}
        names = {r["department_name"] for r in stored["departments"]}
        broke = {}
        ids_b = [r["department_id"] for r in rows if r["department_id"] is not None]
        names_b = [r["department_name"] for r in rows if r["department_name"] is not None]
        for r, raw in zip(rows, [r for r in deps if r["batch_id"] == b]):
            i, n = r["department_id"], r["department_name"]
            if i is None or n is None:
                broke.setdefault("not_null", []).append(i)
            if raw["department_name"] is not None and _tlen(raw["department_name"]) > 255:
                broke.setdefault("length", []).append(i)
            if i is not None and (ids_b.count(i) > 1 or i in ids):
                broke.setdefault("primary_key", []).append(i)
            if n is not None and (names_b.count(n) > 1 or n in names):
                broke.setdefault("unique", []).append(n)
        ok = not broke
        if ok:
            for r in rows:
                stored["departments"].append({"department_id": r["department_id"], "department_name": r["department_name"]})
                dep_batch[r["department_id"]] = b
        decisions.append(("departments", b, len(rows), len(rows), ok))
        reasons.extend(("departments", b, k, v) for k, v in broke.items())

    def emp_step(b, parent_ok):
        raws = [r for r in emps if r["batch_id"] == b]
        if not raws:
            return
        ids = {r["employee_id"] for r in stored["employees"]}
        ids_b = [r["employee_id"] for r in raws if r["employee_id"] is not None]
        broke = {}
        for r in raws:
            i = r["employee_id"]
            if i is None or r["first_name"] is None or r["last_name"] is None:
                broke.setdefault("not_null", []).append(i)
            if any(r[c] is not None and _tlen(r[c]) > 100 for c in ("first_name", "last_name")):
                broke.setdefault("length", []).append(i)
            if i is not None and (ids_b.count(i) > 1 or i in ids):
                broke.setdefault("primary_key", []).append(i)
            if r["department_id"] is not None and not parent_ok(r["department_id"], b):
                broke.setdefault("foreign_key", []).append(i)
        ok = not broke
        if ok:
            for r in raws:
                stored["employees"].append({"employee_id": r["employee_id"], "first_name": _fit(r["first_name"], 100),
                                            "last_name": _fit(r["last_name"], 100), "department_id": r["department_id"]})
                emp_batch[r["employee_id"]] = b
        decisions.append(("employees", b, len(raws), len(raws), ok))
        reasons.extend(("employees", b, k, v) for k, v in broke.items())

    def sal_step(b, parent_ok):
        raws = [r for r in sals if r["batch_id"] == b]
        if not raws:
            return
        if drop_orphans:
            kept = [r for r in raws if r["employee_id"] is not None and parent_ok(r["employee_id"], b)]
        else:
            kept = raws
        ids = {r["employee_id"] for r in stored["salaries"]}
        ids_b = [r["employee_id"] for r in kept if r["employee_id"] is not None]
        broke = {}
        for r in kept:
            i = r["employee_id"]
            if i is None or r["salary"] is None:
                broke.setdefault("not_null", []).append(i)
            if r["salary"] is not None and abs(_round(r["salary"])) >= 100000000:
                broke.setdefault("numeric", []).append(i)
            if i is not None and (ids_b.count(i) > 1 or i in ids):
                broke.setdefault("primary_key", []).append(i)
            if not drop_orphans and i is not None and not parent_ok(i, b):
                broke.setdefault("foreign_key", []).append(i)
        ok = not broke
        if ok:
            for r in kept:
                stored["salaries"].append({"employee_id": r["employee_id"], "salary": _round(r["salary"])})
        decisions.append(("salaries", b, len(raws), len(kept), ok))
        reasons.extend(("salaries", b, k, v) for k, v in broke.items())

    if interleaved:
        for b in batches:
            dept_step(b)
            emp_step(b, lambda d, bb: d in dep_batch and dep_batch[d] <= bb)
            sal_step(b, lambda e, bb: e in emp_batch and emp_batch[e] <= bb)
    else:
        for b in batches:
            dept_step(b)
        for b in batches:
            emp_step(b, lambda d, bb: d in dep_batch)
        for b in batches:
            sal_step(b, lambda e, bb: e in emp_batch)
    return stored, decisions, reasons
