"""A plain-Python model of the calculator service, used as a brute-force check."""

from __future__ import annotations

import json
import math
import re


class Bad(ValueError):
    pass


def _pairs(items):
    keys = [k for k, _ in items]
    if len(set(keys)) != len(keys):
        raise Bad("repeated key")
    return dict(items)


def _no_constants(name):
    raise Bad(name)


def strict_json(body):
    try:
        return True, json.loads(body, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, TypeError):
        return False, None


def _is_num(x):
    return isinstance(x, (int, float))  # bool is an int


def parse(body):
    ok, v = strict_json(body) if body is not None else (False, None)
    obj = ok and isinstance(v, dict)
    has_keys = obj and "operation" in v and "numbers" in v
    op = v["operation"] if obj and isinstance(v.get("operation"), str) else None
    nums = v["numbers"] if obj and "numbers" in v else None
    numbers = [float(x) for x in nums] if isinstance(nums, list) and all(_is_num(x) for x in nums) else None
    all_int = numbers is not None and all(isinstance(x, int) for x in nums)
    return {"valid_json": ok, "has_keys": has_keys, "operation": op, "numbers": numbers, "all_integers": all_int, "raw": nums}


def fold(op, raw, as_int):
    if op == "add":
        exact = sum(int(x) for x in raw) if as_int else None
        dbl = 0.0
        for x in raw:
            dbl = dbl + float(x)
    else:
        exact = None
        if as_int:
            exact = 1
            for x in raw:
                exact *= int(x)
        dbl = 1.0
        for x in raw:
            dbl = dbl * float(x)
    if exact is not None and len(str(abs(exact))) > 38:
        exact = None
    return exact, dbl


def evaluate(body):
    p = parse(body)
    if not p["has_keys"]:
        return 400, "Invalid input", None, None
    if p["operation"] not in ("add", "multiply"):
        return 400, "Invalid operation", None, None
    if p["numbers"] is None:
        return 500, "Invalid numbers", None, None
    exact, dbl = fold(p["operation"], p["raw"], p["all_integers"])
    return 200, None, (float(exact) if exact is not None else dbl), exact


_JS_SPACE = "\t\x0b\x0c \xa0﻿\n\r  "


def js_number(token):
    t = token.strip(_JS_SPACE)
    t = re.sub(r"^[\s ﻿]+|[\s ﻿]+$", "", t)
    if t == "":
        return 0.0
    try:
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            v = float(t)
        elif re.fullmatch(r"0[xX][0-9a-fA-F]+", t):
            v = float(int(t[2:], 16))
        elif re.fullmatch(r"0[oO][0-7]+", t):
            v = float(int(t[2:], 8))
        elif re.fullmatch(r"0[bB][01]+", t):
            v = float(int(t[2:], 2))
        else:
            return None
    except OverflowError:
        return None
    return None if math.isinf(v) or math.isnan(v) else v


def js_text(x):
    """How a browser prints a double."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "0"
    sign = "-" if x < 0 else ""
    mant, exp = f"{abs(x):e}".split("e")
    r = repr(abs(x))
    if "e" in r:
        m, e = r.split("e")
        digits, n = m.replace(".", ""), int(e) + 1
    else:
        ip, _, fp = r.partition(".")
        if ip != "0":
            digits, n = (ip + fp), len(ip)
        else:
            stripped = fp.lstrip("0")
            digits, n = stripped, -(len(fp) - len(stripped))
    digits = digits.rstrip("0") or "0"
    lead = len(digits) - len(digits.lstrip("0"))
    digits, n = digits[lead:], n - lead
    k = len(digits)
    if k <= n <= 21:
        body = digits + "0" * (n - k)
    elif 0 < n <= 21:
        body = digits[:n] + "." + digits[n:]
    elif -6 < n <= 0:
        body = "0." + "0" * (-n) + digits
    else:
        e = n - 1
        body = digits[0] + ("." + digits[1:] if k > 1 else "") + "e" + ("+" if e >= 0 else "-") + str(abs(e))
    return sign + body


def evaluate_form(op, text):
    nums = [js_number(t) for t in (text or "").split(",")]
    if op not in ("add", "multiply"):
        return 400, "Invalid operation", None
    if any(x is None for x in nums):
        return 500, "Invalid numbers", None
    as_int = all(x == math.floor(x) and abs(x) < 1e21 for x in nums)
    raw = [int(x) for x in nums] if as_int else nums
    exact, dbl = fold(op, raw, as_int)
    return 200, None, (float(exact) if exact is not None else dbl)
