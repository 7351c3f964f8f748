"""Rounding errors against exact fractions."""

import json
import math
from fractions import Fraction

from rowkeeper.functions.rounding import rounding_errors, true_result
from rowkeeper.plans import jobs
from tests import calcmodel
from tests.bags import assert_same_bag


def expected(rows):
    for r in rows:
        status, _, result, exact = calcmodel.evaluate(r["body"])
        if status != 200 or exact is not None:
            continue
        request = json.loads(r["body"], parse_float=lambda t: (t,))
        near = [float(n[0] if isinstance(n, tuple) else n) for n in request["numbers"]]
        if all(isinstance(n, int) for n in request["numbers"]) or any(map(math.isinf, near)):
            continue
        numbers = [Fraction(n[0] if isinstance(n, tuple) else n) for n in request["numbers"]]
        if any(n and not f for n, f in zip(numbers, near, strict=True)):
            continue
        truth = sum(numbers) if request["operation"] == "add" else math.prod(numbers)
        try:
            truth = float(truth)
        except OverflowError:
            truth = math.copysign(math.inf, truth)
        if result != truth:
            yield r["request_id"], request["operation"], result, truth


def test_logged_requests(spark, sf_dir):
    got = jobs.rounding_errors_job(spark, sf_dir).collect()
    want = list(expected(r.asDict() for r in jobs._requests(spark, sf_dir).collect()))
    assert len(want) > 10
    assert sorted(map(tuple, got)) == sorted(want)


def test_odd_numbers(spark):
    """Made-up requests."""
    lists = [
        ("add", "[0.1, 0.2]"), ("add", "[0.1, 0.2, true]"), ("add", "[1, 2]"), ("add", "[1e308, 1e308, -1e308]"), ("multiply", "[1e308, 10.0, 0]"),
        ("multiply", "[1e-200, 1e-200]"), ("add", "[1e999, 0.1, 0.2]"), ("multiply", "[1e-999, 3]"), ("add", "[0e999999999, 0.1, 0.2]"),
        ("add", "[1e16, 1, 1.0]"), ("multiply", "[-0.0, 5]"), ("add", "[]"), ("multiply", "[1e200, -1e200, 1e-300]"), ("add", "[0." + "1" * 5000 + ", 0.2]"),
    ]
    rows = [(i, f'{{"operation": "{op}", "numbers": {numbers}}}') for i, (op, numbers) in enumerate(lists)]
    got = rounding_errors(spark.createDataFrame(rows, "request_id bigint, body string")).collect()
    found = {r.request_id: r.true_result for r in got}
    assert found[0] == 0.3
    assert found[3] == 1e308 and found[4] == 0.0 and found[8] == 0.3 and found[9] == 1e16 + 2 and found[12] == -1e100
    assert not {2, 5, 6, 7, 10, 11} & set(found)
    assert_same_bag([(true_result("multiply", ["1.5", True, "2"]),)], [(3.0,)])
