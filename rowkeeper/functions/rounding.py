"""Answers of the calculator that are off by rounding, with the right ones."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rowkeeper.functions.calculator import evaluate, parse_requests


def true_result(operation: str, numbers: Iterable[str | bool]) -> float | None:
    """The double nearest to the sum or product of numbers as written in decimal; infinite beyond the range of doubles.

    None if a number is infinite as a double, or zero as a double but not as written.
    """
    terms: list[tuple[int, int]] = []  # a whole number and a power of ten
    for number in numbers:
        near = float(number)
        if math.isinf(near) or near == 0 and any(c in "123456789" for c in str(number).lower().split("e")[0]):
            return None
        if near == 0:
            terms.append((0, 0))
            continue
        sign, digits, power = Decimal(number).as_tuple()
        terms.append((int(Decimal((sign, digits, 0))), power))
    if operation == "add":
        least = min((p for n, p in terms if n), default=0)
        whole, power = sum(n * 10 ** (p - least) for n, p in terms if n), least
    else:
        whole, power = math.prod(n for n, _ in terms), sum(p for _, p in terms)
    if not whole:
        return 0.0
    try:
        return whole * 10**power / 1 if power >= 0 else whole / 10**-power  # dividing integers rounds once
    except OverflowError:
        return math.copysign(math.inf, whole)


@F.pandas_udf(DoubleType())
def _true_results(operation: pd.Series, body: pd.Series) -> pd.Series:
    numbers = (json.loads(b, parse_float=str, parse_int=str)["numbers"] for b in body)
    return pd.Series([true_result(o, n) for o, n in zip(operation, numbers, strict=True)], dtype="float64")


def rounding_errors(requests: DataFrame, body: str = "body", key: str = "request_id") -> DataFrame:
    """Answered requests with a fraction or exponent among their numbers whose result isn't the double nearest to the truth.

    Only those requests reach Python, which has integers of any length.
    """
    answered = evaluate(parse_requests(requests, body)).where("status = 200 and not all_integers")
    checked = answered.select(key, "operation", "result", _true_results("operation", body).alias("true_result"))
    return checked.where(F.col("true_result").isNotNull() & ~F.isnan("true_result") & (F.col("result") != F.col("true_result")))
