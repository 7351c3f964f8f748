"""Compare database dumps with the live databases they were taken of."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.sources import dump

#: Columns of each table, its key first, with the type their values compare by.
COMPARED = {
    "departments": {"department_id": "bigint", "department_name": "string"},
    "employees": {"employee_id": "bigint", "first_name": "string", "last_name": "string", "department_id": "bigint"},
    "salaries": {"employee_id": "bigint", "salary": "decimal"},
}


#: Sign, whole digits and digits after the point of a number in plain notation, without zeros that don't count.
PLAIN_NUMBER = r"^\s*([+-]?)0*(\d*?)(?:\.(\d*?)0*)?\s*$"


def _number(text: Column) -> Column:
    """One text for all plain spellings of a number, however many digits it has: 070.50 and 70.5 both give 70.5."""
    sign, whole, rest = (F.regexp_extract(text, PLAIN_NUMBER, i) for i in (1, 2, 3))
    digits = F.concat(F.when(whole == "", "0").otherwise(whole), F.when(rest == "", "").otherwise(F.concat(F.lit("."), rest)))
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"), F.when((sign == "-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits))


def _plain(value: Column, kind: str) -> Column:
    """One text for all spellings of a value; text that isn't of its kind stays as written and so equals no live value."""
    text = value.cast("string")
    if kind == "string":
        return text
    if kind == "decimal":
        return F.coalesce(_number(text), _number(text.try_cast("decimal(38,12)").cast("string")), text)  # the second reads exponents
    return F.coalesce(value.try_cast(kind).cast("string"), text)


def dump_store_diff(lines: DataFrame, live: Mapping[str, DataFrame]) -> DataFrame:
    """(dump_file, table_name, key, difference) for each key whose rows in the dump and the live table differ.

    live has the tables of COMPARED with a column dump_file. difference is dump_only,
    live_only or changed. Rows compare as sets, NULL equals NULL, and an unreadable id is a
    key as written.
    """
    decoded = dump.dump_import(lines)
    sides = None
    for table, columns in COMPARED.items():
        of_dump = decoded.where(F.col("table_name") == table).select(
            "dump_file", F.array(*[_plain(F.col("fields")[c], kind) for c, kind in columns.items()]).alias("row"), F.lit(True).alias("dumped")
        )
        of_live = live[table].select("dump_file", F.array(*[_plain(F.col(c), kind) for c, kind in columns.items()]).alias("row"), F.lit(False).alias("dumped"))
        both = of_dump.unionByName(of_live).withColumn("table_name", F.lit(table))
        sides = both if sides is None else sides.unionByName(both)
    rows = sides.groupBy("dump_file", "table_name", "row").agg(F.max("dumped").alias("in_dump"), F.min("dumped").alias("not_live"))
    keys = rows.groupBy("dump_file", "table_name", F.col("row")[0].alias("key")).agg(
        F.max("in_dump").alias("dumped"), F.max(~F.col("not_live")).alias("live"), F.min(F.col("in_dump") & ~F.col("not_live")).alias("same")
    )
    difference = F.when(~F.col("live"), "dump_only").when(~F.col("dumped"), "live_only").otherwise("changed")
    return keys.where(~F.col("same")).select("dump_file", "table_name", "key", difference.alias("difference"))
