"""Declared table schemas and rules.

A ``TableSpec`` says what a stored table looks like and which rules its rows
obey.  Spark's Parquet tables cannot enforce keys or NOT NULL, so the rules
live here and are checked by DataFrame queries (see ``operators.integrity``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    """``column`` refers to ``parent.parent_column``; NULL references pass."""

    column: str
    parent: str
    parent_column: str
    on_delete: str  # "set_null" or "cascade"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    serial: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


DEPARTMENTS = TableSpec(
    name="departments",
    schema=T.StructType([
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department_name", T.StringType()),
    ]),
    key="department_id",
    not_null=("department_id", "department_name"),
    max_length={"department_name": 255},
    unique=("department_name",),
    serial="department_id",
)

EMPLOYEES = TableSpec(
    name="employees",
    schema=T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("department_id", T.IntegerType()),
    ]),
    key="employee_id",
    not_null=("employee_id", "first_name", "last_name"),
    max_length={"first_name": 100, "last_name": 100},
    foreign_keys=(ForeignKey("department_id", "departments", "department_id", "set_null"),),
    serial="employee_id",
)

SALARIES = TableSpec(
    name="salaries",
    schema=T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("salary", T.DecimalType(10, 2)),
    ]),
    key="employee_id",
    not_null=("employee_id", "salary"),
    decimals={"salary": (10, 2)},
    foreign_keys=(ForeignKey("employee_id", "employees", "employee_id", "cascade"),),
)

COMPANY = {s.name: s for s in (DEPARTMENTS, EMPLOYEES, SALARIES)}
"""The staff database: departments, employees and salaries, parents first."""

LOAD_ORDER = ("departments", "employees", "salaries")

# Batch files carry the load batch and the amount as sent, before conforming.
BATCH_SCHEMAS = {
    "departments": T.StructType([
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]),
    "employees": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("department_id", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]),
    "salaries": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("salary", T.DecimalType(12, 3)),
        T.StructField("batch_id", T.LongType()),
    ]),
}
