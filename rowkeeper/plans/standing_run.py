"""The standing run over one lasting target: load the database once, save its reports, back it up."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.plans import reports
from rowkeeper.plans.loading import incremental_load
from rowkeeper.sources import dump, fs, snapshot
from rowkeeper.sources.store import BatchStore
from rowkeeper.spec import COMPANY

LOG = {
    "total_employees": "bigint", "department_name": "string", "min_salary": "decimal(10,2)", "max_salary": "decimal(10,2)",
    "first_name": "string", "last_name": "string",
}
REPORTS = ("total_employees", "salary_range_by_department", "employees_in_department")


def run(spark: SparkSession, batches: Mapping[str, DataFrame], target: str, name: str) -> None:
    """Load ``batches`` into ``target`` unless a complete database is there, then replace its reports and its dump.

    The mark of a complete load is written last, so a load that stopped is
    taken up where it stopped.  Reports and dump come from the stored tables.
    """
    store = BatchStore(spark, f"{target}/store")
    if not fs.exists(spark, f"{target}/_loaded"):
        incremental_load(spark, batches, store.root)
        fs.write_text(spark, f"{target}/_loaded", "")
    tables = store.tables()
    reports.report_bundle(tables["departments"], tables["employees"], tables["salaries"], name, f"{target}/log")
    backup = f"{target}/dump/run-{uuid.uuid4().hex}"
    dump.write_backup(spark, tables, COMPANY, snapshot.counters_of(tables, COMPANY), backup)
    reports.publish(spark, f"{target}/dump", backup)


def read_log(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the current reports under one heading each; columns that a report lacks are NULL."""
    log = spark.createDataFrame([], "report_name string, " + ", ".join(f"{c} {kind}" for c, kind in LOG.items()))
    for report in REPORTS:
        if reports.has_report(spark, f"{target}/log/{report}"):
            rows = reports.read_current_report(spark, f"{target}/log/{report}")
            log = log.unionByName(rows.select(F.lit(report).alias("report_name"), *[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in LOG.items()]))
    return log


def current_dump(spark: SparkSession, target: str) -> DataFrame:
    """The lines of the latest backup."""
    return dump.read_dump_text(spark, reports.current_version(spark, f"{target}/dump"), as_one=True)
