"""Inputs that were once answered wrongly; all invented for these tests."""

import pytest
from pyspark.sql import functions as F
from rowkeeper.operators import integrity, relational

NINES = "9" * 60


def test_exists_where(spark):
    rows = spark.range(3)
    assert [relational.exists_where(rows, F.col("id") == i).first()["found"] for i in (2, 3)] == [True, False]


def test_no_task_gets_the_keys_of_all_rows(spark):
    """Ids compress so well that adaptive execution would merge all partitions of these into one."""
    ids = spark.range(20000).selectExpr("id div 2 as id")
    for found in (integrity.check_primary_key(ids, "t", "id"), integrity.check_unique(ids, "t", "id")):
        rows = found.withColumn("task", F.spark_partition_id()).collect()
        assert len(rows) == 10000 and {r["n_rows"] for r in rows} == {2}
        assert len({r["task"] for r in rows}) > 1
