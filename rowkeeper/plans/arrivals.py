"""How late requests reach the service's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.operators.serial import number_rows
from rowkeeper.session import pin


def with_latest_before(arrivals: DataFrame) -> DataFrame:
    """received_at of each arrival, and latest: the largest received_at of all that arrived before it.

    Arrivals are dealt to ranges of arrival order. Each range is searched by itself; what
    came before a range is one value, so the whole order never meets in one task.
    """
    order = ["arrived_at", "arrival_id"]
    parts = int(arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = pin(arrivals.select(*order, "received_at").repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    before = ranged.groupBy("part").agg(F.max("received_at").alias("top")).select("part", F.max("top").over(earlier(Window.orderBy("part"))).alias("before"))
    within = F.max("received_at").over(earlier(Window.partitionBy("part").orderBy(*order)))
    return ranged.withColumn("within", within).join(F.broadcast(before), "part").select("received_at", F.greatest("within", "before").alias("latest"))


def late_request_share(arrivals: DataFrame) -> DataFrame:
    """Per day of received_at: requests, late ones, their share, and the median, 99th percentile and largest lateness.

    A request is late if one that arrived before it has a later stamp; the distance to the
    latest such stamp, in microseconds, is its lateness. Percentiles are exact: late
    requests are numbered by lateness within their day, without one task per day.
    """
    late_by = (F.col("latest") - F.col("received_at")).cast("interval second").cast("decimal(20,6)") * 1_000_000
    rows = pin(with_latest_before(arrivals).select(
        F.to_date("received_at").alias("day"), F.when(F.col("latest") > F.col("received_at"), late_by.cast("bigint")).alias("late_us")
    ))
    numbered, totals = number_rows(rows.where("late_us is not null"), ["late_us"], within=["day"])
    place = lambda percent: F.max(F.when(F.col("_pos") == F.ceil(F.col("n_rows") * percent / 100), F.col("late_us")))
    lateness = numbered.join(F.broadcast(totals), "day").groupBy("day").agg(
        place(50).alias("p50_late_us"), place(99).alias("p99_late_us"), F.max("late_us").alias("max_late_us")
    )
    counts = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_requests"), F.count("late_us").alias("n_late"))
    return counts.join(lateness, "day", "left").select(
        "day", "n_requests", "n_late", (F.col("n_late") / F.col("n_requests")).alias("late_share"), "p50_late_us", "p99_late_us", "max_late_us"
    )
