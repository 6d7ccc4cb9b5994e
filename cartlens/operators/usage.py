"""Warehouse usage logs: recent successful runs and credits per compute resource.

The reporting time ``as_of`` is explicit; by default it is the latest start time in the log,
taken as a scalar subquery so the whole report stays one lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_of(log: DataFrame, as_of: dt.datetime | None) -> Column:
    if as_of is None:
        return log.agg(F.max("start_time")).scalar()
    return F.lit(as_of).cast("timestamp")


def recent_successful_runs(run_log: DataFrame, as_of: dt.datetime | None = None,
                           hours: int = 1, n: int = 10) -> DataFrame:
    """The ``n`` latest successful runs started in ``[as_of - hours, as_of]``."""
    end = _as_of(run_log, as_of)
    start = F.timestamp_add("HOUR", F.lit(-hours), end)
    runs = run_log.where((F.col("status") == "SUCCESS") & F.col("start_time").between(start, end))
    return runs.orderBy(F.col("start_time").desc(), F.col("run_id").asc()).limit(n).select(
        "run_id", "query_text",
        F.col("status").alias("execution_status"),
        (F.col("elapsed_ms") / 1000).alias("duree_secondes"),
        (F.col("bytes_scanned") / 1e6).alias("mb_scannes"),
        "credits",
    )


def usage_by_resource(metering: DataFrame, as_of: dt.datetime | None = None,
                      days: int = 7) -> DataFrame:
    """Per resource: summed total, compute and services credits in ``[as_of - days, as_of]``."""
    end = _as_of(metering, as_of)
    start = F.timestamp_add("DAY", F.lit(-days), end)
    window = metering.where(F.col("start_time").between(start, end))
    return window.groupBy("resource").agg(
        F.sum("credits").alias("total_credits"),
        F.sum("credits_compute").alias("credits_compute"),
        F.sum("credits_services").alias("credits_services"),
    ).orderBy(F.col("total_credits").desc_nulls_last(), "resource")
