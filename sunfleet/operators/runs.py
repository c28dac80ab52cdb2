"""Runs of consecutive rows (gaps and islands) per plant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunfleet.functions.timecols import MICROS_PER_SECOND, ntz_micros


def consecutive_buckets(
    df: DataFrame, width_s: int, partition: Sequence[str] = ("site_id",), ts: str = "ts"
) -> DataFrame:
    """Add ``run_id``: rows of a partition whose buckets follow each other
    ``width_s`` apart share one id.

    Island trick: bucket index minus row number is constant along a run, so a
    run is found with one ordered window and no self-join.
    """
    idx = F.floor(ntz_micros(F.col(ts)) / (width_s * MICROS_PER_SECOND)).cast("bigint")
    w = Window.partitionBy(*partition).orderBy(ts)
    return df.withColumn("run_id", idx - F.row_number().over(w))


def equal_value_runs(
    df: DataFrame, partition: Sequence[str], order: str, value: str
) -> DataFrame:
    """Add ``run_id``: maximal stretches of consecutive rows with equal ``value``.

    A new run starts where the value differs from the previous row's; the
    running count of starts numbers the runs.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    start = F.when(
        F.lag(value).over(w).isNull() | (F.lag(value).over(w) != F.col(value)), 1
    ).otherwise(0)
    return df.withColumn("_start", start).withColumn(
        "run_id", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_start")
