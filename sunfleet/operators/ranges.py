"""Join rows to the readings that fall in their stretch of time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.functions.timecols import MICROS_PER_SECOND, ntz_micros


def readings_within(steps: DataFrame, readings: DataFrame, before_s: int, after_s: int, closed: bool = True) -> DataFrame:
    """Each row of ``steps (site_id, ts)`` with every reading from ``before_s`` before to ``after_s`` after its ``ts``.

    Both ends count, the later one only if ``closed``.  Time is cut into cells as long
    as the stretch, so a stretch touches two of them and the join is on plant and
    cell.  The reading's own time is ``read_ts``.
    """
    cell = (before_s + after_s) * MICROS_PER_SECOND
    at = ntz_micros(F.col("ts"))
    low, high = at - before_s * MICROS_PER_SECOND, at + after_s * MICROS_PER_SECOND - (0 if closed else 1)
    spans = steps.withColumns({"_low": low, "_high": high})
    cells = F.sequence(F.floor(F.col("_low") / cell), F.floor(F.col("_high") / cell))
    spans = spans.withColumn("_cell", F.explode(cells))
    located = readings.withColumnRenamed("ts", "read_ts").withColumn("_at", ntz_micros(F.col("read_ts")))
    located = located.withColumn("_cell", F.floor(F.col("_at") / cell))
    inside = F.col("_at").between(F.col("_low"), F.col("_high"))
    return spans.join(located, ["site_id", "_cell"]).where(inside).drop("_cell", "_low", "_high", "_at")


def first_and_last(readings: DataFrame, length_s: int) -> DataFrame:
    """The first and last reading ``(site_id, ts)`` of each plant in every cell of ``length_s``.

    They tell whether a stretch of that length has any reading: it covers the end of
    one cell and the start of the next, or one whole cell.
    """
    cell = F.floor(ntz_micros(F.col("ts")) / (length_s * MICROS_PER_SECOND))
    ends = readings.groupBy("site_id", cell.alias("_cell")).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return ends.select("site_id", F.explode(F.array("_first", "_last")).alias("ts"))
