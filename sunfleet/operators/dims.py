"""Plant and equipment dimensions: per-plant clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.functions.timecols import utc_offset_seconds

def plant_clocks(sites: DataFrame) -> DataFrame:
    """``(site_id, offset_s, rated_w, feed)``: each plant's fixed UTC offset."""
    return sites.select(
        "site_id", utc_offset_seconds(F.col("tz")).alias("offset_s"), "rated_w", "feed"
    )


def with_plant_offset(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``offset_s`` (0 for plants missing from the register)."""
    clocks = plant_clocks(sites).select("site_id", "offset_s")
    return df.join(clocks, "site_id", "left").withColumn(
        "offset_s", F.coalesce(F.col("offset_s"), F.lit(0).cast("bigint"))
    )
