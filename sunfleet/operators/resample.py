"""Per-plant time buckets: aggregation, dense series and positional clipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunfleet.functions.timecols import MICROS_PER_SECOND, bucket_start, ntz_from_micros, ntz_micros

THREE_HOURS_S = 3 * 3600


def with_bucket(df: DataFrame, width_s: int, offset: Column | int = 0, name: str = "bucket") -> DataFrame:
    """Add the start of each row's ``width_s`` bucket on the plant's clock."""
    return df.withColumn(name, bucket_start(F.col("ts"), width_s, offset))


def bucket_means(
    df: DataFrame, width_s: int, measures: Sequence[str], offset: Column | int = 0
) -> DataFrame:
    """``(site_id, ts = bucket start, n_readings, mean of each measure)``.

    A hash aggregation with map-side partial sums and counts; a hot plant's
    rows are spread over its many buckets.
    """
    bucketed = with_bucket(df, width_s, offset)
    return bucketed.groupBy("site_id", F.col("bucket").alias("ts")).agg(
        F.count(F.lit(1)).alias("n_readings"), *[F.avg(m).alias(m) for m in measures]
    )


def densify(buckets: DataFrame, width_s: int, count_col: str = "n_readings") -> DataFrame:
    """Insert the empty buckets between each plant's first and last one.

    Empty buckets get ``count_col`` 0 and null measures.  Each bucket fills the
    gap up to the next one, so the series is read once and not joined to itself.
    """
    step = F.expr(f"INTERVAL {width_s} SECONDS")
    following = F.lead("ts").over(Window.partitionBy("site_id").orderBy("ts"))
    until = F.coalesce(following - step, F.col("ts"))
    filled = buckets.withColumn("_until", until).withColumn("_at", F.explode(F.sequence("ts", "_until", step)))
    given = {c: F.when(F.col("_at") == F.col("ts"), F.col(c)) for c in buckets.columns if c not in ("site_id", "ts")}
    given[count_col] = F.coalesce(given[count_col], F.lit(0))
    return filled.select("site_id", F.col("_at").alias("ts"), *[value.alias(c) for c, value in given.items()])


def drop_last_buckets(dense: DataFrame, n: int, width_s: int) -> DataFrame:
    """Drop each plant's last ``n`` buckets of a dense series.

    On a dense series the ``n``-th last bucket is ``max − (n − 1) · width``, so
    the plant's last bucket is enough and rows need no numbers.
    """
    last = F.max("ts").over(Window.partitionBy("site_id"))
    last_kept = ntz_from_micros(ntz_micros(last) - n * width_s * MICROS_PER_SECOND)
    return dense.withColumn("_last_kept", last_kept).where(F.col("ts") <= F.col("_last_kept")).drop("_last_kept")
