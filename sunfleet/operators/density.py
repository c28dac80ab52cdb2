"""Gaussian kernel density on a fixed grid, summed in distributed partial sums.

Input is one row per (group, distinct value, count) with the group's grid
and bandwidth attached.  Each Arrow batch adds its values' kernels to the
grid points with NumPy and emits partial sums per grid point; a grouped sum
then completes the density.  No group is ever gathered into one task, and
memory per batch is bounded by the chunk size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType


_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)
_VALUES_PER_CHUNK = 2048
# Bandwidths from a value at which its kernel is 0 in double precision.
_KERNEL_REACH = 39

PARTIAL_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("i", IntegerType()),
        StructField("partial", DoubleType()),
    ]
)


def _partial_sums(points: int):
    grid_index = np.arange(points, dtype=np.float64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for site_id, g in batch.groupby("site_id", sort=False):
                lo = float(g["grid_lo"].iloc[0])
                step = float(g["grid_step"].iloc[0])
                h = float(g["h"].iloc[0])
                x = lo + step * grid_index
                total = np.zeros(points)
                # Neighbouring values reach the same stretch of the grid.
                g = g.sort_values("v")
                values = g["v"].to_numpy(np.float64)
                counts = g["c"].to_numpy(np.float64)
                for start in range(0, len(values), _VALUES_PER_CHUNK):
                    v = values[start : start + _VALUES_PER_CHUNK]
                    c = counts[start : start + _VALUES_PER_CHUNK]
                    first = max(0, int((v[0] - _KERNEL_REACH * h - lo) / step))
                    near = slice(first, int((v[-1] + _KERNEL_REACH * h - lo) / step) + 2)
                    z = (x[near, None] - v[None, :]) / h
                    total[near] += (np.exp(-0.5 * z * z) * c[None, :]).sum(axis=1)
                yield pd.DataFrame(
                    {"site_id": np.int64(site_id), "i": np.arange(points, dtype=np.int32), "partial": total}
                )

    return run


def kde_grid(values: DataFrame, value_col: str, points: int = 1000) -> DataFrame:
    """Per ``site_id``: Gaussian KDE of ``value_col`` on ``points`` grid points.

    Bandwidth ``h = s · n^(−1/5)`` (``s`` the sample deviation); the grid runs
    evenly from ``min − range/2`` to ``max + range/2``.  Groups with fewer than
    two values or all values equal are skipped.  Output ``(site_id, i, x,
    density)``.
    """
    clean = values.where(F.col(value_col).isNotNull()).select("site_id", F.col(value_col).alias("v"))
    params = (
        clean.groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("v").alias("s"),
            F.min("v").alias("vmin"),
            F.max("v").alias("vmax"),
        )
        .where((F.col("n") >= 2) & (F.col("vmax") > F.col("vmin")))
    )
    rng = F.col("vmax") - F.col("vmin")
    params = params.select(
        "site_id",
        "n",
        (F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).alias("h"),
        (F.col("vmin") - rng / 2).alias("grid_lo"),
        (2 * rng / (points - 1)).alias("grid_step"),
    )
    counts = clean.groupBy("site_id", "v").agg(F.count(F.lit(1)).alias("c"))
    work = counts.join(params.select("site_id", "h", "grid_lo", "grid_step"), "site_id")
    partial = work.mapInPandas(_partial_sums(points), PARTIAL_SCHEMA)
    sums = partial.groupBy("site_id", "i").agg(F.sum("partial").alias("_sum"))
    return sums.join(params, "site_id").select(
        "site_id",
        "i",
        (F.col("grid_lo") + F.col("i") * F.col("grid_step")).alias("x"),
        (F.col("_sum") * _INV_SQRT_2PI / (F.col("n") * F.col("h"))).alias("density"),
    )
