"""Read the fleet's landed Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under ``root``, read with its explicit schema.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    select and filter freely.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def spread_for_cpu(df: DataFrame, key: str) -> DataFrame:
    """Deal the rows of a CPU-heavy input evenly over tasks by a hash of ``key``.

    Raw tables arrive in files of any layout, often one large row group, which one
    task would parse alone.  ``key`` must differ between rows, so that neither a
    plant nor a batch weighs on one task.
    """
    return df.repartition(F.xxhash64(key))
