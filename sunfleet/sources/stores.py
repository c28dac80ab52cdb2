"""Keyed Parquet tables that loads are merged into.

A table is a folder of numbered parts.  A load adds one part with the rows that
replace a current one or have a new key, so loading the same rows again, or older ones,
adds none.  Now and then a part with all current rows takes the place of those before
it.  A part is marked as complete once it has been written in full; readers skip all
others, so they never see half a load, and a load that was stopped can be run again.
One job at a time may load a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sunfleet.operators.dedupe import best_per_key
from sunfleet.session import job_folder

# Number of the load that a row came with.
LOAD = "load"

MARK = "_SUCCESS"

# End of the names of parts that hold all current rows.
WHOLE = "-whole"


def staged(df: DataFrame, name: str, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, in ``session`` if given, so it is computed once."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)


def _hadoop(spark: SparkSession, path: str) -> tuple:
    """A path and the file system that it is on."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def complete_parts(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` that are marked as complete, in order."""
    pattern, files = _hadoop(spark, f"{path}/*/{MARK}")
    return sorted(mark.getPath().getParent().getName() for mark in files.globStatus(pattern) or [])


@dataclass(frozen=True)
class KeyedTable:
    """How a stored table is keyed and which of two rows with equal ``keys`` stays.

    The row with the greatest ``order`` stays, or the least without ``newest``; in a
    table without an order the later load.  Parts are divided by the column ``by``, which
    must depend on the keys alone.  After ``merge_parts`` loads the current rows are
    written anew.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = ()
    newest: bool = True
    by: str | None = "day"
    merge_parts: int = 16

    def parts(self, spark: SparkSession, path: str, before: str | None = None) -> list[str]:
        """The parts that make up the table, or did before one was added: the last whole one and the loads after it."""
        names = [name for name in complete_parts(spark, path) if before is None or name < before]
        whole = [i for i, name in enumerate(names) if name.endswith(WHOLE)]
        return names[whole[-1] :] if whole else names

    def superseded(self, spark: SparkSession, path: str) -> list[str]:
        """Folders that new readers don't need any more, for a clean-up job to delete."""
        current = self.parts(spark, path)
        return [f"{path}/{name}" for name in complete_parts(spark, path) if name not in current]

    def history(
        self, spark: SparkSession, path: str, schema: StructType, parts: Sequence[str], only: list | None = None
    ) -> DataFrame:
        """All rows of some parts; ``only`` names the values of ``by`` to read."""
        full = StructType([*schema.fields, StructField(LOAD, LongType())])
        if not parts:
            # Spark leaves out steps over rows that a filter rules out altogether.
            return spark.createDataFrame([], full).where(F.lit(False))
        files = spark.read.schema(full).option("basePath", path).parquet(*[f"{path}/{name}" for name in parts])
        rows = files.select(*full.names)
        return rows if only is None else rows.where(F.col(self.by).isin(only))

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        parts: Sequence[str] | None = None,
        only: list | None = None,
    ) -> DataFrame:
        """The current row of every key, or that of the time when the table had the given ``parts``."""
        parts = self.parts(spark, path) if parts is None else parts
        rows = self.history(spark, path, schema, parts, only)
        # A part holds each key once, and every row that was added replaced all before it.
        if len(parts) < 2:
            return rows.select(*schema.names)
        return best_per_key(rows, self.keys, [LOAD], [c for c in schema.names if c not in self.keys]).select(*schema.names)

    def merge(self, rows: DataFrame, path: str, session: SparkSession | None = None) -> None:
        """Load ``rows`` into the table at ``path``, made if missing.

        They are compared with the stored rows of the same values of ``by`` only.  Batches of
        a stream need a ``session`` of their own for it: in the stream's, Spark doesn't adapt
        its plans, and every task would write a file for each value of ``by``.
        """
        spark, schema = session or rows.sparkSession, rows.schema
        values = [c for c in schema.names if c not in self.keys]
        ranked = [*self.order, *[c for c in values if c not in self.order]]
        parts = self.parts(spark, path)
        # The rows of a first load are used once.
        fresh = staged(rows, "load", spark) if parts or session else rows
        # As many values as there are days, say, in the rows loaded.
        only = [row[0] for row in fresh.select(self.by).distinct().collect()] if self.by and parts else None
        stored = self.read(spark, path, schema, parts, None if only and None in only else only)
        packed = F.struct(*ranked)
        both = fresh.select(*self.keys, packed.alias("fresh"), F.lit(None).cast(_struct(schema, ranked)).alias("old")).union(
            stored.select(*self.keys, F.lit(None).cast(_struct(schema, ranked)), packed)
        )
        best = (F.max if self.newest else F.min)("fresh")
        pairs = both.groupBy(*self.keys).agg(best.alias("fresh"), F.max("old").alias("old")).where("fresh is not null")
        if self.order:
            wins = F.col("fresh") > F.col("old") if self.newest else F.col("fresh") < F.col("old")
        else:
            wins = ~F.col("fresh").eqNullSafe(F.col("old"))
        number = _number(parts[-1]) + 1 if parts else 1
        added = pairs.where(F.col("old").isNull() | wins).select(
            *[F.col(c) if c in self.keys else F.col("fresh")[c].alias(c) for c in schema.names],
            F.lit(number).cast("long").alias(LOAD),
        )
        self._write(added, path, number, "")
        if len(parts) >= self.merge_parts:
            self.merge_all(spark, path, schema)

    def merge_all(self, spark: SparkSession, path: str, schema: StructType) -> None:
        """Write the current rows as one whole part, from which readers start from then on."""
        parts = self.parts(spark, path)
        if parts:
            number = _number(parts[-1]) + 1
            rows = self.read(spark, path, schema, parts).withColumn(LOAD, F.lit(number).cast("long"))
            self._write(rows, path, number, WHOLE)

    def _write(self, rows: DataFrame, path: str, number: int, kind: str) -> None:
        part = f"{path}/part=n{number:08d}-{uuid.uuid4().hex[:8]}{kind}"
        if self.by:
            # Spark evens out the files: small values of ``by`` share a task, large ones are split.
            writer = rows.hint("rebalance", self.by).write.partitionBy(self.by)
        else:
            writer = rows.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(part)
        written, files = _hadoop(rows.sparkSession, part)
        if rows.sparkSession.read.schema(rows.schema).parquet(part).isEmpty():
            files.delete(written, True)
        else:
            files.create(_hadoop(rows.sparkSession, f"{part}/{MARK}")[0]).close()


def _number(part: str) -> int:
    return int(part.removeprefix("part=n").split("-")[0])


def _struct(schema: StructType, names: Sequence[str]) -> StructType:
    return StructType([schema[name] for name in names])
