"""Structured Streaming jobs over pushed reading messages.

* ``run_reading_stream``: validates messages, quarantines invalid ones and
  keeps the first arriving copy of each ``(site_id, ts)``.  State is an
  aggregation keyed by plant and event time under a watermark of ``L`` on the
  reading time, so state older than ``L`` behind the newest reading is
  dropped, and copies arriving later than that are discarded.
* ``run_performance_stream``: streams the accepted readings into each plant's
  three-hour buckets, emitting a bucket once (append mode) when the newest
  reading time passes its end plus ``L``, then joins the static simulator
  expectation and classifies it.
* ``run_status_stream``: a per-plant status board updated in place.

Readings and the status board are merged into stored tables, which take nothing
from rows that they hold already; the other sinks overwrite one folder per batch id.
So a batch that is replayed after a restart changes nothing: together with the
checkpoint, a restart neither loses nor repeats rows.  Production
runs use a 10-minute processing-time trigger; the query functions run to
completion with ``availableNow`` and read the resulting tables back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType, TimestampNTZType, TimestampType

from sunfleet.functions.timecols import ntz_from_micros, wall_to_instant
from sunfleet.operators.dedupe import best_per_key
from sunfleet.operators.dims import plant_clocks
from sunfleet.operators.resample import THREE_HOURS_S
from sunfleet.plans.performance import classify, expected_from_simulator
from sunfleet.plans.readings import fill_readings
from sunfleet.schemas import MEASURES, READING_COLUMNS, READING_MESSAGES_SCHEMA
from sunfleet.session import job_folder
from sunfleet.sources.messages import parse_messages
from sunfleet.sources.stores import KeyedTable
from sunfleet.sources.tables import read_table, table_path

LATENESS = "3 days"
PRODUCTION_TRIGGER = {"processingTime": "10 minutes"}
COMPLETE_TRIGGER = {"availableNow": True}
# Size of the files that one trigger takes, which bounds what it must hold.
TRIGGER_BYTES = 2**30
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


# The first copy of each reading to arrive, and each plant's line on the status board.
ARRIVALS = KeyedTable(("site_id", "event_time"), ("received_at", "batch_id"), newest=False)
ARRIVAL_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("event_time", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("batch_id", LongType()),
        *[StructField(name, DoubleType()) for name in MEASURES],
        StructField("day", DateType()),
    ]
)
BOARD = KeyedTable(("site_id",), by=None)
BOARD_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("n_messages", LongType()),
        StructField("last_ts", TimestampNTZType()),
        StructField("last_received_at", TimestampType()),
    ]
)


def message_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed message table under ``root`` as a stream, with the explicit schema.

    The table may be one file or a folder of part files.  A trigger takes files up to a
    size, as each merges into the stored table and a table in many files would have it
    read as often.  The stream source only takes a single file by a pattern.
    """
    path = f"{table_path(root, 'reading_messages')[:-1]}[t]"
    return spark.readStream.schema(READING_MESSAGES_SCHEMA).option("maxBytesPerTrigger", TRIGGER_BYTES).parquet(path)


def _event_time(ts: F.Column) -> F.Column:
    """The wall-clock reading time as an instant (read as UTC), for watermarks."""
    return wall_to_instant(ts, F.lit(0))


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def _merger(table: KeyedTable, path: str, session: SparkSession):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, path, session)

    return write


@contextmanager
def state_per_core(spark: SparkSession) -> Iterator[None]:
    """Queries started in this block keep their state in one part per core.

    Every batch writes each part of the state anew, however small, so more parts than
    tasks that run at once only cost time.  A restarted query keeps its number.
    """
    before = spark.conf.get(PARTITIONS_SETTING)
    spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS_SETTING, before)


def run_reading_stream(
    spark: SparkSession, messages: DataFrame, out: str, trigger: dict | None = None
) -> list:
    """Start the validation and first-arrival dedupe queries; returns them."""
    trigger = trigger or PRODUCTION_TRIGGER
    parsed = parse_messages(messages)
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        "site_id", "batch_id", "received_at", "body", "reason"
    )
    first = (
        parsed.where(F.col("reason").isNull())
        .withColumn("event_time", _event_time(F.col("ts")))
        .withWatermark("event_time", LATENESS)
        .groupBy("site_id", "event_time")
        .agg(F.min(F.struct("received_at", "batch_id", *MEASURES)).alias("first"))
        .select("site_id", "event_time", "first.*", F.to_date(ntz_from_micros(F.unix_micros("event_time"))).alias("day"))
    )
    to_quarantine = (
        rejects.writeStream.foreachBatch(_batch_writer(f"{out}/quarantine"))
        .option("checkpointLocation", f"{out}/_checkpoints/quarantine")
        .trigger(**trigger)
    )
    to_accepted = (
        first.writeStream.outputMode("update")
        .foreachBatch(_merger(ARRIVALS, f"{out}/accepted", spark))
        .option("checkpointLocation", f"{out}/_checkpoints/accepted")
        .trigger(**trigger)
    )
    with state_per_core(spark):
        return [to_quarantine.start(), to_accepted.start()]


def accepted_readings(spark: SparkSession, out: str) -> DataFrame:
    """The readings table that the reading stream merges into, one row per plant and time."""
    first = ARRIVALS.read(spark, f"{out}/accepted", ARRIVAL_SCHEMA)
    return fill_readings(first.withColumn("ts", ntz_from_micros(F.unix_micros("event_time"))))


def _await(queries: list) -> None:
    for q in queries:
        q.awaitTermination()


def stream_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed message through validation and first-arrival dedupe."""
    out = job_folder(spark, "stream-readings")
    _await(run_reading_stream(spark, message_stream(spark, root), out, COMPLETE_TRIGGER))
    return accepted_readings(spark, out).select(*READING_COLUMNS)


def _offset_classes(spark: SparkSession, root: str) -> list[int]:
    """Distinct plant offsets modulo three hours (at most a dozen values), plus 0."""
    clocks = plant_clocks(read_table(spark, root, "plant_sites"))
    mods = clocks.select(F.pmod("offset_s", F.lit(THREE_HOURS_S)).alias("m")).where(F.col("m").isNotNull())
    return sorted({0} | {int(r["m"]) for r in mods.distinct().collect()})


def run_performance_stream(
    spark: SparkSession, readings: DataFrame, root: str, out: str, trigger: dict | None = None
) -> list:
    """Start one append-mode bucket query per offset class; returns them.

    Plants whose clocks share an offset modulo three hours share bucket
    boundaries, so each class is a tumbling event-time window with that start
    offset.  A bucket is emitted once the watermark (newest reading − L)
    passes its end.
    """
    trigger = trigger or PRODUCTION_TRIGGER
    clocks = (
        plant_clocks(read_table(spark, root, "plant_sites")).select(
            "site_id", F.pmod("offset_s", F.lit(THREE_HOURS_S)).alias("offset_mod")
        )
    )
    expected = expected_from_simulator(spark, root).select("site_id", "ts", "expected_w")
    located = (
        readings.withColumn("event_time", _event_time(F.col("ts")))
        .join(clocks, "site_id", "left")
        .withColumn("offset_mod", F.coalesce(F.col("offset_mod"), F.lit(0).cast("bigint")))
        .withWatermark("event_time", LATENESS)
    )

    def classifier(offset: int):
        def classify_batch(batch: DataFrame, batch_id: int) -> None:
            joined = batch.join(expected, ["site_id", "ts"])
            classify(joined).select(
                "site_id", "ts", "n_readings", "actual_w", "expected_w", "performance_factor", "performance_class"
            ).write.mode("overwrite").parquet(f"{out}/comparison/offset={offset}/batch={batch_id}")

        return classify_batch

    writers = []
    for offset in _offset_classes(spark, root):
        # The watermark follows the readings of all plants.  A filter that names the time stays
        # behind it, and before the state, which then holds the readings of its class only.
        own = located.where(F.when(F.col("event_time").isNotNull(), F.col("offset_mod")) == offset)
        buckets = (
            # The accepted readings name a reading again when a copy of it arrives.
            own.dropDuplicates(["site_id", "event_time"])
            .groupBy("site_id", F.window("event_time", "3 hours", "3 hours", f"{offset} seconds"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("power_w").alias("actual_w"))
            .select(
                "site_id",
                ntz_from_micros(F.unix_micros(F.col("window.start"))).alias("ts"),
                "n_readings",
                "actual_w",
            )
        )
        writers.append(
            buckets.writeStream.outputMode("append")
            .foreachBatch(classifier(offset))
            .option("checkpointLocation", f"{out}/_checkpoints/offset-{offset}")
            .trigger(**trigger)
        )
    with state_per_core(spark):
        return [writer.start() for writer in writers]


def stream_performance(spark: SparkSession, root: str) -> DataFrame:
    """Three-hour comparison kept current from the stream of accepted readings."""
    stage = job_folder(spark, "stream-performance")
    _await(run_reading_stream(spark, message_stream(spark, root), stage, COMPLETE_TRIGGER))
    accepted = (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .parquet(f"{stage}/accepted")
        .select(
            "site_id",
            ntz_from_micros(F.unix_micros("event_time")).alias("ts"),
            # Accepted readings are zero-filled like the readings table.
            F.coalesce(F.col("power_w"), F.lit(0.0)).alias("power_w"),
        )
    )
    _await(run_performance_stream(spark, accepted, root, stage, COMPLETE_TRIGGER))
    done = spark.read.parquet(f"{stage}/comparison").drop("offset", "batch")
    return best_per_key(
        done, ["site_id", "ts"], [], ["n_readings", "actual_w", "expected_w", "performance_factor", "performance_class"]
    )


def run_status_stream(spark: SparkSession, messages: DataFrame, out: str, trigger: dict | None = None):
    """Per-plant status board (message count, newest reading, last arrival), updated in place."""
    trigger = trigger or PRODUCTION_TRIGGER
    valid = parse_messages(messages).where(F.col("reason").isNull())
    status = valid.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.max("ts").alias("last_ts"),
        F.max("received_at").alias("last_received_at"),
    )

    writer = (
        status.writeStream.outputMode("complete")
        .foreachBatch(_merger(BOARD, f"{out}/board", spark))
        .option("checkpointLocation", f"{out}/_checkpoints/status")
        .trigger(**trigger)
    )
    with state_per_core(spark):
        return writer.start()


def stream_plant_status(spark: SparkSession, root: str) -> DataFrame:
    """The status board after every landed message has streamed in."""
    out = job_folder(spark, "stream-status")
    run_status_stream(spark, message_stream(spark, root), out, COMPLETE_TRIGGER).awaitTermination()
    return BOARD.read(spark, f"{out}/board", BOARD_SCHEMA)
