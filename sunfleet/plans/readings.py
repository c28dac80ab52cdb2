"""Readings: page-fed and pushed readings cleaned into one fleet table.

Both feeds are parsed where they are scanned (no shuffle), then every
repeat across pages, batches and feeds is resolved in ONE aggregation on
``(site_id, ts)`` that picks the winner by an ordering key:

* pages: latest ``fetched_at``, then highest ``page_id``;
* messages: latest ``received_at``, then highest ``batch_id``;
* across feeds: the plant's own feed (``plant_sites.feed``) wins; plants
  missing from the register take the pushed row.

The result does not depend on the order in which pages and batches arrive.

Analyses parse the landed pages and messages, unless the session names a store of
loaded readings in ``spark.sunfleet.store``; they then start from what it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StructField, StructType, TimestampNTZType, TimestampType,
)

from sunfleet.functions.numeric import nan_to_null
from sunfleet.operators.dedupe import best_per_key
from sunfleet.schemas import MEASURES, READING_COLUMNS
from sunfleet.session import job_folder
from sunfleet.sources.messages import message_rejects as _message_rejects
from sunfleet.sources.messages import valid_message_rows
from sunfleet.sources.pages import (
    explode_rows,
    page_reason,
    parsed_page_rows,
    table_rows,
    typed_cells,
)
from sunfleet.sources.stores import KeyedTable
from sunfleet.sources.tables import read_table


PAGE_COLUMNS = ["page_id", "site_id", "day", "fetched_at", "http_status", "html"]

STORE_SETTING = "spark.sunfleet.store"
# Folder of readings that an analysis has parsed for its own steps.
PARSED_SETTING = "spark.sunfleet.parsed"

# The stored readings: the winning version of each, with what it won by.
READINGS = KeyedTable(("site_id", "ts"), ("preferred", "arrived_at", "seq"))
VERSION_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("preferred", IntegerType()),
        StructField("arrived_at", TimestampType()),
        StructField("seq", LongType()),
        *[StructField(name, DoubleType()) for name in MEASURES],
        StructField("day", DateType()),
    ]
)

PARSED_SCHEMA = StructType([VERSION_SCHEMA[name] for name in ("site_id", "ts", *MEASURES)])


def fill_readings(df: DataFrame, *more: str) -> DataFrame:
    """Missing measures → 0, then ``net_export_kwh = energy − energy used``; columns named in ``more`` stay."""
    filled = df.na.fill(0.0, subset=MEASURES)
    return filled.withColumn(
        "net_export_kwh", F.col("energy_kwh") - F.col("energy_used_kwh")
    ).select(*READING_COLUMNS, *more)


def page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed page rows before repeat removal."""
    rows = parsed_page_rows(read_table(spark, root, "daily_pages"))
    return rows.where(F.col("ts").isNotNull())


def message_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed message rows before repeat removal."""
    return valid_message_rows(read_table(spark, root, "reading_messages"))


def page_readings_unfilled(spark: SparkSession, root: str) -> DataFrame:
    rows = page_rows(spark, root)
    return best_per_key(rows, ["site_id", "ts"], ["fetched_at", "page_id"], MEASURES)


def page_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed five-minute readings from landed monitoring pages, one per plant and time."""
    return fill_readings(page_readings_unfilled(spark, root))


def page_faults(tabled: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Pages and table rows of :func:`table_rows` that yield no readings, with the reason.

    ``typed`` are the typed rows of the pages with status 200, from callers that have stored them.
    """
    page_level = tabled.select(
        "page_id",
        "site_id",
        "day",
        F.lit(None).cast("int").alias("row_no"),
        page_reason(F.col("http_status"), F.col("has_table"), F.col("rows")).alias("reason"),
    ).where(F.col("reason").isNotNull())
    if typed is None:
        typed = typed_cells(explode_rows(tabled.where(F.col("http_status") == 200).drop("http_status")))
    bad_rows = typed.where(F.col("ts").isNull()).select(
        "page_id", "site_id", "day", "row_no", F.lit("bad_time").alias("reason")
    )
    return page_level.unionByName(bad_rows)


def page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of landed pages and table rows that yield no readings.

    Page-level reasons ('http_status', 'no_table', 'no_rows') have a null
    ``row_no``; rows with an invalid date or clock are 'bad_time' with their
    1-based position among the page's non-empty rows.
    """
    return page_faults(table_rows(read_table(spark, root, "daily_pages").select(*PAGE_COLUMNS)))


def message_readings_unfilled(spark: SparkSession, root: str) -> DataFrame:
    rows = message_rows(spark, root)
    return best_per_key(rows, ["site_id", "ts"], ["received_at", "batch_id"], MEASURES)


def message_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings from pushed JSON messages, latest received copy per plant and time."""
    return fill_readings(message_readings_unfilled(spark, root))


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Pushed messages that fail validation, with the reason, repeats kept."""
    return _message_rejects(read_table(spark, root, "reading_messages"))


def first_arrival_readings(spark: SparkSession, root: str) -> DataFrame:
    """Pushed readings keeping the first received copy of each plant and time."""
    rows = message_rows(spark, root)
    best = best_per_key(rows, ["site_id", "ts"], ["received_at", "batch_id"], MEASURES, newest=False)
    return fill_readings(best)


def merge_feeds(page_rows: DataFrame, message_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """The winning row per (site_id, ts) across both feeds, with what it won by.

    ``preferred`` tells whether it came by the plant's own feed, ``arrived_at``
    and ``seq`` when; measures are not yet zero-filled.
    """
    pages = page_rows.select(
        "site_id",
        "ts",
        F.lit("page").alias("source"),
        F.col("fetched_at").alias("arrived_at"),
        F.col("page_id").alias("seq"),
        *MEASURES,
    )
    pushed = message_rows.select(
        "site_id",
        "ts",
        F.lit("json").alias("source"),
        F.col("received_at").alias("arrived_at"),
        F.col("batch_id").alias("seq"),
        *MEASURES,
    )
    both = pages.unionByName(pushed).join(sites.select("site_id", "feed"), "site_id", "left")
    page_fed = F.coalesce(F.col("feed") == "page", F.lit(False))
    preferred = F.when((F.col("source") == "page") == page_fed, 1).otherwise(0)
    ranked = both.withColumn("preferred", preferred)
    order = ["preferred", "arrived_at", "seq"]
    return best_per_key(ranked, ["site_id", "ts"], order, [*order, *MEASURES])


def stored_readings(spark: SparkSession, store: str, parts: list[str] | None = None, days: list | None = None) -> DataFrame:
    """Readings that were loaded into ``store``, not yet zero-filled; those of some days or an earlier time on request."""
    return READINGS.read(spark, f"{store}/readings", VERSION_SCHEMA, parts, days).select("site_id", "ts", *MEASURES)


def fleet_readings_unfilled(spark: SparkSession, root: str) -> DataFrame:
    """One row per (site_id, ts) across both feeds, measures not yet zero-filled."""
    if store := spark.conf.get(STORE_SETTING, None):
        return stored_readings(spark, store)
    if parsed := spark.conf.get(PARSED_SETTING, None):
        return spark.read.schema(PARSED_SCHEMA).parquet(parsed)
    sites = read_table(spark, root, "plant_sites")
    return merge_feeds(page_rows(spark, root), message_rows(spark, root), sites).select("site_id", "ts", *MEASURES)


@contextmanager
def parsed_once(spark: SparkSession, root: str) -> Iterator[None]:
    """Plans made in this block share one parse of what has landed under ``root``.

    For analyses that look at the readings in several ways: the readings are written to
    a folder under the shared checkpoint folder first.
    """
    if spark.conf.get(STORE_SETTING, None) or spark.conf.get(PARSED_SETTING, None):
        yield
        return
    path = job_folder(spark, "readings")
    fleet_readings_unfilled(spark, root).write.parquet(path)
    spark.conf.set(PARSED_SETTING, path)
    try:
        yield
    finally:
        spark.conf.unset(PARSED_SETTING)


def fleet_readings(spark: SparkSession, root: str) -> DataFrame:
    """The fleet readings table: page-fed and pushed readings upserted by plant and time."""
    return fill_readings(fleet_readings_unfilled(spark, root))


def correct_power(readings: DataFrame, sites: DataFrame, factor: float) -> DataFrame:
    """Replace power that no plant of its size can deliver, and keep it as ``original_power_w``.

    The limit is ``factor`` times the rated power, or the greatest average power of a plant
    whose rating is unknown.  The reading's average power takes the place of what lies above,
    or 0 if that is above the limit too.
    """
    rated = nan_to_null(F.col("rated_w"))
    greatest = readings.groupBy("site_id").agg(F.max("avg_power_w").alias("_greatest"))
    size = F.coalesce(F.when(rated > 0, rated), F.when(F.col("_greatest") > 0, F.col("_greatest")))
    limits = greatest.join(sites, "site_id", "left").select("site_id", (factor * size).alias("_limit"))
    limit = F.col("_limit")
    instead = F.when(F.col("avg_power_w") <= limit, F.col("avg_power_w")).otherwise(0.0)
    power = F.when(F.col("power_w") > limit, instead).otherwise(F.col("power_w"))
    known = readings.join(limits, "site_id", "left").withColumn("original_power_w", F.col("power_w"))
    return known.withColumn("power_w", power).drop("_limit")


def drop_missing_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Alternative cleaning: drop readings without a temperature, zero-fill the rest."""
    raw = fleet_readings_unfilled(spark, root)
    return fill_readings(raw.where(F.col("temp_c").isNotNull()))
