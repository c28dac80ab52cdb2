"""Scrape-side jobs: what each run must fetch, what is still pending, what landed.

A scrape run asks for its day and the ``days_back`` days before it.  Pages
land in ``daily_pages``; a page is usable when it yields at least one
reading.  These jobs let a stopped run restart by fetching only what is
missing, and report how completely each plant's days are covered.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunfleet.operators.dedupe import best_per_key
from sunfleet.plans.readings import PAGE_COLUMNS, fill_readings, page_faults, page_readings
from sunfleet.schemas import MEASURES, READING_COLUMNS
from sunfleet.session import job_folder
from sunfleet.sources import pages as page_source
from sunfleet.sources.records import write_json_records
from sunfleet.sources.stores import staged
from sunfleet.sources.tables import read_table, spread_for_cpu

# Reference SQL (DuckDB) for the page manifest.
PAGE_MANIFEST_SQL = """
SELECT run_id, site_id, day, replace(url_template, '%s', strftime(day, '%Y%m%d')) AS url
FROM (
  SELECT r.run_id, r.site_id, s.url_template,
         CAST(unnest(generate_series(r.as_of - r.days_back, r.as_of, INTERVAL 1 DAY)) AS DATE) AS day
  FROM scrape_runs r JOIN plant_sites s ON s.site_id = r.site_id AND s.url_template IS NOT NULL
)
"""


def page_manifest(spark: SparkSession, root: str) -> DataFrame:
    """``(run_id, site_id, day, url)`` for every day each scrape run must fetch."""
    runs = read_table(spark, root, "scrape_runs")
    sites = read_table(spark, root, "plant_sites").select("site_id", "url_template")
    return page_source.page_manifest(runs, sites)


def _valid_rows_per_page(pages: DataFrame) -> DataFrame:
    """``(page_id, n_valid)``: reading rows each 200-status page yields."""
    rows = page_source.parsed_page_rows(pages)
    return rows.groupBy("page_id").agg(F.count("ts").alias("n_valid"))


def _done_pages(spark: SparkSession, root: str) -> DataFrame:
    """``(run_id, day)`` pairs that landed in usable form."""
    pages = read_table(spark, root, "daily_pages")
    usable = _valid_rows_per_page(pages).where(F.col("n_valid") > 0)
    return pages.select("page_id", "run_id", "day").join(usable, "page_id", "left_semi").select(
        "run_id", "day"
    )


def pending_pages(spark: SparkSession, root: str) -> DataFrame:
    """Manifest pages of each run that have not landed in usable form yet.

    Only a usable page of the same run counts; other runs' copies of the same
    plant-day do not.  After the pages land, re-running returns no rows.
    """
    manifest = page_manifest(spark, root)
    return manifest.join(_done_pages(spark, root), ["run_id", "day"], "left_anti").select(
        "run_id", "site_id", "day", "url"
    )


def ingest_run(
    spark: SparkSession, root: str, as_of: _dt.date | str | None = None, out: str | None = None
) -> DataFrame:
    """Clean and publish the pages of one run day; returns its readings, newest first per plant.

    ``as_of`` defaults to the latest run day in ``scrape_runs`` (a scalar
    subquery, not a value pulled to the driver).  Only pages of that day's
    runs and manifest are cleaned; missing or rejected pages do not stop it.

    The new folder ``out`` gets the readings as JSON records (``records``), the manifest pages to
    fetch again as they gave no reading (``missing``), and what was rejected (``rejected``).
    """
    out = out or job_folder(spark, "run")
    runs = read_table(spark, root, "scrape_runs")
    if as_of is None:
        day = runs.select(F.max("as_of")).scalar()
    else:
        day = F.lit(_dt.date.fromisoformat(str(as_of)))
    todays = runs.where(F.col("as_of") == day)
    sites = read_table(spark, root, "plant_sites").select("site_id", "url_template")
    manifest = page_source.page_manifest(todays, sites)
    pages = read_table(spark, root, "daily_pages").join(manifest, ["run_id", "day"], "left_semi")
    tabled = page_source.table_rows(spread_for_cpu(pages.select(*PAGE_COLUMNS), "page_id"))
    tabled = staged(tabled, "pages")
    page_faults(tabled).write.parquet(f"{out}/rejected")
    rows = page_source.typed_cells(page_source.explode_rows(tabled.where("http_status = 200"))).where("ts is not null")
    rows = staged(rows, "rows")
    usable = pages.select("page_id", "run_id", "day").join(rows, "page_id", "left_semi")
    manifest.join(usable, ["run_id", "day"], "left_anti").select(*manifest.columns).write.parquet(f"{out}/missing")
    cleaned = staged(fill_readings(best_per_key(rows, ["site_id", "ts"], ["fetched_at", "page_id"], MEASURES)), "readings")
    write_json_records(cleaned, f"{out}/records")
    newest_first = Window.partitionBy("site_id").orderBy(F.col("ts").desc())
    ranked = cleaned.withColumn("rank", F.row_number().over(newest_first).cast("int"))
    return ranked.select("site_id", "ts", "rank", *READING_COLUMNS[2:])


def page_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per plant and page day: fetches, good fetches, usability and readings."""
    pages = read_table(spark, root, "daily_pages")
    per_page = pages.select("page_id", "site_id", "day", "http_status", "fetched_at").join(
        _valid_rows_per_page(pages), "page_id", "left"
    )
    days = per_page.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("http_status") == 200).alias("n_ok"),
        F.coalesce(F.max(F.col("n_valid") > 0), F.lit(False)).alias("usable"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    readings = page_readings(spark, root).groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    return days.join(readings, ["site_id", "day"], "left").select(
        "site_id",
        "day",
        "n_fetches",
        "n_ok",
        "usable",
        F.coalesce(F.col("n_readings"), F.lit(0).cast("bigint")).alias("n_readings"),
        "last_fetched_at",
    )
