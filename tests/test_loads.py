"""Stored tables: repeated loads change nothing, later ones only their own rows."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sunfleet.plans import  readings
from sunfleet.sources.pages import typed_cells
from sunfleet.sources.stores import KeyedTable

SCHEMA = "site_id long, day date, ts timestamp_ntz, run int, value double"
DAY = dt.datetime(2024, 5, 1)


def at(site, days, run, value):
    ts = DAY + dt.timedelta(days=days)
    return site, ts.date(), ts, run, value


def files(path):
    return {p: p.read_bytes() for p in Path(path).rglob("*.parquet")}


def current(df):
    return sorted(((r.site_id, (r.ts - DAY).days, r.run, r.value) for r in df.collect()), key=str)


def merged(table, spark, rows, path):
    df = spark.createDataFrame(rows, SCHEMA)
    table.merge(df, path)
    return current(table.read(spark, path, df.schema))


def test_merge_adds_only_rows_that_win(spark, tmp_path):
    table, path = KeyedTable(("site_id", "ts"), ("run",)), str(tmp_path / "table")
    first = [at(1, 0, 1, 1.0), at(1, 1, 1, None), at(None, 0, 1, float("nan"))]
    merged(table, spark, first, path)
    before = files(path)
    merged(table, spark, first, path)
    assert files(path).keys() == before.keys()
    got = merged(table, spark, [at(1, 0, 0, 5.0), at(1, 1, 2, 6.0), at(2, 1, 1, 7.0)], path)
    assert [r for r in got if r[0]] == [(1, 0, 1, 1.0), (1, 1, 2, 6.0), (2, 1, 1, 7.0)] and len(got) == 4
    assert before.items() <= files(path).items()
    # An older version is not stored again, however often it is loaded.
    after = files(path)
    merged(table, spark, [at(1, 0, 0, 5.0)], path)
    assert files(path).keys() == after.keys()


def test_first_load_is_grouped_once(spark, tmp_path):
    table, path = KeyedTable(("site_id", "ts"), ("run",)), str(tmp_path / "table")
    # Rows with equal keys in one load, and rows without a plant.
    rows = [at(1, 0, 1, 1.0), at(1, 0, 2, 2.0), at(1, 0, 2, 2.0), at(None, 0, 1, 3.0), at(None, 0, 3, None)]
    assert merged(table, spark, rows, path) == sorted([(1, 0, 2, 2.0), (None, 0, 3, None)], key=str)

    def shuffles():
        df = table.read(spark, path, spark.createDataFrame([], SCHEMA).schema)
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange")

    assert shuffles() == 0
    merged(table, spark, [at(1, 0, 3, 4.0)], path)
    assert shuffles() > 0


def test_merge_without_order_takes_the_later_load(spark, tmp_path):
    table, path = KeyedTable(("site_id", "ts")), str(tmp_path / "table")
    for value in (1.0, 2.0, 1.0):
        assert merged(table, spark, [at(1, 0, 0, value)], path) == [(1, 0, 0, value)]


def test_whole_parts_take_the_place_of_loads(spark, tmp_path):
    table, path = KeyedTable(("site_id", "ts"), ("run",), newest=False, merge_parts=3), str(tmp_path / "table")
    for run in range(9, 2, -1):
        got = merged(table, spark, [at(1, 0, run, float(run)), at(2, run, run, 0.0)], path)
        assert got[0] == (1, 0, run, float(run)) and len(got) == 11 - run
    parts = table.parts(spark, path)
    assert len(parts) <= 3 and len(table.superseded(spark, path)) >= 7
    # A load that was stopped has no mark of completion and is not read.
    torn = Path(path) / "part=n00000099-torn"
    spark.createDataFrame([at(1, 0, 1, 1.0)], SCHEMA).write.partitionBy("day").parquet(str(torn))
    (torn / "_SUCCESS").unlink()
    assert table.parts(spark, path) == parts


TABLES = ["daily_pages", "reading_messages", "plant_sites", "scrape_runs", "simulator_output"]


def land(spark, source, root, keep):
    """Copy the tables under ``source`` to ``root`` with the pages and messages that ``keep`` selects."""
    for name in TABLES:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        arrived = {"daily_pages": "fetched_at", "reading_messages": "received_at"}.get(name)
        (rows.where(keep(F.col(arrived))) if arrived else rows).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def by_key(df):
    return {(r.site_id, r.ts): r for r in df.collect()}


def test_power_beyond_the_plant_is_corrected(spark):
    def row(site, minute, power, average):
        return site, DAY + dt.timedelta(minutes=minute), power, average

    table = spark.createDataFrame(
        [
            row(1, 0, 150.0, 90.0), row(1, 1, 150.1, 90.0), row(1, 2, 1e9, 1e8), row(1, 3, 1e9, None), row(1, 4, -5.0, 0.0),
            row(2, 0, 61.0, 40.0), row(2, 1, None, 10.0), row(3, 0, 7.0, 0.0), row(4, 0, 16.0, 10.0),
        ],
        "site_id long, ts timestamp_ntz, power_w double, avg_power_w double",
    )
    sites = spark.createDataFrame([(1, 100.0), (2, float("nan")), (3, 0.0)], "site_id long, rated_w double")
    got = readings.correct_power(table, sites, 1.5).orderBy("site_id", "ts").collect()
    assert [r.power_w for r in got] == [150.0, 90.0, 0.0, 0.0, -5.0, 40.0, None, 7.0, 10.0]
    assert [r.original_power_w for r in got] == [150.0, 150.1, 1e9, 1e9, -5.0, 61.0, None, 7.0, 16.0]
