"""Jobs over the landed tables, checked against brute-force Python versions."""

import datetime as dt
import json
import math
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sunfleet.operators.resample import densify, drop_last_buckets
from sunfleet.plans import performance, readings
from sunfleet.schemas import MEASURES
from sunfleet.streaming import jobs as streams

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
UNITS = ["kWh", "kWh/kW", "W", "W", "kW/kW", "C", "V", "kWh", "W"]
CELLS = ["energy_kwh", "yield_kwh_per_kw", "power_w", "avg_power_w", "normalised", "temp_c", "voltage",
         "energy_used_kwh", "power_used_w"]
KEYS = {"Energy(kWh)": "energy_kwh", "Efficiency(kWh/kW)": "yield_kwh_per_kw", "Power(W)": "power_w",
        "Average(W)": "avg_power_w", "Normalised(kW/kW)": "normalised", "Temperature(C)": "temp_c",
        "Energy Used(kWh)": "energy_used_kwh", "Power Used(W)": "power_used_w"}


class _TbTable(HTMLParser):
    """Collects td texts of the first table with id "tb", using the standard parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found = self.done = False
        self.depth = 0
        self.rows, self.row, self.cell = [], None, None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self.found and not self.done:
                self.depth += 1
            elif not self.found and dict(attrs).get("id") == "tb":
                self.found, self.depth = True, 1
        if self.found and not self.done:
            if tag == "tr":
                self.row = []
                self.rows.append(self.row)
            elif tag == "td" and self.row is not None:
                self.cell = []
                self.row.append(self.cell)

    def handle_endtag(self, tag):
        if self.found and not self.done:
            if tag == "table":
                self.depth -= 1
                self.done = self.depth == 0
            elif tag == "td":
                self.cell = None

    def handle_data(self, data):
        if self.cell is not None and not self.done:
            self.cell.append(data)


def _number(text, unit):
    if text is None:
        return None
    if text.endswith(unit):
        text = text[: -len(unit)]
    text = text.replace(",", "").strip(" ")
    return float(text) if DECIMAL.match(text) else None


def _time(date, clock):
    m = re.match(r"^(\d{1,2})/(\d{1,2})/(\d{2})$", date or "")
    if not m or clock is None:
        return None
    try:
        day = dt.date(2000 + int(m[3]), int(m[2]), int(m[1]))
    except ValueError:
        return None
    m12 = re.match(r"^(\d{1,2}):(\d{2})\s*([AaPp][Mm])$", clock)
    m24 = re.match(r"^(\d{1,2}):(\d{2})$", clock)
    if m12 and 1 <= int(m12[1]) <= 12 and int(m12[2]) < 60:
        hour = int(m12[1]) % 12 + (12 if m12[3].upper() == "PM" else 0)
        return dt.datetime.combine(day, dt.time(hour, int(m12[2])))
    if m24 and int(m24[1]) < 24 and int(m24[2]) < 60:
        return dt.datetime.combine(day, dt.time(int(m24[1]), int(m24[2])))
    return None


def brute_page_readings(pages: pd.DataFrame) -> dict:
    best = {}
    for page in pages.itertuples():
        if page.http_status != 200:
            continue
        parser = _TbTable()
        parser.feed(page.html)
        if not parser.found:
            continue
        rows = [["".join(c).strip() for c in row] for row in parser.rows]
        for row in [r for r in rows if any(r)][1:]:
            cells = [(row[i] if i < len(row) and row[i] != "" else None) for i in range(11)]
            ts = _time(cells[0], cells[1])
            if ts is None:
                continue
            values = {name: _number(cells[2 + i], UNITS[i]) for i, name in enumerate(CELLS)}
            key, order = (page.site_id, ts), (page.fetched_at, page.page_id)
            if key not in best or order > best[key][0]:
                best[key] = (order, values)
    return {k: v for k, (_, v) in best.items()}


def brute_message_readings(messages: pd.DataFrame, first: bool = False) -> dict:
    best = {}
    for msg in messages.itertuples():
        try:
            body = json.loads(msg.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or type(body.get("Datetime")) is not int:
            continue
        values = {}
        for key, name in KEYS.items():
            v = body.get(key)
            if isinstance(v, bool) or v is None:
                v = None
            elif isinstance(v, (int, float)):
                v = float(v) if math.isfinite(v) else None
            elif isinstance(v, str):
                t = v.replace(",", "")
                v = float(t) if DECIMAL.match(t) else None
            else:
                v = None
            values[name] = v
        key = (msg.site_id, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=body["Datetime"]))
        order = (msg.received_at, msg.batch_id)
        better = key not in best or (order < best[key][0] if first else order > best[key][0])
        if better:
            best[key] = (order, values)
    return {k: v for k, (_, v) in best.items()}


def _assert_same(df, expected: dict):
    got = {(r.site_id, r.ts): r for r in df.collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        row = got[key]
        for m in MEASURES:
            want = values[m] if values[m] is not None else 0.0
            assert getattr(row, m) == pytest.approx(want, abs=1e-9), (key, m)
        assert row.net_export_kwh == pytest.approx(row.energy_kwh - row.energy_used_kwh)


def test_page_readings_match_standard_parser(spark, odd):
    pages = spark.read.parquet(f"{odd}/daily_pages.parquet").toPandas()
    _assert_same(readings.page_readings(spark, odd), brute_page_readings(pages))


def test_message_readings_match_json_module(spark, odd):
    msgs = spark.read.parquet(f"{odd}/reading_messages.parquet").toPandas()
    _assert_same(readings.message_readings(spark, odd), brute_message_readings(msgs))
    _assert_same(readings.first_arrival_readings(spark, odd), brute_message_readings(msgs, first=True))


def test_fleet_readings_prefer_the_plants_feed(spark, odd):
    fleet = readings.fleet_readings(spark, odd)
    assert fleet.groupBy("site_id", "ts").count().where("count > 1").count() == 0
    pages = {(r.site_id, r.ts) for r in readings.page_readings(spark, odd).select("site_id", "ts").collect()}
    pushed = {(r.site_id, r.ts) for r in readings.message_readings(spark, odd).select("site_id", "ts").collect()}
    assert fleet.count() == len(pages | pushed)


def test_dense_buckets_and_tail_drop(spark):
    base = dt.datetime(2024, 1, 1)
    hours = [0, 1, 2, 5, 6, 9]
    df = spark.createDataFrame([(1, base + dt.timedelta(hours=3 * h), 1) for h in hours],
                               "site_id long, ts timestamp_ntz, n_readings long")
    dense = densify(df, 3 * 3600)
    assert dense.count() == 10 and dense.where("n_readings = 0").count() == 4
    kept = drop_last_buckets(dense, 4, 3 * 3600).orderBy("ts").collect()
    assert [r.ts for r in kept] == [base + dt.timedelta(hours=3 * h) for h in range(6)]
    short = densify(df.where("ts < '2024-01-01 09:00:00'"), 3 * 3600)
    assert drop_last_buckets(short, 4, 3 * 3600).count() == 0


def test_report_labels_outages(spark, small):
    report = performance.performance_report(spark, small)
    empty = report.where("n_readings = 0")
    assert empty.where("performance_class = 'night' and expected_w != 0").count() == 0
    assert empty.where("performance_class not in ('night', 'underperforming')").count() == 0
    assert report.groupBy("site_id", "ts").count().where("count > 1").count() == 0


def test_stream_keeps_first_arrivals(spark, small):
    streamed = streams.stream_readings(spark, small)
    batch = readings.first_arrival_readings(spark, small)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_performance_emits_closed_buckets(spark, small):
    rows = readings.first_arrival_readings(spark, small)
    buckets = performance.plant_buckets(spark, small, rows).select(
        "site_id", "ts", "n_readings", F.col("power_w").alias("actual_w")
    )
    expected = performance.expected_from_simulator(spark, small).select("site_id", "ts", "expected_w")
    newest = rows.agg(F.max("ts")).first()[0]
    closed = performance.classify(buckets.join(expected, ["site_id", "ts"])).where(
        F.col("ts") + F.expr("INTERVAL 3 HOURS") + F.expr("INTERVAL 3 DAYS") <= F.lit(newest)
    )
    cols = ["site_id", "ts", "n_readings", "actual_w", "expected_w", "performance_factor", "performance_class"]
    streamed = streams.stream_performance(spark, small).select(*cols)
    want = closed.select(*cols)
    assert streamed.exceptAll(want).count() == 0 and want.exceptAll(streamed).count() == 0
