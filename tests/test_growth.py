"""What keeps jobs in proportion to their input: short compiled code, one parse, few files."""

from __future__ import annotations

import contextlib
import io
import json
import re
from pathlib import Path

from sunfleet.plans import equipment, owners, readings
from sunfleet.streaming import jobs as streams

# The JVM never optimises longer methods.
LONGEST_METHOD = 8000


def compiled_sizes(df) -> list[int]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("codegen")
    return [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]


def test_parsers_compile_to_short_methods(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (readings.page_rows, readings.message_rows):
            sizes = compiled_sizes(job(spark, small))
            assert sizes and max(sizes) < LONGEST_METHOD
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_monthly_report_parses_sources_once(spark, small):
    files = owners.monthly_plant_report(spark, small).inputFiles()
    assert files and not any("daily_pages" in name or "reading_messages" in name for name in files)
    assert spark.conf.get(readings.PARSED_SETTING, None) is None


def test_availability_parses_sources_once(spark, small, monkeypatch):
    calls, merge = [], readings.merge_feeds
    monkeypatch.setattr(readings, "merge_feeds", lambda *feeds: calls.append(feeds) or merge(*feeds))
    files = owners.plant_availability(spark, small).inputFiles()
    assert files and not any("daily_pages" in name or "reading_messages" in name for name in files)
    assert len(calls) == 1


def test_equipment_ranking_merges_readings_once(spark, small, monkeypatch):
    calls, merge = [], readings.merge_feeds
    monkeypatch.setattr(readings, "merge_feeds", lambda *feeds: calls.append(feeds) or merge(*feeds))
    assert equipment.equipment_performance(spark, small).columns[0] == "equipment_id"
    assert len(calls) == 1
    assert spark.conf.get(readings.PARSED_SETTING, None) is None


def test_stream_stores_few_files(spark, tmp_path):
    days = range(1, 4)
    # Made-up readings, landed in a file each.
    for i in range(6):
        rows = [(1, i, json.dumps({"Datetime": (86400 * d + 300 * i) * 1000, "Power(W)": 5})) for d in days]
        df = spark.createDataFrame(rows, "site_id long, batch_id long, body string")
        df.selectExpr("site_id", "timestamp'2025-01-01' as received_at", "batch_id", "body").coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "reading_messages.parquet"))
    out = str(tmp_path / "out")
    for query in streams.run_reading_stream(spark, streams.message_stream(spark, str(tmp_path)), out, streams.COMPLETE_TRIGGER):
        query.awaitTermination()
    assert streams.accepted_readings(spark, out).count() == 18
    assert len(list(Path(out, "accepted").glob("*/*/*.parquet"))) <= len(days)
