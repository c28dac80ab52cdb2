"""Small inputs for cases that real feeds hold rarely."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sunfleet.functions.timecols import utc_offset_seconds
from sunfleet.schemas import TABLE_SCHEMAS
from sunfleet.sources.messages import parse_messages
from sunfleet.sources.pages import table_rows
from sunfleet.streaming import jobs

# Made-up message bodies and whether each is one complete JSON object.
BODIES = [
    ('{"Datetime": 1000, "Power(W)": 5}', None),
    ('{"Datetime": 1000} trailing', "bad_json"),
    ('{"Datetime": 1000} {"Datetime": 2000}', "bad_json"),
    ('{"Datetime": 1000}, {"Datetime": 2000}', "bad_json"),
    ('{"Datetime": 1000, "Note": 1, "Note": 2}', None),
    ('[{"Datetime": 1000}]', "bad_json"),
    ('{"Datetime": 10', "bad_json"),
    ('{"Datetime": 1000}] x}', "bad_json"),
    ('{"Datetime": 1000}],[{"Datetime": 2}', "bad_json"),
    ('{"Datetime": 1000},"end":1} {', "bad_json"),
    ('{"Datetime": "1000"}', "bad_datetime"),
    (None, "bad_json"),
    ('{"Power(W)": 5}', "bad_datetime"),
]


def test_message_reasons(spark):
    rows = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "i int, body string")
    got = {r.i: r.reason for r in parse_messages(rows).select("i", "reason").collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(BODIES)}


@pytest.mark.parametrize(
    ("html", "cells"),
    [
        ('<table id="TB"><tr><td>no</td></tr></table><table id="tb"><tr><td>yes</td></tr></table>', [["yes"]]),
        ('<!-- <table id="tb"><tr><td>old</td></tr></table> --><TABLE ID="tb"><tr><td>new</td></tr></TABLE>', [["new"]]),
        ('<table id="other"><tr><td>x</td></tr></table>', []),
        (
            '<table id="tb"><tr><td>a<table><tr><td>in</td></tr><tr><td><table></table></td></tr></table></td></tr>'
            '<tr><td>b</td></tr></table><table><tr><td>after</td></tr></table>',
            [["a"], ["b"]],
        ),
        ('<table id="tb"><tr><td>9&#58;05</td><td>&#x4e2d;&#20013;</td><td>&amp;#58; &lt;</td></tr>', [["9:05", "中中", "&#58; <"]]),
    ],
)
def test_the_right_table_is_read(spark, html, cells):
    row = table_rows(spark.createDataFrame([(html,)], "html string")).first()
    assert row.rows == cells and row.has_table == bool(cells)


def test_unknown_time_zone_has_no_offset(spark):
    zones = [("Asia/Tokyo", 32400), ("America/Bogota", -18000), ("UTC", 0), ("Mars/Olympus", None), ("", None), (None, None)]
    df = spark.createDataFrame([(tz,) for tz, _ in zones], "tz string")
    assert [r[0] for r in df.select(utc_offset_seconds(F.col("tz"))).collect()] == [offset for _, offset in zones]


def _messages(spark, rows):
    """Made-up pushes: (site, minute of the reading, minute of arrival, batch, power)."""
    start = dt.datetime(2025, 3, 1, 9)
    millis = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    data = [
        (s, start + dt.timedelta(minutes=arrived), b, json.dumps({"Datetime": millis + m * 60000, "Power(W)": p}))
        for s, m, arrived, b, p in rows
    ]
    return spark.createDataFrame(data, "site_id long, received_at timestamp, batch_id long, body string").coalesce(1)


def test_streams_read_a_folder_and_count_repeats_once(spark, tmp_path):
    table = str(tmp_path / "reading_messages.parquet")
    first = [(7, m, 30, 1, 100.0) for m in range(0, 25, 5)]
    again = [(7, m, 60, 2, 999.0) for m in range(10, 25, 5)]
    later = [(7, 60 * 24 * 9, 60 * 24 * 9, 3, 1.0)]
    for part in (first, again, later):
        _messages(spark, part).write.mode("append").parquet(table)
    spark.createDataFrame([(7, "UTC", 1000.0, "json")], "site_id long, tz string, rated_w double, feed string").write.parquet(
        str(tmp_path / "plant_sites.parquet")
    )
    simulated = "site_id long, ts timestamp_ntz, ac_w double, run_at timestamp"
    spark.createDataFrame(
        [(7, dt.datetime(2025, 3, 1, 9), 200.0, dt.datetime(2025, 3, 1))], simulated
    ).write.parquet(str(tmp_path / "simulator_output.parquet"))

    readings = jobs.stream_readings(spark, str(tmp_path)).collect()
    assert len(readings) == 6 and {r.power_w for r in readings} == {100.0, 1.0}
    (interval,) = jobs.stream_performance(spark, str(tmp_path)).collect()
    assert (interval.n_readings, interval.actual_w, interval.expected_w) == (5, 100.0, 200.0)


def test_replayed_batches_change_nothing(spark, tmp_path):
    table, out = str(tmp_path / "reading_messages.parquet"), str(tmp_path / "out")
    _messages(spark, [(7, m, 30, 1, 100.0) for m in range(0, 25, 5)]).write.parquet(table)

    def stream():
        for query in jobs.run_reading_stream(spark, jobs.message_stream(spark, str(tmp_path)), out, jobs.COMPLETE_TRIGGER):
            query.awaitTermination()
        jobs.run_status_stream(spark, jobs.message_stream(spark, str(tmp_path)), out, jobs.COMPLETE_TRIGGER).awaitTermination()
        return jobs.accepted_readings(spark, out).count(), len(list((tmp_path / "out" / "accepted").rglob("*.parquet")))

    first = stream()
    # Without its checkpoint a stream starts anew and sends every batch again.
    (tmp_path / "out" / "_checkpoints").rename(tmp_path / "lost")
    assert stream() == first and first[0] == 5
    # A new file with an earlier copy of one reading replaces it.
    _messages(spark, [(7, 5, 10, 0, 50.0)]).write.mode("append").parquet(table)
    stream()
    power = {r.ts.minute: r.power_w for r in jobs.accepted_readings(spark, out).collect()}
    assert power == {0: 100.0, 5: 50.0, 10: 100.0, 15: 100.0, 20: 100.0}
    (board,) = jobs.BOARD.read(spark, f"{out}/board", jobs.BOARD_SCHEMA).collect()
    assert board.n_messages == 6


def test_a_stream_closes_intervals_by_the_newest_reading_of_all_plants(spark, tmp_path):
    # Made-up messages: the plant in London sent its last reading nine days before the one in Lagos.
    day = 86_400_000
    bodies = [(1, 1000, f'{{"Datetime": {100 * day + 60_000}, "Power(W)": 5}}'), (2, 1000, f'{{"Datetime": {109 * day}, "Power(W)": 7}}')]
    tables = {
        "plant_sites": [{"site_id": 1, "tz": "UTC"}, {"site_id": 2, "tz": "Africa/Lagos"}],
        "simulator_output": [{"site_id": 1, "ts": dt.datetime(1970, 4, 11), "run_at": dt.datetime(1970, 4, 1), "ac_w": 10.0}],
        "reading_messages": [
            {"site_id": site, "batch_id": batch, "received_at": dt.datetime(1970, 6, 1), "body": body} for site, batch, body in bodies
        ],
    }
    for name, rows in tables.items():
        schema = TABLE_SCHEMAS[name]
        full = [tuple(row.get(column) for column in schema.names) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = jobs.stream_performance(spark, str(tmp_path)).collect()
    assert [(r.site_id, r.ts, r.n_readings, r.actual_w) for r in got] == [(1, dt.datetime(1970, 4, 11), 1, 5.0)]


def test_streams_keep_their_state_in_a_part_per_core(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with jobs.state_per_core(spark):
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
