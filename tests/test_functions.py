"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunfleet.functions.numeric import round_half_even
from sunfleet.functions.parsing import page_number, page_timestamp
from sunfleet.functions.timecols import bucket_start, ntz_millis, utc_offset_seconds


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col).collect()]


def test_page_numbers(spark):
    cells = [("1,234W",), ("-",), ("-3.5C",), ("70F",), (None,), ("12,5,00W",), ("W",), ("1e3W",)]
    assert one(spark, page_number(F.col("t"), "W"), cells[:2] + cells[4:], "t string") == [
        1234.0,
        None,
        None,
        12500.0,
        None,
        None,
    ]
    assert one(spark, page_number(F.col("t"), "C"), [cells[2], cells[3]], "t string") == [-3.5, None]


def test_page_timestamps(spark):
    data = [
        ("01/02/20", "12:05AM"),
        ("01/02/20", "12:05 pm"),
        ("10/11/20", "1:05PM"),
        ("10/11/20", "13:05"),
        ("10/11/20", "9:05"),
        ("31/02/20", "1:05PM"),
        ("10/11/20", "13:05PM"),
        ("10/11/20", "24:00"),
        ("10/11/2020", "1:05PM"),
        (None, "1:05PM"),
    ]
    got = one(spark, page_timestamp(F.col("d"), F.col("c")), data, "d string, c string")
    assert got[:5] == [
        dt.datetime(2020, 2, 1, 0, 5),
        dt.datetime(2020, 2, 1, 12, 5),
        dt.datetime(2020, 11, 10, 13, 5),
        dt.datetime(2020, 11, 10, 13, 5),
        dt.datetime(2020, 11, 10, 9, 5),
    ]
    assert got[5:] == [None] * 5


def test_round_half_even(spark):
    got = one(spark, round_half_even(F.col("x"), 1), [(0.25,), (0.35,), (-0.25,)], "x double")
    assert got == [0.2, 0.4, -0.2]
    assert one(spark, round_half_even(F.col("x"), 2), [(1.015,)], "x double") == [1.01]


def test_epoch_millis_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 11, 10, 12, 5),)], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert df.select(ntz_millis(F.col("ts"))).first()[0] == 1605009900000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_offsets_and_buckets(spark):
    zones = [("UTC",), ("Africa/Johannesburg",), ("Asia/Kolkata",), ("America/Phoenix",), ("Not/AZone",)]
    assert one(spark, utc_offset_seconds(F.col("tz")), zones[:4], "tz string") == [0, 7200, 19800, -25200]
    stamps = [(dt.datetime(2024, 1, 1, 0, 10), 7200), (dt.datetime(2024, 1, 1, 2, 0), 7200),
              (dt.datetime(2024, 1, 1, 2, 29), 19800), (dt.datetime(2024, 1, 1, 2, 30), 19800),
              (dt.datetime(2024, 1, 1, 1, 0), -25200)]
    got = one(spark, bucket_start(F.col("ts"), 10800, F.col("off")), stamps, "ts timestamp_ntz, off bigint")
    assert got == [
        dt.datetime(2023, 12, 31, 23, 0),
        dt.datetime(2024, 1, 1, 2, 0),
        dt.datetime(2023, 12, 31, 23, 30),
        dt.datetime(2024, 1, 1, 2, 30),
        # -7 h is 2 h modulo 3 h, so 01:00 falls in the bucket from 23:00.
        dt.datetime(2023, 12, 31, 23, 0),
    ]
