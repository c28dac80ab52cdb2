"""Page and message parsing on small hand-built inputs, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from sunfleet.functions.parsing import Remembered
from sunfleet.schemas import DAILY_PAGES_SCHEMA, READING_MESSAGES_SCHEMA
from sunfleet.sources.messages import message_rejects, valid_message_rows
from sunfleet.sources.pages import COMMON_ROW, page_manifest, page_reason, parsed_page_rows, table_cells, table_rows

# A made-up monitoring page: another table first, a header row of <th> only,
# the title row that is always skipped, one complete reading, one reading with
# an empty middle cell, and one row with an impossible date.
PAGE = """<html><body><table id="other"><tr><td>ignored</td></tr></table>
<table id="tb">
  <tr><th>no td cells</th></tr>
  <tr><td>Date</td><td>Time</td></tr>
  <tr><td>10/11/20</td><td>1:05PM</td><td>45.900kWh</td><td>3.000kWh/kW</td>
      <td><b>9,500</b>W</td><td>9,180W</td><td>0.600kW/kW</td><td>&nbsp;27.5C</td>
      <td>-</td><td>30.400kWh</td><td>4,200W</td></tr>
  <tr><td>10/11/20</td><td>13:10</td><td>46.000kWh</td><td></td>
      <td>9,400W</td><td>9,100W</td><td>0.590kW/kW</td><td>-</td>
      <td>-</td><td>30.500kWh</td><td>4,100W</td></tr>
  <tr><td>31/02/20</td><td>1:15PM</td><td>1kWh</td></tr>
</table><script>var x = "<table id='tb'>";</script></body></html>"""

FETCHED = dt.datetime(2020, 11, 10, 14, 0, tzinfo=dt.timezone.utc)


def pages_df(spark, pages):
    rows = [
        (pid, 1, 7, dt.date(2020, 11, 10), "u", FETCHED, status, html) for pid, status, html in pages
    ]
    return spark.createDataFrame(rows, DAILY_PAGES_SCHEMA)


def test_page_rows_keep_positions(spark):
    got = [r.asDict() for r in parsed_page_rows(pages_df(spark, [(1, 200, PAGE)])).orderBy("row_no").collect()]
    assert [r["row_no"] for r in got] == [2, 3, 4]
    first, second, bad = got
    assert first["ts"] == dt.datetime(2020, 11, 10, 13, 5)
    assert (first["energy_kwh"], first["yield_kwh_per_kw"], first["power_w"], first["avg_power_w"]) == (
        45.9,
        3.0,
        9500.0,
        9180.0,
    )
    assert (first["normalised"], first["temp_c"], first["energy_used_kwh"], first["power_used_w"]) == (
        0.6,
        27.5,
        30.4,
        4200.0,
    )
    # The empty efficiency cell is null and later cells keep their places.
    assert second["yield_kwh_per_kw"] is None and second["power_w"] == 9400.0 and second["temp_c"] is None
    assert second["power_used_w"] == 4100.0
    assert bad["ts"] is None


def test_page_reasons(spark):
    pages = [
        (1, 200, PAGE),
        (2, 503, "<html>busy</html>"),
        (3, 200, "<html><div>Rate limit reached</div></html>"),
        (4, 200, '<html><table id="tb"></table></html>'),
        (5, 200, '<table id="tb"><tr><td>only the title row</td></tr></table>'),
        (6, 200, '<table id="tbx"><tr><td>a</td></tr><tr><td>b</td></tr></table>'),
    ]
    tabled = table_rows(pages_df(spark, pages))
    got = dict(
        tabled.select("page_id", page_reason(F.col("http_status"), F.col("has_table"), F.col("rows")).alias("r"))
        .collect()
    )
    assert got == {1: None, 2: "http_status", 3: "no_table", 4: "no_rows", 5: "no_rows", 6: "no_table"}


def test_manifest(spark):
    runs = spark.createDataFrame(
        [(1, 7, dt.date(2020, 11, 10), 12), (2, 8, dt.date(2020, 11, 10), 12), (3, 9, dt.date(2020, 11, 10), 1)],
        "run_id long, site_id long, as_of date, days_back int",
    )
    sites = spark.createDataFrame(
        [(7, "https://x.example/d?dt=%s&v=1"), (8, None)], "site_id long, url_template string"
    )
    got = page_manifest(runs, sites).orderBy("day").collect()
    assert len(got) == 13 and {r.run_id for r in got} == {1}
    assert got[0].url == "https://x.example/d?dt=20201029&v=1" and got[-1].day == dt.date(2020, 11, 10)


def messages_df(spark, bodies):
    at = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(1, at, i, b) for i, b in enumerate(bodies)], READING_MESSAGES_SCHEMA)


def test_message_validation(spark):
    bodies = [
        '{"Datetime":1605009900000,"Power(W)":9500,"Average(W)":"9,180","Temperature(C)":null,"Note":"x"}',
        '{"Datetime":1605009900000,"Power(W)":"1e3","Energy(kWh)":1.5e3,"Normalised(kW/kW)":"NaN"}',
        '{"Datetime":"2020-11-10T12:05:00","Power(W)":1}',
        '{"Datetime":1605009900000.5}',
        '{"Power(W)":1}',
        '{"Datetime":1605009900000,"Power(W)":40',
        "[1,2]",
        "",
    ]
    df = messages_df(spark, bodies)
    rejects = {r.batch_id: r.reason for r in message_rejects(df).collect()}
    assert rejects == {
        2: "bad_datetime",
        3: "bad_datetime",
        4: "bad_datetime",
        5: "bad_json",
        6: "bad_json",
        7: "bad_json",
    }
    valid = {r.batch_id: r for r in valid_message_rows(df).collect()}
    assert valid[0].ts == dt.datetime(2020, 11, 10, 12, 5)
    assert (valid[0].power_w, valid[0].avg_power_w, valid[0].temp_c) == (9500.0, 9180.0, None)
    # A quoted exponent is text, not a decimal number; a JSON exponent is a number.
    assert (valid[1].power_w, valid[1].energy_kwh, valid[1].normalised) == (None, 1500.0, None)


def test_common_and_odd_rows_read_alike():
    # Made-up cells; an attribute on a cell keeps a row from being read at once.
    cells = ["10/11/20", "1:05PM", "45.9kWh", "3kWh/kW", "<b>9,500</b>W", "9W", "0.6kW/kW", "&nbsp;27.5C", "-", "", " 4,200W "]
    common = "".join(f"<td>{cell}</td>" for cell in cells)
    odd = common.replace("<td>", '<td class="x">')
    first, second = table_cells(f'<table id="tb"><tr>{common}</tr>\n<tr>{odd}</tr></table>')
    assert COMMON_ROW.fullmatch(f"{common}</tr>\n") and list(first) == second == cells


def test_many_texts_are_not_remembered_for_ever():
    lengths = Remembered(len)
    lengths.LIMIT = 10
    for start in range(0, 100, 10):
        assert lengths.of([str(n) for n in range(start, start + 10)]) == [len(str(n)) for n in range(start, start + 10)]
    assert len(lengths) <= 20
