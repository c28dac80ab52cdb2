"""Owner reports over a small made-up fleet, with values worked out by hand."""

import datetime as dt
import json
import random

import pytest

from sunfleet.operators.ranges import first_and_last, readings_within
from sunfleet.plans import owners
from sunfleet.schemas import TABLE_SCHEMAS

NOON = dt.datetime(2025, 3, 30, 12)
UTC = dt.timezone.utc


def reading(site, ts, power, energy=0.0, used=0.0):
    millis = int(ts.replace(tzinfo=UTC).timestamp() * 1000)
    body = {"Datetime": millis, "Average(W)": power, "Power(W)": power, "Energy(kWh)": energy, "Energy Used(kWh)": used}
    return {"site_id": site, "received_at": ts.replace(tzinfo=UTC), "batch_id": 1, "body": json.dumps(body)}


def day(n, hour=12, minute=0):
    return NOON + dt.timedelta(days=n, hours=hour - 12, minutes=minute)


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    """Plant 1 loses a hundredth of its output a day; plant 2 is registered and silent; plant 3 is not registered."""
    root = tmp_path_factory.mktemp("fleet")
    messages = []
    for n in range(4):
        share = 0.8 - 0.01 * n
        messages += [reading(1, day(n, 12, m), 1000 * share, 6 * share, 1.0) for m in (0, 10, 20)]
        if n != 2:
            messages += [reading(1, day(n, 15, m), 500 * share, 6 * share, 1.0) for m in (5, 170)]
    messages.append(reading(3, day(3, 18), 1.0))
    simulated = [(s, day(n, h), w) for s in (1, 2) for n in range(5) for h, w in ((0, -1.0), (12, 1000.0), (15, 1000.0))]
    tables = {
        "reading_messages": messages,
        "daily_pages": [],
        "scrape_runs": [],
        "plant_sites": [
            {"site_id": s, "feed": "json", "tz": "UTC", "lat": 1.0, "lon": 2.0, "rated_w": w, "commissioned": dt.date(2025, 3, 1)}
            for s, w in ((1, 2000.0), (2, 0.0))
        ],
        "simulator_output": [{"site_id": s, "ts": ts, "ac_w": w, "run_at": NOON.replace(tzinfo=UTC)} for s, ts, w in simulated],
        "weather_grid": [
            {
                "cell_lat": 2, "cell_lon": 4, "ts_utc": day(n, h).replace(tzinfo=UTC), "issued_at": day(n, 0).replace(tzinfo=UTC),
                "temp_k": 290.0, "wind_u": 1.0, "wind_v": 0.0, "cloud_pct": 10.0, "ghi_clear": 800.0,
            }
            for n in range(5) for h in (12, 15)
        ],
    }
    for name, rows in tables.items():
        schema = TABLE_SCHEMAS[name]
        values = [tuple(row.get(field) for field in schema.names) for row in rows]
        spark.createDataFrame(values, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def found(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_availability_counts_steps_that_are_over(spark, fleet):
    got = found(owners.plant_availability(spark, fleet), "site_id", "month")
    # The newest reading is at 18:00 of the fourth day: eight steps are over, four of them in April.
    assert {key: (r.n_daylight, r.n_available, r.availability) for key, r in got.items()} == {
        (1, "2025-03"): (4, 4, 1.0), (1, "2025-04"): (4, 3, 0.75), (2, "2025-03"): (4, 0, 0.0), (2, "2025-04"): (4, 0, 0.0),
    }


def test_first_and_last_readings_tell_which_steps_have_any(spark):
    rng, epoch, width = random.Random(5), dt.datetime(1970, 1, 1), dt.timedelta(hours=3)
    # Made-up times on both sides of 1970, some repeated and some of no known plant.
    at = [(rng.choice([1, 2, None]), epoch + dt.timedelta(minutes=20 * rng.randrange(-400, 400))) for _ in range(250)]
    at += [*at[:20], (1, epoch + 150 * width), (2, epoch + 152 * width - dt.timedelta(microseconds=1))]
    steps = [(s, epoch + dt.timedelta(minutes=m)) for s in (1, 2) for m in range(-9000, 30000, 50)]
    schema = "site_id long, ts timestamp_ntz"
    ends = first_and_last(spark.createDataFrame(at, schema), 3 * 3600)
    found = readings_within(spark.createDataFrame(steps, schema), ends, 0, 3 * 3600, closed=False)
    want = {(s, ts) for s, ts in steps if any(site == s and ts <= t < ts + width for site, t in at)}
    assert {(r.site_id, r.ts) for r in found.collect()} == want and 0 < len(want) < len(steps)
    assert first_and_last(spark.createDataFrame([], schema), 3 * 3600).isEmpty()


def test_monthly_report(spark, fleet):
    got = found(owners.monthly_plant_report(spark, fleet), "site_id", "month")
    march, april, silent = got[1, "2025-03"], got[1, "2025-04"], got[2, "2025-04"]
    assert (march.n_days, march.energy_used_kwh, march.outage_kwh) == (2, 2.0, 0.0)
    assert march.energy_kwh == pytest.approx(6 * (0.8 + 0.79)) and march.specific_yield == pytest.approx(3 * 1.59)
    assert march.performance_ratio == pytest.approx(0.795) and march.net_export_kwh == pytest.approx(7.54)
    # The third day lacks a step, so only the fourth tells of performance.
    assert april.performance_ratio == pytest.approx(0.77) and april.outage_kwh == 3.0 and april.availability == 0.75
    assert (silent.n_days, silent.energy_kwh, silent.specific_yield, silent.performance_ratio) == (0, 0.0, None, None)
    assert silent.outage_kwh == 12.0 and got[3, "2025-04"].availability is None


def test_soiling_trend(spark, fleet):
    (plant,) = owners.soiling_trend(spark, fleet).collect()
    assert (plant.site_id, plant.n_days) == (1, 3) and plant.slope_per_day == pytest.approx(-0.01)
    assert owners.soiling_trend(spark, fleet, max_cloud=5).isEmpty()


def test_shading_profile(spark, fleet):
    got = found(owners.shading_profile(spark, fleet), "site_id", "slot")
    assert got.keys() == {(1, "12:00:00"), (1, "15:00:00")}
    noon, later = got[1, "12:00:00"], got[1, "15:00:00"]
    assert (noon.n_steps, later.n_steps) == (4, 3)
    usual = (0.8 + 0.79 + 0.78 + 0.77 + (0.8 + 0.79 + 0.77) / 2) / 7
    assert noon.ratio == pytest.approx(0.785) and noon.relative == pytest.approx(0.785 / usual)
    assert later.ratio == pytest.approx(2.36 / 6) and later.relative == pytest.approx(2.36 / 6 / usual)
