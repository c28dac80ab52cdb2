"""Equipment, tilt, own use and like-weather comparisons against values worked out by hand or by brute force."""

import datetime as dt
import math
import random
from statistics import fmean

import pytest

from sunfleet.plans import daily, equipment

NOON = dt.datetime(2025, 5, 31, 12)


def after(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def test_equipment_ranks_by_the_median_plant(spark):
    plants = spark.createDataFrame(
        [(1, 7, 0.9), (2, 7, 0.5), (3, 7, 0.8), (4, 7, 0.5), (5, 8, 0.65), (6, 9, 0.7), (7, None, 0.1), (8, 99, 0.1)],
        "site_id long, equipment_id int, plant_ratio double",
    )
    sets = spark.createDataFrame([(n, f"m{n}", f"i{n}") for n in (7, 8, 9, 10)], "equipment_id int, module_name string, inverter_name string")
    got = [tuple(row) for row in equipment.rank_equipment(plants, sets).orderBy("rank").collect()]
    assert [row[:4] + row[5:] for row in got] == [(7, "m7", "i7", 4, 2, 1), (8, "m8", "i8", 1, 5, 2), (9, "m9", "i9", 1, 6, 3)]
    assert [row[4] for row in got] == pytest.approx([0.65, 0.65, 0.7])


def test_clipping_loss_counts_only_what_is_above_the_limit(spark):
    rows = [(1, after(0), 6000.0, 5000.0), (1, after(180), 4000.0, 5000.0), (1, after(24 * 60), 5000.0, 5000.0), (1, after(27 * 60), 0.0, 5000.0)]
    power = spark.createDataFrame(rows, "site_id long, ts timestamp_ntz, unlimited_w double, inverter_w double")
    got = [tuple(row)[1:] for row in equipment.lost_above_limit(power).orderBy("day").collect()]
    assert got == [(dt.date(2025, 5, 31), 1, 3.0, 27.0), (dt.date(2025, 6, 1), 0, 0.0, 15.0)]


def light(row, tilt):
    """Light on a panel by plain arithmetic; None if the sun is too low."""
    _, at, cloud, ghi, lat, lon, albedo, _ = row
    sun = math.radians(23.45 * math.sin(math.radians(360 * (284 + at.timetuple().tm_yday) / 365)))
    turn = math.radians(15 * (at.hour + at.minute / 60 - 12) + lon)

    def height(x):
        x = math.radians(x)
        return math.sin(x) * math.sin(sun) + math.cos(x) * math.cos(sun) * math.cos(turn)

    if height(lat) < 0.1:
        return None
    diffuse, flat = ghi * cloud / 100, math.cos(math.radians(tilt))
    seen = height(lat - tilt if lat >= 0 else lat + tilt)
    return (ghi - diffuse) * max(seen, 0) / height(lat) + diffuse * (1 + flat) / 2 + ghi * albedo * (1 - flat) / 2


def test_best_tilt_equals_trying_every_tilt(spark):
    numbers = random.Random(5)
    plants = {1: (52.1, 5.3, 0.2, 35.5), 2: (-33.9, 151.2, 0.25, 0.0), 3: (0.0, -60.0, 0.0, 90.0), 4: (10.0, 20.0, 0.2, 10.0)}
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (site, start + dt.timedelta(days=n, hours=hour), numbers.uniform(0, 100), 0.0 if site == 4 else numbers.uniform(0, 900), *place)
        for site, place in plants.items() for n in (3, 90, 200) for hour in range(0, 24, 3)
    ]
    schema = "site_id long, ts_utc timestamp, cloud_pct double, ghi double, lat double, lon double, albedo double, surface_tilt double"
    got = {row.site_id: row for row in equipment.compare_tilts(spark.createDataFrame(rows, schema)).collect()}
    assert got.keys() == plants.keys()
    for site, (*_, present) in plants.items():
        sums = {t: math.fsum(light(r, t) or 0 for r in rows if r[0] == site) for t in [*range(91), present]}
        best = max(range(91), key=sums.get)
        assert got[site].best_tilt == best
        assert got[site].gain == (pytest.approx(sums[best] / sums[present] - 1) if sums[present] else None)


def test_own_use_splits_energy_by_stretch_of_time(spark):
    rows = [
        (1, after(0), 9e9, 9e9),  # The day's first reading covers no known time.
        (1, after(30), 4000.0, 1000.0),  # 2 kWh made, 0.5 used: 1.5 exported.
        (1, after(90), 1000.0, 3000.0),  # 1 made, 3 used: 2 imported.
        (1, after(120), -10.0, 0.0),
        (1, after(24 * 60), 5.0, 5.0),
        (1, after(25 * 60), 0.0, 2000.0),
        (2, after(0), 1.0, 1.0),
    ]
    readings = spark.createDataFrame(rows, "site_id long, ts timestamp_ntz, avg_power_w double, power_used_w double")
    may, june = (tuple(row) for row in daily.own_use(readings).orderBy("month").collect())
    assert may == (1, "2025-05", 3.0, 3.5, 1.5, 1.5, 2.0, 0.5, pytest.approx(1.5 / 3.5))
    assert june == (1, "2025-06", 0.0, 2.0, 0.0, 0.0, 2.0, None, 0.0)


def test_similar_days_equal_brute_force(spark):
    numbers, k, reach = random.Random(3), 3, 10
    rows = [
        (site, NOON + dt.timedelta(days=n, hours=h), numbers.choice([None, float("nan"), 0.0, 10.0, 20.0, 35.5]), numbers.choice([0.0, 100.0, 250.0]))
        for site in (1, 2) for n in range(30) for h in (0, 3) if numbers.random() < 0.8
    ]
    known = [r for r in rows if r[2] is not None and r[2] == r[2]]
    expected = {}
    for site, ts, cloud, power in known:
        ages = {(ts - t).days: (c, p) for s, t, c, p in known if s == site and t.time() == ts.time() and 1 <= (ts - t).days <= reach}
        if len(ages) >= k:
            near = sorted(ages, key=lambda age: (abs(ages[age][0] - cloud), age))[:k]
            expected.setdefault((site, ts.date()), []).append((power, fmean(ages[age][1] for age in near)))
    table = spark.createDataFrame(rows, "site_id long, ts timestamp_ntz, cloud_pct double, power double")
    got = {(r.site_id, r.day): r for r in daily.against_similar_days(table, k, reach).collect()}
    assert got.keys() == expected.keys() and len(got) > 20
    for key, pairs in expected.items():
        actual, usual = (sum(side) * 3 / 1000 for side in zip(*pairs))
        assert (got[key].n_intervals, got[key].actual_kwh, got[key].usual_kwh) == (len(pairs), pytest.approx(actual), pytest.approx(usual))
        assert got[key].ratio == (pytest.approx(actual / usual) if usual else None)
