"""Stored versions of the energy model, on made-up months."""

import datetime as dt

import pytest

from sunfleet.plans import models


@pytest.fixture
def months(spark, monkeypatch):
    """Let the model's rows be those of some months, each with 40 intervals and energy in proportion to power."""

    def use(**scales):
        rows = [
            (n % 4, dt.datetime(2025, int(month[1:]), 1 + n // 4), [float(n)] + [0.0] * 6, scale * n)
            for month, scale in scales.items() for n in range(40)
        ]
        table = spark.createDataFrame(rows, "site_id long, ts timestamp_ntz, features array<double>, label double")
        monkeypatch.setattr(models, "model_features", lambda *_: table)

    monkeypatch.setattr(models, "ENERGY_SETTINGS", {**models.ENERGY_SETTINGS, "maxIter": 3, "maxDepth": 4})
    return use


def refresh(spark, store):
    rows = models.energy_model_refresh(spark, "", str(store), min_train=40).orderBy("month").collect()
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows]


def versions(store):
    return {path.name for path in (store / "models").iterdir()}


def test_each_month_is_trained_once_and_the_better_version_stays(spark, months, tmp_path):
    months(m1=1.0, m2=1.0, m3=9.0, m4=1.0)
    first = refresh(spark, tmp_path)
    assert [(r[0], r[1], r[2]) for r in first] == [("2025-02", 40, 40), ("2025-03", 80, 40), ("2025-04", 120, 40)]
    february, march, april = first
    assert february[4] == pytest.approx((40**2 - 1) / 12) and february[3] < february[4] and february[5] is None
    # The third month was unlike all others, so the version that had learned from it isn't taken into use.
    assert april[3] > april[5] and april[6] == march[6] != "2025-04"

    stored = versions(tmp_path)
    assert refresh(spark, tmp_path) == first and versions(tmp_path) == stored and len(stored) == 3

    months(m1=1.0, m2=1.0, m3=9.0, m4=1.0, m5=1.0)
    assert refresh(spark, tmp_path)[:3] == first and len(versions(tmp_path) - stored) == 1


def test_too_few_rows_give_no_version(spark, months, tmp_path):
    months(m1=1.0, m2=1.0)
    assert models.energy_model_refresh(spark, "", str(tmp_path), min_train=41).isEmpty()
    months()
    assert models.energy_model_refresh(spark, "", str(tmp_path), min_train=41).isEmpty()
