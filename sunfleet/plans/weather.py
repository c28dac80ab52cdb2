"""Weather at each plant, and expected AC power from a closed-form array model.

The gridded feed keeps every forecast issue.  Site weather picks the latest
issue per cell and valid time, moves it to the plant's wall clock and
derives air temperature, wind speed and cloud-scaled irradiance.

Expected power is a table-level temperature-corrected array estimate:

* cell temperature (King, Boyson and Kratochvil, 2004):
  ``t_cell = temp_air_c + ghi · exp(a + b · wind_ms) + ghi / 1000 · delta_t``
* DC power (PVWatts-style temperature coefficient):
  ``dc = modules · module_w · ghi / 1000 · (1 + gamma · (t_cell − 25))``
* AC power: ``dc · inverter_eff`` limited to ``[0, inverter_w]``; any missing
  input makes it 0 (zero-filled before the limit).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.functions.numeric import nan_to_null
from sunfleet.functions.timecols import instant_to_wall, wall_to_instant
from sunfleet.operators.dedupe import best_per_key
from sunfleet.operators.dims import plant_clocks
from sunfleet.schemas import WEATHER_COLUMNS
from sunfleet.sources.tables import read_table

WEATHER_VALUES = ["temp_k", "wind_u", "wind_v", "cloud_pct", "ghi_clear"]
ZERO_KELVIN_C = 273.15
# Cloud-cover irradiance scaling (Larson, Nonnenmacher and Coimbra, 2016):
# ghi = ghi_clear · (CLEAR_FLOOR + CLEAR_SPAN · (1 − cloud_pct / 100)).
CLEAR_FLOOR = 0.35
CLEAR_SPAN = 0.65

# Reference SQL (DuckDB) for site weather: latest issue per cell and valid
# time, moved to each plant's wall clock.  NaN is matched by its text, since
# DuckDB's isnan misses some NaN bit patterns that Parquet files carry.
SITE_WEATHER_SQL = """
WITH latest AS (
  SELECT * FROM weather_grid
  QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon, ts_utc ORDER BY issued_at DESC) = 1
), plants AS (
  SELECT site_id, tz, CAST(round(lat * 2) AS INTEGER) AS cell_lat, CAST(round(lon * 2) AS INTEGER) AS cell_lon
  FROM plant_sites WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT p.site_id,
       timezone(p.tz, w.ts_utc) AS ts,
       (CASE WHEN lower(CAST(w.temp_k AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE w.temp_k END) - 273.15 AS temp_air_c,
       sqrt((CASE WHEN lower(CAST(w.wind_u AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE w.wind_u END) ^ 2 + (CASE WHEN lower(CAST(w.wind_v AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE w.wind_v END) ^ 2) AS wind_ms,
       w.cloud_pct,
       (CASE WHEN lower(CAST(w.ghi_clear AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE w.ghi_clear END) * (0.35 + 0.65 * (1 - (CASE WHEN lower(CAST(w.cloud_pct AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE w.cloud_pct END) / 100)) AS ghi
FROM latest w JOIN plants p USING (cell_lat, cell_lon)
"""


def weather_load(spark: SparkSession, root: str) -> DataFrame:
    """The gridded feed with its declared schema, every issue kept once.

    Exact repeats of (cell, valid time, issue) collapse to one row; NaN
    values become null.
    """
    grid = read_table(spark, root, "weather_grid")
    deduped = best_per_key(
        grid, ["cell_lat", "cell_lon", "ts_utc", "issued_at"], [], WEATHER_VALUES
    )
    return deduped.select(
        "cell_lat",
        "cell_lon",
        "ts_utc",
        "issued_at",
        *[nan_to_null(F.col(c)).alias(c) for c in WEATHER_VALUES],
    )


def plant_cells(sites: DataFrame) -> DataFrame:
    """Plants with coordinates, their grid cell (round(deg × 2), halves away from 0) and clock."""
    located = sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    clocks = plant_clocks(located)
    return located.select(
        "site_id",
        F.round(F.col("lat") * 2).cast("int").alias("cell_lat"),
        F.round(F.col("lon") * 2).cast("int").alias("cell_lon"),
    ).join(clocks.select("site_id", "offset_s"), "site_id")


def derive_weather(temp_k: Column, wind_u: Column, wind_v: Column, cloud_pct: Column, ghi_clear: Column) -> dict:
    """°C, wind speed and cloud-scaled irradiance; null or NaN inputs give null."""
    t, u, v, c, g = (nan_to_null(x) for x in (temp_k, wind_u, wind_v, cloud_pct, ghi_clear))
    return {
        "temp_air_c": t - ZERO_KELVIN_C,
        "wind_ms": F.sqrt(u * u + v * v),
        "cloud_pct": cloud_pct,
        "ghi": g * (CLEAR_FLOOR + CLEAR_SPAN * (1 - c / 100)),
    }


def _weather_for_cells(spark: SparkSession, root: str, cells: DataFrame) -> DataFrame:
    """Grid rows of the plants' cells only (semi-join on a broadcast cell list)."""
    grid = read_table(spark, root, "weather_grid")
    wanted = cells.select("cell_lat", "cell_lon").distinct()
    return grid.join(wanted, ["cell_lat", "cell_lon"], "left_semi")


def weather_at_plants(spark: SparkSession, root: str) -> DataFrame:
    """Weather at each plant by instant (``ts_utc``), latest issue per valid time, with the offset of its clock."""
    cells = plant_cells(read_table(spark, root, "plant_sites"))
    grid = _weather_for_cells(spark, root, cells)
    latest = best_per_key(grid, ["cell_lat", "cell_lon", "ts_utc"], ["issued_at"], WEATHER_VALUES)
    derived = derive_weather(*[F.col(c) for c in WEATHER_VALUES])
    return latest.join(cells, ["cell_lat", "cell_lon"]).select(
        "site_id", "ts_utc", "offset_s", *[col.alias(name) for name, col in derived.items()]
    )


def site_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather at each plant on its wall clock, latest issue per valid time."""
    wall_clock = instant_to_wall(F.col("ts_utc"), F.col("offset_s"))
    return weather_at_plants(spark, root).select("site_id", wall_clock.alias("ts"), *WEATHER_COLUMNS)


def plant_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Plants with known equipment: array size and equipment constants."""
    sites = read_table(spark, root, "plant_sites").select(
        "site_id", "equipment_id", "modules_per_string", "strings"
    )
    equipment = read_table(spark, root, "equipment_specs")
    return sites.join(equipment, "equipment_id").select(
        "site_id",
        (F.col("modules_per_string") * F.col("strings")).alias("modules"),
        "module_w",
        "gamma",
        "inverter_w",
        "inverter_eff",
        "a",
        "b",
        "delta_t",
    )


def unlimited_power(weather: DataFrame, arrays: DataFrame) -> DataFrame:
    """``(site_id, ts, unlimited_w, inverter_w)``: AC power that each array would give if its inverter had no limit."""
    w = weather.join(arrays, "site_id")
    ghi = F.col("ghi")
    t_cell = (
        F.col("temp_air_c")
        + ghi * F.exp(F.col("a") + F.col("b") * F.col("wind_ms"))
        + ghi / 1000 * F.col("delta_t")
    )
    dc = F.col("modules") * F.col("module_w") * ghi / 1000 * (1 + F.col("gamma") * (t_cell - 25))
    ac = F.coalesce(nan_to_null(dc * F.col("inverter_eff")), F.lit(0.0))
    return w.select("site_id", "ts", ac.alias("unlimited_w"), "inverter_w")


def limited_power() -> Column:
    """Output within what the inverter can deliver, from the columns of :func:`unlimited_power`."""
    limited = F.least(F.greatest(F.col("unlimited_w"), F.lit(0.0)), F.col("inverter_w"))
    return F.coalesce(limited, F.lit(0.0))


def array_ac_power(weather: DataFrame, arrays: DataFrame) -> DataFrame:
    """Expected AC power of each weather row whose plant has known equipment."""
    return unlimited_power(weather, arrays).select("site_id", "ts", limited_power().alias("expected_w"))


def expected_power(spark: SparkSession, root: str) -> DataFrame:
    """Expected AC power of every plant at every site-weather step."""
    return array_ac_power(site_weather(spark, root), plant_arrays(spark, root))


def power_forecast(spark: SparkSession, root: str, as_of: _dt.date | str = "2025-06-30", days: int = 12) -> DataFrame:
    """AC power for the ``days`` after ``as_of``, using only weather issued by then.

    The cutoff is 00:00 of ``as_of`` on each plant's clock.  Per cell and valid
    time the latest issue at or before the cutoff is used; wall-clock times
    from ``as_of`` 00:00 to ``as_of + days`` 00:00 are kept, both included.
    """
    day = _dt.date.fromisoformat(str(as_of))
    start = F.expr(f"TIMESTAMP_NTZ'{day.isoformat()} 00:00:00'")
    end = F.expr(f"TIMESTAMP_NTZ'{(day + _dt.timedelta(days=days)).isoformat()} 00:00:00'")
    cells = plant_cells(read_table(spark, root, "plant_sites"))
    grid = _weather_for_cells(spark, root, cells)
    # Loose instant bounds (any UTC offset lies within ±1 day) that reach the
    # Parquet scan as pushed filters; the exact cut follows per plant.
    lo = F.expr(f"TIMESTAMP'{(day - _dt.timedelta(days=1)).isoformat()} 00:00:00Z'")
    hi = F.expr(f"TIMESTAMP'{(day + _dt.timedelta(days=days + 1)).isoformat()} 00:00:00Z'")
    grid = grid.where(F.col("ts_utc").between(lo, hi) & (F.col("issued_at") <= hi))
    joined = grid.join(cells, ["cell_lat", "cell_lon"]).where(
        F.col("issued_at") <= wall_to_instant(start, F.col("offset_s"))
    )
    latest = best_per_key(joined, ["site_id", "ts_utc"], ["issued_at"], ["offset_s", *WEATHER_VALUES])
    derived = derive_weather(*[F.col(c) for c in WEATHER_VALUES])
    weather = latest.select(
        "site_id",
        instant_to_wall(F.col("ts_utc"), F.col("offset_s")).alias("ts"),
        *[col.alias(name) for name, col in derived.items()],
    ).where(F.col("ts").between(start, end))
    return array_ac_power(weather, plant_arrays(spark, root))


def weather_revision_spread(spark: SparkSession, root: str) -> DataFrame:
    """How much successive issues disagree about one cell and valid time."""
    issues = weather_load(spark, root)
    return (
        issues.groupBy("cell_lat", "cell_lon", "ts_utc")
        .agg(
            F.count(F.lit(1)).alias("n_issues"),
            (F.max("cloud_pct") - F.min("cloud_pct")).alias("cloud_spread"),
            (F.max("temp_k") - F.min("temp_k")).alias("temp_spread"),
        )
        .where(F.col("n_issues") >= 2)
    )
