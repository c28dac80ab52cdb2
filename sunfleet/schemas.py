"""Column names and explicit schemas shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The eight reading measures, in the order the monitoring page shows them.
MEASURES = [
    "energy_kwh",
    "yield_kwh_per_kw",
    "power_w",
    "avg_power_w",
    "normalised",
    "temp_c",
    "energy_used_kwh",
    "power_used_w",
]

READING_COLUMNS = ["site_id", "ts", *MEASURES, "net_export_kwh"]

READINGS_SCHEMA = StructType(
    [StructField("site_id", LongType()), StructField("ts", TimestampNTZType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
    + [StructField("net_export_kwh", DoubleType())]
)

# Keys of a pushed JSON reading and of a published record, with the
# readings column each maps to.
RECORD_KEYS = {
    "Energy(kWh)": "energy_kwh",
    "Efficiency(kWh/kW)": "yield_kwh_per_kw",
    "Power(W)": "power_w",
    "Average(W)": "avg_power_w",
    "Normalised(kW/kW)": "normalised",
    "Temperature(C)": "temp_c",
    "Energy Used(kWh)": "energy_used_kwh",
    "Power Used(W)": "power_used_w",
}
RECORD_TIME_KEY = "Datetime"

# Page cells by position: name of the cell and the unit text that follows
# its number.  The voltage cell never holds a value and is not kept.
PAGE_CELLS = [
    ("date", None),
    ("clock", None),
    ("energy_kwh", "kWh"),
    ("yield_kwh_per_kw", "kWh/kW"),
    ("power_w", "W"),
    ("avg_power_w", "W"),
    ("normalised", "kW/kW"),
    ("temp_c", "C"),
    ("voltage", "V"),
    ("energy_used_kwh", "kWh"),
    ("power_used_w", "W"),
]

WEATHER_COLUMNS = ["temp_air_c", "wind_ms", "cloud_pct", "ghi"]

PLANT_SITES_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("site_name", StringType()),
        StructField("feed", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("tz", StringType()),
        StructField("rated_w", DoubleType()),
        StructField("equipment_id", IntegerType()),
        StructField("modules_per_string", IntegerType()),
        StructField("strings", IntegerType()),
        StructField("surface_tilt", DoubleType()),
        StructField("surface_azimuth", DoubleType()),
        StructField("albedo", DoubleType()),
        StructField("url_template", StringType()),
        StructField("commissioned", DateType()),
    ]
)

EQUIPMENT_SCHEMA = StructType(
    [
        StructField("equipment_id", IntegerType()),
        StructField("module_name", StringType()),
        StructField("inverter_name", StringType()),
        StructField("module_w", DoubleType()),
        StructField("gamma", DoubleType()),
        StructField("inverter_w", DoubleType()),
        StructField("inverter_eff", DoubleType()),
        StructField("a", DoubleType()),
        StructField("b", DoubleType()),
        StructField("delta_t", DoubleType()),
    ]
)

SCRAPE_RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("site_id", LongType()),
        StructField("as_of", DateType()),
        StructField("days_back", IntegerType()),
        StructField("started_at", TimestampType()),
        StructField("status", StringType()),
        StructField("pages_landed", IntegerType()),
    ]
)

DAILY_PAGES_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("run_id", LongType()),
        StructField("site_id", LongType()),
        StructField("day", DateType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("html", StringType()),
    ]
)

READING_MESSAGES_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("batch_id", LongType()),
        StructField("body", StringType()),
    ]
)

WEATHER_GRID_SCHEMA = StructType(
    [
        StructField("cell_lat", IntegerType()),
        StructField("cell_lon", IntegerType()),
        StructField("ts_utc", TimestampType()),
        StructField("issued_at", TimestampType()),
        StructField("temp_k", DoubleType()),
        StructField("wind_u", DoubleType()),
        StructField("wind_v", DoubleType()),
        StructField("cloud_pct", DoubleType()),
        StructField("ghi_clear", DoubleType()),
    ]
)

SIMULATOR_OUTPUT_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("ac_w", DoubleType()),
        StructField("run_at", TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "plant_sites": PLANT_SITES_SCHEMA,
    "equipment_specs": EQUIPMENT_SCHEMA,
    "scrape_runs": SCRAPE_RUNS_SCHEMA,
    "daily_pages": DAILY_PAGES_SCHEMA,
    "reading_messages": READING_MESSAGES_SCHEMA,
    "weather_grid": WEATHER_GRID_SCHEMA,
    "simulator_output": SIMULATOR_OUTPUT_SCHEMA,
}

__all__ = [
    "EQUIPMENT_SCHEMA",
    "MEASURES",
    "PAGE_CELLS",
    "READINGS_SCHEMA",
    "READING_COLUMNS",
    "RECORD_KEYS",
    "RECORD_TIME_KEY",
    "TABLE_SCHEMAS",
    "WEATHER_COLUMNS",
]
