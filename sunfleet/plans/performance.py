"""Three-hour comparison of actual against expected power, and what builds on it.

Each plant's buckets are ``[start, start + 3 h)`` on its wall clock, starting
at hours congruent to its fixed UTC offset modulo 3 (so they line up with
weather and simulator steps, which fall on 00:00 UTC multiples of 3 h).
Plants missing from the register use offset 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunfleet.functions.numeric import round_half_even, zero_if_missing
from sunfleet.functions.performance import UNDERPERFORMING, performance_class, performance_factor
from sunfleet.functions.timecols import MICROS_PER_SECOND, ntz_from_micros, ntz_micros
from sunfleet.operators.dedupe import best_per_key
from sunfleet.operators.dims import with_plant_offset
from sunfleet.operators.resample import THREE_HOURS_S, bucket_means, densify, drop_last_buckets
from sunfleet.operators.runs import consecutive_buckets
from sunfleet.plans.readings import fleet_readings
from sunfleet.plans.weather import expected_power, site_weather
from sunfleet.schemas import MEASURES, WEATHER_COLUMNS
from sunfleet.sources.tables import read_table

BUCKET_MEASURES = [*MEASURES, "net_export_kwh"]
# Buckets dropped from the end of each plant's dense series before the
# weather join (the newest, still-filling intervals).
TRAILING_BUCKETS_DROPPED = 4


def plant_buckets(spark: SparkSession, root: str, readings: DataFrame | None = None) -> DataFrame:
    """Three-hour means of every measure and ``n_readings``, non-empty buckets only."""
    readings = readings if readings is not None else fleet_readings(spark, root)
    sites = read_table(spark, root, "plant_sites")
    located = with_plant_offset(readings, sites)
    return bucket_means(located, THREE_HOURS_S, BUCKET_MEASURES, F.col("offset_s"))


def weather_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Dense three-hour means, clipped to the weather overlap, joined to site weather.

    Dense from each plant's first to last non-empty bucket; kept from the
    plant's earliest site-weather time through the fifth-last dense bucket.
    """
    dense = densify(plant_buckets(spark, root), THREE_HOURS_S)
    clipped = drop_last_buckets(dense, TRAILING_BUCKETS_DROPPED, THREE_HOURS_S)
    weather = site_weather(spark, root)
    first_weather = weather.groupBy("site_id").agg(F.min("ts").alias("_first_weather"))
    clipped = clipped.join(first_weather, "site_id").where(F.col("ts") >= F.col("_first_weather"))
    return clipped.join(weather, ["site_id", "ts"]).select(
        "site_id", "ts", "n_readings", *BUCKET_MEASURES, *WEATHER_COLUMNS
    )


def expected_from_simulator(spark: SparkSession, root: str, drop_run_tail: bool = False) -> DataFrame:
    """One expected-power value per plant and time, the newest simulator run winning.

    ``expected_w`` is the run's ``ac_w`` with NaN or null as 0; negative values
    are kept.  With ``drop_run_tail`` each run's last step is discarded first.
    """
    sim = read_table(spark, root, "simulator_output")
    if drop_run_tail:
        per_run = Window.partitionBy("site_id", "run_at")
        sim = sim.withColumn("_run_end", F.max("ts").over(per_run)).where(
            F.col("ts") < F.col("_run_end")
        )
    latest = best_per_key(sim, ["site_id", "ts"], ["run_at"], ["ac_w", "run_at"])
    return latest.select("site_id", "ts", zero_if_missing(F.col("ac_w")).alias("expected_w"), "run_at")


def classify(df: DataFrame) -> DataFrame:
    """Add factor and class from ``actual_w`` / ``expected_w``.

    The factor is computed while a missing actual is still null (factor 0);
    the class then sees the missing actual as 0.
    """
    factor = performance_factor(F.col("actual_w"), F.col("expected_w"))
    return df.withColumn("performance_factor", factor).withColumn(
        "performance_class",
        performance_class(
            F.col("performance_factor"), F.coalesce(F.col("actual_w"), F.lit(0.0)), F.col("expected_w")
        ),
    )


def underperforming_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each plant's three-hour intervals against the simulator, with factor and class."""
    return compare_intervals(plant_buckets(spark, root), expected_from_simulator(spark, root))


def compare_intervals(buckets: DataFrame, expected: DataFrame) -> DataFrame:
    """Intervals with readings against ``expected (site_id, ts, expected_w)``, with factor and class."""
    buckets = buckets.select("site_id", "ts", "n_readings", F.col("power_w").alias("actual_w"))
    expected = expected.select("site_id", "ts", "expected_w")
    return classify(buckets.join(expected, ["site_id", "ts"])).select(
        "site_id", "ts", "n_readings", "actual_w", "expected_w", "performance_factor", "performance_class"
    )


REPORT_COLUMNS = [
    "site_id",
    "ts",
    "n_readings",
    "actual_w",
    "expected_w",
    "yield_kwh_per_kw",
    "performance_factor",
    "performance_class",
]


def comparison(buckets: DataFrame, expected: DataFrame) -> DataFrame:
    """Dense, clipped buckets against an expectation table, classified."""
    joined = buckets.select(
        "site_id", "ts", "n_readings", F.col("power_w").alias("actual_w"), "yield_kwh_per_kw"
    ).join(expected.select("site_id", "ts", "expected_w"), ["site_id", "ts"])
    classified = classify(joined)
    return classified.withColumns(
        {
            "actual_w": F.coalesce(F.col("actual_w"), F.lit(0.0)),
            "yield_kwh_per_kw": F.coalesce(F.col("yield_kwh_per_kw"), F.lit(0.0)),
        }
    ).select(*REPORT_COLUMNS)


def performance_report(spark: SparkSession, root: str) -> DataFrame:
    """The full comparison report against the simulator's expectation."""
    expected = expected_from_simulator(spark, root, drop_run_tail=True)
    return comparison(weather_buckets(spark, root), expected)


def performance_report_modelled(spark: SparkSession, root: str) -> DataFrame:
    """The comparison report against the closed-form expected power."""
    modelled = expected_power(spark, root)
    last = modelled.groupBy("site_id").agg(F.max("ts").alias("_last"))
    trimmed = modelled.join(last, "site_id").where(F.col("ts") < F.col("_last")).drop("_last")
    return comparison(weather_buckets(spark, root), trimmed)


def _spans(rows: DataFrame, extra: dict) -> DataFrame:
    runs = consecutive_buckets(rows, THREE_HOURS_S)
    return runs.groupBy("site_id", "run_id").agg(
        F.min("ts").alias("start_ts"),
        ntz_from_micros(ntz_micros(F.max("ts")) + THREE_HOURS_S * MICROS_PER_SECOND).alias("end_ts"),
        F.count(F.lit(1)).alias("n_buckets"),
        *[col.alias(name) for name, col in extra.items()],
    ).drop("run_id")


def interval_outages(spark: SparkSession, root: str) -> DataFrame:
    """Spans of consecutive buckets with no readings although power was expected."""
    report = performance_report(spark, root)
    dark = report.where((F.col("n_readings") == 0) & (F.col("expected_w") > 0))
    return _spans(dark, {"expected_kwh": F.sum(F.col("expected_w") * 3 / 1000)})


def underperformance_streaks(spark: SparkSession, root: str, min_len: int = 2) -> DataFrame:
    """Runs of at least ``min_len`` consecutive underperforming buckets per plant."""
    report = performance_report(spark, root)
    under = report.where(F.col("performance_class") == UNDERPERFORMING)
    spans = _spans(under, {"mean_factor": F.avg("performance_factor")})
    return spans.where(F.col("n_buckets") >= min_len)


def class_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and share of intervals in each class per plant."""
    report = performance_report(spark, root)
    counts = report.groupBy("site_id", F.to_date("ts").alias("day"), "performance_class").agg(
        F.count(F.lit(1)).alias("n_intervals")
    )
    per_day = Window.partitionBy("site_id", "day")
    return counts.withColumn("share", F.col("n_intervals") / F.sum("n_intervals").over(per_day))


def class_codes(spark: SparkSession, root: str) -> DataFrame:
    """Performance classes of the report coded 0, 1, 2… in alphabetical order."""
    return code_classes(performance_report(spark, root))


def code_classes(report: DataFrame) -> DataFrame:
    """The code of each class in a report, and its number of intervals."""
    counts = report.groupBy("performance_class").agg(F.count(F.lit(1)).alias("n"))
    # At most five class names remain after the aggregation, so this
    # unpartitioned numbering window is over a handful of rows.
    order = Window.orderBy("performance_class")
    return counts.select(
        "performance_class", (F.row_number().over(order) - 1).cast("int").alias("code"), "n"
    )


def plant_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard figures per plant over the joined three-hour means."""
    buckets = weather_buckets(spark, root)
    rated = read_table(spark, root, "plant_sites").select("site_id", "rated_w")
    stats = buckets.groupBy("site_id").agg(
        (F.max("avg_power_w") / 1000).alias("max_avg_power_kw"),
        F.median("power_w").alias("_median_power_w"),
        F.max("net_export_kwh").alias("max_net_export_kwh"),
        F.max("yield_kwh_per_kw").alias("max_yield"),
    )
    joined = stats.join(rated, "site_id", "left")
    cf = F.when(F.col("rated_w") != 0, F.col("_median_power_w") / F.col("rated_w"))
    return joined.select(
        "site_id",
        round_half_even(F.col("max_avg_power_kw"), 2).alias("max_avg_power_kw"),
        round_half_even(cf, 2).alias("capacity_factor"),
        round_half_even(F.col("max_net_export_kwh"), 2).alias("max_net_export_kwh"),
        round_half_even(F.col("max_yield"), 2).alias("max_yield"),
    )
