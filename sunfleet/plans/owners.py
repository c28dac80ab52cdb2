"""What plant owners are told: availability, monthly figures, soiling and shade.

All of it starts from the simulator's three-hour steps.  A step covers the time from its
``ts`` up to the next one, and the plant was available in it if it sent any reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.functions.timecols import wall_to_instant
from sunfleet.operators.dedupe import best_per_key
from sunfleet.operators.dims import with_plant_offset
from sunfleet.operators.ranges import first_and_last, readings_within
from sunfleet.operators.resample import THREE_HOURS_S
from sunfleet.plans.daily import daily_energy, daily_performance_ratio
from sunfleet.plans.performance import expected_from_simulator
from sunfleet.plans.readings import fleet_readings, parsed_once
from sunfleet.plans.weather import site_weather
from sunfleet.sources.stores import staged
from sunfleet.sources.tables import read_table

# Cloud cover in percent up to which the sky counts as clear.
MAX_CLOUD = 20


def _month(time: str) -> Column:
    return F.date_format(time, "yyyy-MM").alias("month")


def _with_availability(steps: DataFrame, readings: DataFrame) -> DataFrame:
    """Add whether the plant sent one of ``readings (site_id, ts)`` in each step."""
    seen = readings_within(steps.select("site_id", "ts"), readings, 0, THREE_HOURS_S, closed=False)
    seen = seen.select("site_id", "ts", F.lit(True).alias("available")).distinct()
    return steps.join(seen, ["site_id", "ts"], "left").withColumn("available", F.coalesce("available", F.lit(False)))


def daylight_steps(spark: SparkSession, root: str) -> DataFrame:
    """``(site_id, ts, expected_w, available)`` of every step in which power was expected and that is over.

    A step is over when the fleet's newest reading was taken after its end.
    """
    sites = read_table(spark, root, "plant_sites")
    # Few rows, from which both the newest reading and the steps with readings are told.
    readings = staged(first_and_last(fleet_readings(spark, root), THREE_HOURS_S), "reading-times")
    last = readings.groupBy("site_id").agg(F.max("ts").alias("ts"))
    fleet_last = with_plant_offset(last, sites).select(F.max(wall_to_instant(F.col("ts"), F.col("offset_s")))).scalar()
    steps = expected_from_simulator(spark, root).where("expected_w > 0").select("site_id", "ts", "expected_w")
    end = wall_to_instant(F.col("ts"), F.col("offset_s") - THREE_HOURS_S)
    over = with_plant_offset(steps, sites).where(end <= fleet_last).drop("offset_s")
    return _with_availability(over, readings)


def plant_availability(spark: SparkSession, root: str) -> DataFrame:
    """Share of each plant's daylight steps of a month with at least one reading."""
    return daylight_steps(spark, root).groupBy("site_id", _month("ts")).agg(
        F.count(F.lit(1)).alias("n_daylight"),
        F.count_if("available").alias("n_available"),
        F.avg(F.col("available").cast("int")).alias("availability"),
    )


def complete_days(spark: SparkSession, root: str) -> DataFrame:
    """``(site_id, day)`` with a simulated value for every step, and readings in each with power."""
    simulated = best_per_key(read_table(spark, root, "simulator_output"), ["site_id", "ts"], ["run_at"], ["ac_w"])
    readings = fleet_readings(spark, root).select("site_id", "ts")
    steps = _with_availability(simulated.select("site_id", "ts", "ac_w"), readings)
    known = F.col("ac_w").isNotNull() & ~F.isnan("ac_w")
    whole = F.bool_and(known & ((F.col("ac_w") <= 0) | F.col("available")))
    return steps.groupBy("site_id", F.to_date("ts").alias("day")).agg(whole.alias("whole")).where("whole").drop("whole")


def comparable_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily performance ratios that no missing reading or simulated value has spoilt."""
    ratios = daily_performance_ratio(spark, root).where("ratio is not null")
    return ratios.join(complete_days(spark, root), ["site_id", "day"], "left_semi")


def monthly_plant_report(spark: SparkSession, root: str) -> DataFrame:
    """Energy, use, yield, performance, availability and energy missed in outages, per plant and month."""
    with parsed_once(spark, root):
        energy = daily_energy(spark, root).groupBy("site_id", _month("day")).agg(
            F.count(F.lit(1)).alias("n_days"), *[F.sum(c).alias(c) for c in ("energy_kwh", "energy_used_kwh", "net_export_kwh")]
        )
        steps = daylight_steps(spark, root).groupBy("site_id", _month("ts")).agg(
            F.avg(F.col("available").cast("int")).alias("availability"),
            F.sum(F.when(~F.col("available"), F.col("expected_w") * 3 / 1000)).alias("outage_kwh"),
        )
        performance = comparable_days(spark, root).groupBy("site_id", _month("day")).agg(
            (F.sum("actual_kwh") / F.sum("expected_kwh")).alias("performance_ratio")
        )
    rated = read_table(spark, root, "plant_sites").select("site_id", "rated_w")
    joined = energy.join(steps, ["site_id", "month"], "full").join(performance, ["site_id", "month"], "left")
    none = {"n_days": 0, "energy_kwh": 0.0, "energy_used_kwh": 0.0, "net_export_kwh": 0.0, "outage_kwh": 0.0}
    return joined.na.fill(none).join(rated, "site_id", "left").select(
        "site_id", "month", "n_days", "energy_kwh", "energy_used_kwh", "net_export_kwh",
        F.when(F.col("rated_w") != 0, F.col("energy_kwh") * 1000 / F.col("rated_w")).alias("specific_yield"),
        "performance_ratio", "availability", "outage_kwh",
    )


def soiling_trend(spark: SparkSession, root: str, max_cloud: float = MAX_CLOUD) -> DataFrame:
    """How much each plant's performance ratio changes a day, over clear days.

    Dust lowers the ratio a little every day until the panels are cleaned.
    """
    sunny = site_weather(spark, root).where("ghi > 0").groupBy("site_id", F.to_date("ts").alias("day"))
    clear = sunny.agg(F.avg("cloud_pct").alias("cloud")).where(F.col("cloud") <= max_cloud)
    with parsed_once(spark, root):
        days = comparable_days(spark, root).join(clear, ["site_id", "day"], "left_semi")
    number = F.datediff("day", F.lit("2000-01-01").cast("date"))
    return days.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.regr_slope("ratio", number).alias("slope_per_day")
    )


def shading_profile(spark: SparkSession, root: str, max_cloud: float = MAX_CLOUD, reach_s: int = 900) -> DataFrame:
    """Output against expectation at each time of day under a clear sky, relative to the plant's own average.

    The simulator's power holds for a moment, so it is compared with the readings
    within ``reach_s`` of it.
    """
    clear = site_weather(spark, root).where(F.col("cloud_pct") <= max_cloud).select("site_id", "ts")
    steps = expected_from_simulator(spark, root).where("expected_w > 0").select("site_id", "ts", "expected_w")
    steps = steps.join(clear, ["site_id", "ts"], "left_semi")
    readings = fleet_readings(spark, root).select("site_id", "ts", "avg_power_w")
    power = readings_within(steps, readings, reach_s, reach_s).groupBy("site_id", "ts").agg(
        F.avg("avg_power_w").alias("power"), F.first("expected_w").alias("expected_w")
    )
    slots = power.groupBy("site_id", F.date_format("ts", "HH:mm:ss").alias("slot")).agg(
        F.count(F.lit(1)).alias("n_steps"), F.sum("power").alias("power"), F.sum("expected_w").alias("expected_w")
    )
    plants = slots.groupBy("site_id").agg((F.sum("power") / F.sum("expected_w")).alias("usual"))
    ratio = F.col("power") / F.col("expected_w")
    return slots.join(plants, "site_id").select(
        "site_id", "slot", "n_steps", ratio.alias("ratio"), F.try_divide(ratio, F.col("usual")).alias("relative")
    )
