"""How well plants are equipped: faulty equipment sets, small inverters, panel tilt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunfleet.functions.timecols import DAY_S, HOUR_S, MICROS_PER_SECOND, ntz_from_micros
from sunfleet.operators.quantiles import exact_quantiles
from sunfleet.plans.owners import comparable_days
from sunfleet.plans.readings import parsed_once
from sunfleet.plans.weather import limited_power, plant_arrays, site_weather, unlimited_power, weather_at_plants
from sunfleet.sources.stores import staged
from sunfleet.sources.tables import read_table

# Sine of the sun's height below which its light is too flat to convert to a tilted panel.
LOWEST_SUN = 0.1


def equipment_performance(spark: SparkSession, root: str) -> DataFrame:
    """Module and inverter sets by how their plants do against expectation, the worst first."""
    # The readings give both each day's energy and whether the day is complete.
    with parsed_once(spark, root):
        days = comparable_days(spark, root)
    plants = days.groupBy("site_id").agg((F.sum("actual_kwh") / F.sum("expected_kwh")).alias("plant_ratio"))
    sites = read_table(spark, root, "plant_sites").select("site_id", "equipment_id")
    return rank_equipment(plants.join(sites, "site_id"), read_table(spark, root, "equipment_specs"))


def rank_equipment(plants: DataFrame, equipment: DataFrame) -> DataFrame:
    """Rank equipment by the median of its ``plants (site_id, equipment_id, plant_ratio)``; each plant counts once."""
    plants = staged(plants, "plant-ratios")
    medians = exact_quantiles(plants, ["equipment_id"], "plant_ratio", [0.5])
    worst = plants.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("n_plants"), F.min(F.struct("plant_ratio", "site_id"))["site_id"].alias("worst_site_id")
    )
    sets = equipment.select("equipment_id", "module_name", "inverter_name").join(worst, "equipment_id")
    # One row per equipment set on the market, so this window over all of them is small.
    order = Window.orderBy("median_ratio", "equipment_id")
    return sets.join(medians, "equipment_id").select(
        "equipment_id", "module_name", "inverter_name", "n_plants", F.col("quantiles")[0].alias("median_ratio"), "worst_site_id"
    ).withColumn("rank", F.row_number().over(order).cast("int"))


def inverter_clipping_loss(spark: SparkSession, root: str) -> DataFrame:
    """Energy that each plant's panels could have given above the limit of its inverter, by day."""
    return lost_above_limit(unlimited_power(site_weather(spark, root), plant_arrays(spark, root)))


def lost_above_limit(power: DataFrame) -> DataFrame:
    """Daily sums of three-hour ``power (site_id, ts, unlimited_w, inverter_w)``; days without loss stay."""
    excess = F.greatest(F.col("unlimited_w") - F.col("inverter_w"), F.lit(0.0))
    return power.groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.count_if(excess > 0).alias("n_clipped"),
        F.sum(excess * 3 / 1000).alias("lost_kwh"),
        F.sum(limited_power() * 3 / 1000).alias("expected_kwh"),
    )


def _sun_height(latitude: Column) -> Column:
    """Sine of the sun's height over level ground at ``latitude``; both angles of the sun are columns."""
    sun, hour = F.col("declination"), F.col("hour_angle")
    return F.sin(latitude) * F.sin(sun) + F.cos(latitude) * F.cos(sun) * F.cos(hour)


def best_tilt(spark: SparkSession, root: str) -> DataFrame:
    """The tilt towards the equator that would have collected most light at each plant, against its present tilt."""
    sites = read_table(spark, root, "plant_sites").select("site_id", "lat", "lon", "albedo", "surface_tilt")
    weather = weather_at_plants(spark, root).select("site_id", "ts_utc", "cloud_pct", "ghi")
    return compare_tilts(weather.where("ghi is not null").join(sites, "site_id"))


def compare_tilts(rows: DataFrame) -> DataFrame:
    """Sum the light on panels of every whole tilt up to upright, and of the present one.

    A panel tilted towards the equator sees the sun as level ground does that many degrees
    nearer to it.  Clouds scatter their share of the light, which then comes from the whole
    sky, and the ground reflects some.  Tilts with equal sums: the flattest is best.
    """
    micros = F.unix_micros("ts_utc")
    day = F.dayofyear(ntz_from_micros(micros))
    hour = F.pmod(micros, F.lit(DAY_S * MICROS_PER_SECOND)) / (HOUR_S * MICROS_PER_SECOND)
    sunny = (
        rows.withColumn("declination", F.radians(23.45 * F.sin(F.radians(360 * (284 + day) / 365))))
        .withColumn("hour_angle", F.radians(15 * (hour - 12) + F.col("lon")))
        .withColumn("level", _sun_height(F.radians("lat")))
        .where(F.col("level") >= LOWEST_SUN)
        .withColumn("diffuse", F.col("ghi") * F.col("cloud_pct") / 100)
    )
    whole = F.transform(F.sequence(F.lit(0), F.lit(90)), lambda b: F.struct(b.alias("whole"), b.cast("double").alias("tilt")))
    present = F.array(F.struct(F.lit(None).cast("int").alias("whole"), F.col("surface_tilt").alias("tilt")))
    tilted = sunny.select("*", F.inline(F.concat(whole, present)))

    towards = F.when(F.col("lat") >= 0, F.col("lat") - F.col("tilt")).otherwise(F.col("lat") + F.col("tilt"))
    direct = (F.col("ghi") - F.col("diffuse")) * F.greatest(_sun_height(F.radians(towards)), F.lit(0.0)) / F.col("level")
    flat = F.cos(F.radians("tilt"))
    light = direct + F.col("diffuse") * (1 + flat) / 2 + F.col("ghi") * F.col("albedo") * (1 - flat) / 2
    sums = tilted.groupBy("site_id", "whole").agg(F.sum(light).alias("light"))

    best = F.max(F.when(F.col("whole").isNotNull(), F.struct("light", (-F.col("whole")).alias("flatness"))))
    now = F.max(F.when(F.col("whole").isNull(), F.col("light")))
    return sums.groupBy("site_id").agg(best.alias("best"), now.alias("now")).select(
        "site_id", (-F.col("best.flatness")).alias("best_tilt"), (F.try_divide("best.light", "now") - 1).alias("gain")
    )
