"""Daily energy from the cumulative counters, and what compares it to expectation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunfleet.functions.numeric import zero_if_missing
from sunfleet.functions.timecols import DAY_S, MICROS_PER_SECOND, hours_between, instant_to_wall, ntz_micros
from sunfleet.operators.dedupe import best_per_key
from sunfleet.operators.dims import with_plant_offset
from sunfleet.plans.performance import underperforming_intervals, weather_buckets
from sunfleet.plans.readings import fleet_readings
from sunfleet.plans.weather import site_weather
from sunfleet.sources.tables import read_table


def _by_day() -> Window:
    return Window.partitionBy("site_id", F.to_date("ts")).orderBy("ts")


def interval_power(spark: SparkSession, root: str) -> DataFrame:
    """Average power between consecutive readings of a day, from the energy counter."""
    w = _by_day()
    readings = fleet_readings(spark, root)
    prev_e = F.lag("energy_kwh").over(w)
    prev_ts = F.lag("ts").over(w)
    derived = (F.col("energy_kwh") - prev_e) * 1000 / hours_between(prev_ts, F.col("ts"))
    return readings.select("site_id", "ts", derived.alias("derived_avg_w"), F.col("avg_power_w").alias("reported_avg_w"))


def daily_cumulative_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy so far each day recomputed from power × time, beside the reported counter."""
    w = _by_day()
    step_kwh = F.coalesce(F.col("power_w") * hours_between(F.lag("ts").over(w), F.col("ts")) / 1000, F.lit(0.0))
    readings = fleet_readings(spark, root).withColumn("_step", step_kwh)
    running = F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return readings.select(
        "site_id", "ts", running.alias("derived_energy_kwh"), F.col("energy_kwh").alias("reported_energy_kwh")
    )


def daily_energy(spark: SparkSession, root: str) -> DataFrame:
    """Daily generation, use, net export, peak power and specific yield per plant."""
    rated = read_table(spark, root, "plant_sites").select("site_id", "rated_w")
    days = fleet_readings(spark, root).groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.max("energy_kwh").alias("energy_kwh"),
        F.max("energy_used_kwh").alias("energy_used_kwh"),
        F.max("power_w").alias("peak_power_w"),
    )
    return days.join(rated, "site_id", "left").select(
        "site_id",
        "day",
        "n_readings",
        "energy_kwh",
        "energy_used_kwh",
        (F.col("energy_kwh") - F.col("energy_used_kwh")).alias("net_export_kwh"),
        "peak_power_w",
        F.when(F.col("rated_w") != 0, F.col("energy_kwh") * 1000 / F.col("rated_w")).alias("specific_yield"),
    )


def fleet_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide daily totals: plants reporting, energy and mean specific yield."""
    return daily_energy(spark, root).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_plants"),
        F.sum("energy_kwh").alias("total_energy_kwh"),
        F.sum("energy_used_kwh").alias("total_used_kwh"),
        F.avg("specific_yield").alias("mean_specific_yield"),
    )


def top_plants_specific_yield(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` plants with the highest total specific yield.

    The per-plant totals are cut to ``k`` rows by a top-k (per-partition
    partial lists, then a merge) before ranks are numbered.
    """
    totals = (
        daily_energy(spark, root)
        .groupBy("site_id")
        .agg(F.sum("specific_yield").alias("total_yield"), F.count("specific_yield").alias("n_days"))
        .where(F.col("n_days") > 0)
    )
    top = totals.orderBy(F.col("total_yield").desc(), "site_id").limit(k)
    order = Window.orderBy(F.col("total_yield").desc(), "site_id")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "site_id", "total_yield", "n_days")


def _latest_simulation(spark: SparkSession, root: str) -> DataFrame:
    sim = read_table(spark, root, "simulator_output")
    latest = best_per_key(sim, ["site_id", "ts"], ["run_at"], ["ac_w"])
    return latest.select("site_id", "ts", zero_if_missing(F.col("ac_w")).alias("ac_w"))


def daily_performance_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Daily generated energy over the simulator's expected energy per plant."""
    expected = (
        _latest_simulation(spark, root)
        .groupBy("site_id", F.to_date("ts").alias("day"))
        .agg(F.sum(F.greatest(F.col("ac_w"), F.lit(0.0)) * 3 / 1000).alias("expected_kwh"))
    )
    actual = daily_energy(spark, root).select("site_id", "day", F.col("energy_kwh").alias("actual_kwh"))
    return actual.join(expected, ["site_id", "day"]).select(
        "site_id",
        "day",
        "actual_kwh",
        "expected_kwh",
        F.when(F.col("expected_kwh") != 0, F.col("actual_kwh") / F.col("expected_kwh")).alias("ratio"),
    )


def forecast_accuracy(spark: SparkSession, root: str, max_lead_days: int = 12) -> DataFrame:
    """Error of the simulator's forward-looking output against later actual power, by lead."""
    sites = read_table(spark, root, "plant_sites")
    sim = with_plant_offset(read_table(spark, root, "simulator_output"), sites)
    run_day = F.to_date(instant_to_wall(F.col("run_at"), F.col("offset_s")))
    leads = sim.select(
        "site_id",
        "ts",
        zero_if_missing(F.col("ac_w")).alias("ac_w"),
        F.datediff(F.to_date("ts"), run_day).alias("lead_days"),
    ).where(F.col("lead_days").between(1, max_lead_days))
    actual = underperforming_intervals(spark, root).select("site_id", "ts", "actual_w")
    err = F.col("ac_w") - F.col("actual_w")
    return (
        leads.join(actual, ["site_id", "ts"])
        .groupBy("site_id", F.col("lead_days").cast("int").alias("lead_days"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))
    )


def daily_weather_outer_join(spark: SparkSession, root: str) -> DataFrame:
    """Daily reading medians fully outer-joined to daily site-weather means."""
    left = fleet_readings(spark, root).groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.median("power_w").alias("median_power_w"), F.median("temp_c").alias("median_temp_c")
    )
    right = site_weather(spark, root).groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.avg("temp_air_c").alias("mean_temp_air_c"), F.avg("ghi").alias("mean_ghi")
    )
    return left.join(right, ["site_id", "day"], "full").select(
        "site_id", "day", "median_power_w", "median_temp_c", "mean_temp_air_c", "mean_ghi"
    )


def residual_anomalies(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Three-hour buckets far (> k·σ) from each plant's linear fit of power on irradiance."""
    rows = weather_buckets(spark, root).where(F.col("power_w").isNotNull() & F.col("ghi").isNotNull())
    fits = (
        rows.groupBy("site_id")
        .agg(
            F.regr_slope("power_w", "ghi").alias("slope"),
            F.regr_intercept("power_w", "ghi").alias("intercept"),
            F.count(F.lit(1)).alias("_n"),
            (F.min("ghi") < F.max("ghi")).alias("_varies"),
        )
        .where((F.col("_n") >= 3) & F.col("_varies"))
        .drop("_n", "_varies")
    )
    fitted = rows.join(fits, "site_id").withColumn("fitted_w", F.col("slope") * F.col("ghi") + F.col("intercept"))
    fitted = fitted.withColumn("residual", F.col("power_w") - F.col("fitted_w"))
    sigma = F.stddev_samp("residual").over(Window.partitionBy("site_id"))
    return (
        fitted.withColumn("_sigma", sigma)
        .where(F.abs(F.col("residual")) > k * F.col("_sigma"))
        .select("site_id", "ts", "power_w", "fitted_w", "residual", "slope", "intercept")
    )


def self_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Energy that each plant generated, used on the premises, exported and imported, by month."""
    return own_use(fleet_readings(spark, root))


def own_use(readings: DataFrame) -> DataFrame:
    """Monthly energy flows from ``readings (site_id, ts, avg_power_w, power_used_w)``.

    Both powers are means since the previous reading.  What is generated and used in the
    same stretch of time needs no grid.  A day's first reading tells of no known time.
    """
    hours = hours_between(F.lag("ts").over(_by_day()), F.col("ts"))

    def energy(power: str) -> Column:
        return F.greatest(F.col(power), F.lit(0.0)) * F.col("hours") / 1000

    flows = readings.withColumn("hours", hours).where("hours is not null").select(
        "site_id",
        F.date_format("ts", "yyyy-MM").alias("month"),
        energy("avg_power_w").alias("generated"),
        energy("power_used_w").alias("used"),
    )
    flows = flows.withColumn("self_used", F.least("generated", "used"))
    sums = flows.groupBy("site_id", "month").agg(
        F.sum("generated").alias("generated_kwh"),
        F.sum("used").alias("used_kwh"),
        F.sum("self_used").alias("self_used_kwh"),
        F.sum(F.col("generated") - F.col("self_used")).alias("exported_kwh"),
        F.sum(F.col("used") - F.col("self_used")).alias("imported_kwh"),
    )
    return sums.select(
        "*",
        F.try_divide("self_used_kwh", "generated_kwh").alias("self_share"),
        F.try_divide("self_used_kwh", "used_kwh").alias("solar_share"),
    )


def similar_day_comparison(spark: SparkSession, root: str, k: int = 5, reach: int = 60) -> DataFrame:
    """Each plant's daily output against its own output on days of like weather before."""
    rows = weather_buckets(spark, root).where("n_readings > 0")
    return against_similar_days(rows.select("site_id", "ts", "cloud_pct", F.col("avg_power_w").alias("power")), k, reach)


def against_similar_days(rows: DataFrame, k: int, reach: int) -> DataFrame:
    """Daily energy of three-hour ``rows (site_id, ts, cloud_pct, power)``, and what was usual under such clouds.

    Usual is the mean of the ``k`` rows of nearest cloud cover at the same clock time of the
    ``reach`` days before; of equally near ones the later count.  Rows with fewer are
    left out.  Each row looks back on at most ``reach`` others, so no join is needed.
    """
    date = F.floor(ntz_micros(F.col("ts")) / (DAY_S * MICROS_PER_SECOND))
    known = rows.where(F.col("cloud_pct").isNotNull() & ~F.isnan("cloud_pct")).withColumn("date", date)
    clock = Window.partitionBy("site_id", F.date_format("ts", "HH:mm:ss")).orderBy("date")
    before = F.collect_list(F.struct("cloud_pct", "date", "power")).over(clock.rangeBetween(-reach, -1))
    nearness = F.transform(
        "before", lambda r: F.struct(F.abs(r["cloud_pct"] - F.col("cloud_pct")), -r["date"], r["power"].alias("power"))
    )
    nearest = F.slice(F.array_sort(nearness), 1, k)
    usual = F.aggregate(nearest, F.lit(0.0), lambda total, r: total + r["power"]) / k
    compared = known.withColumn("before", before).where(F.size("before") >= k).withColumn("usual", usual)
    days = compared.groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.sum(F.col("power") * 3 / 1000).alias("actual_kwh"),
        F.sum(F.col("usual") * 3 / 1000).alias("usual_kwh"),
    )
    return days.withColumn("ratio", F.try_divide("actual_kwh", "usual_kwh"))
