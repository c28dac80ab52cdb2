"""MLlib models: what drives energy output, and a classifier of interval performance.

Training tables are cut from their lineage with ``checkpoint()`` (written to
the shared checkpoint folder) before fitting, so the iterative tree learners
never re-run page parsing and survive lost executors.  Fitted models are
saved under the same folder.

:func:`refresh_energy_model` keeps a version of the energy model for each month, so a
month's model is trained once and scored from its stored form ever after.
"""

from __future__ import annotations

import json
import uuid
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sunfleet.functions.numeric import round_half_even
from sunfleet.plans.performance import code_classes, performance_report, weather_buckets
from sunfleet.session import job_folder
from sunfleet.sources.stores import KeyedTable, staged

ENERGY_FEATURES = ["power_w", "energy_used_kwh", "power_used_w", "temp_air_c", "wind_ms", "cloud_pct", "ghi"]
ENERGY_LABEL = "energy_kwh"
ENERGY_SETTINGS = {"lossType": "squared", "maxIter": 100, "maxDepth": 6, "stepSize": 0.3, "seed": 42}
CLASS_FEATURES = ["expected_w", "actual_w", "yield_kwh_per_kw", "performance_factor"]
TEST_SHARE = 0.15
SPLIT_SEED = 42
HELD_OUT_NEWEST = 5
# Resolution of the hash split: shares are exact to one millionth.
_SPLIT_BUCKETS = 1_000_000


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_test_row(test: float = TEST_SHARE, seed: int = SPLIT_SEED) -> Column:
    """Held-out flag from a seeded hash of ``(site_id, ts)``.

    It depends only on the key and the seed, never on row order or
    partitioning, and spreads over plants and times.
    """
    bucket = F.pmod(F.xxhash64(F.col("site_id"), F.col("ts"), F.lit(seed)), F.lit(_SPLIT_BUCKETS))
    return bucket < int(round(test * _SPLIT_BUCKETS))


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """Energy model rows: ``features`` in fixed order and ``label`` = energy, complete rows only."""
    buckets = weather_buckets(spark, root)
    complete = F.lit(True)
    for c in [*ENERGY_FEATURES, ENERGY_LABEL]:
        complete = complete & _finite(F.col(c))
    return buckets.where(complete).select(
        "site_id",
        "ts",
        F.array(*[F.col(c) for c in ENERGY_FEATURES]).alias("features"),
        F.col(ENERGY_LABEL).alias("label"),
    )


def train_test_split(spark: SparkSession, root: str, test: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Every model row with its seeded 85/15 ``is_test`` flag."""
    return model_features(spark, root).select("site_id", "ts", is_test_row(test, seed).alias("is_test"))


def _energy_fit(spark: SparkSession, root: str):
    rows = (
        model_features(spark, root)
        .withColumn("is_test", is_test_row())
        .withColumn("fv", array_to_vector("features"))
        .checkpoint()
    )
    train = rows.where(~F.col("is_test"))
    model = GBTRegressor(featuresCol="fv", labelCol="label", **ENERGY_SETTINGS).fit(train)
    path = job_folder(spark, "energy-model")
    model.save(path)
    return GBTRegressionModel.load(path), rows


def energy_model_importances(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of the boosted-tree energy model, ranked (ties by name)."""
    model, _ = _energy_fit(spark, root)
    weights = [float(w) for w in model.featureImportances.toArray()]
    table = spark.createDataFrame(list(zip(ENERGY_FEATURES, weights)), "feature string, importance double")
    # Seven rows, one per feature: the unpartitioned ranking window is tiny.
    order = Window.orderBy(F.col("importance").desc(), "feature")
    return staged(table.withColumn("rank", F.row_number().over(order).cast("int")), "importances")


def energy_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Held-out MSE, R² and explained variance of the energy model (one row)."""
    model, rows = _energy_fit(spark, root)
    scored = model.transform(rows)
    held = F.col("is_test")
    label = F.when(held, F.col("label"))
    resid = F.when(held, F.col("label") - F.col("prediction"))
    return scored.agg(
        F.count_if(~held).alias("n_train"),
        F.count_if(held).alias("n_test"),
        F.avg(resid * resid).alias("mse"),
        (1 - F.try_divide(F.sum(resid * resid), F.var_pop(label) * F.count(label))).alias("r2"),
        (1 - F.try_divide(F.var_pop(resid), F.var_pop(label))).alias("explained_variance"),
    )


# One row for each stored version of the energy model.
VERSIONS = KeyedTable(("version",), by=None)
VERSION_SCHEMA = (
    "version string, month string, settings string, trained_from timestamp_ntz, trained_to timestamp_ntz, "
    "n_train long, mean_label double, importances array<double>, folder string"
)
REFRESH_SCHEMA = (
    "month string, n_train long, n_test long, mse double, baseline_mse double, in_use_mse double, in_use string"
)


def energy_model_refresh(
    spark: SparkSession, root: str, store: str | None = None, min_train: int = 100, parallel: int = 4
) -> DataFrame:
    """Test each month's version of the energy model on that month, and tell which version was in use after it.

    A version learns from all months before its own, if they have ``min_train`` rows.  It
    takes the place of the one in use if it does better.  Versions are kept in ``store``;
    one is trained only if it is missing there, was trained with other settings, or its
    months have gained or lost intervals since.  ``parallel`` versions are trained at a time.
    """
    store = store or job_folder(spark, "energy-models")
    settings = json.dumps({"features": ENERGY_FEATURES, **ENERGY_SETTINGS})
    rows = model_features(spark, root).select(
        "site_id", "ts", "label", array_to_vector("features").alias("fv"), F.date_format("ts", "yyyy-MM").alias("month")
    ).checkpoint()
    months = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("label").alias("total"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.bit_xor(F.xxhash64("site_id", "ts", F.lit(settings))).alias("intervals"),
    )
    due, before = [], None
    # One row a month.
    for month in months.orderBy("month").collect():
        n, total, intervals = (before.n, before.total, before.intervals) if before else (0, 0.0, 0)
        if n >= min_train:
            name = f"{month.month}-{n}-{intervals % 2**64:016x}"
            due.append((name, month.month, month.n, (settings, before.first, before.last, n, total / n)))
        first = before.first if before else month.first
        before = Row(
            n=n + month.n, total=total + month.total, intervals=intervals ^ month.intervals, first=first, last=month.last
        )

    def train(version: tuple) -> tuple:
        name, month, _, facts = version
        model = GBTRegressor(featuresCol="fv", labelCol="label", **ENERGY_SETTINGS).fit(rows.where(F.col("month") < month))
        folder = f"{name}-{uuid.uuid4().hex[:8]}"
        model.save(f"{store}/models/{folder}")
        return name, month, *facts, [float(w) for w in model.featureImportances.toArray()], folder

    like = spark.createDataFrame([], VERSION_SCHEMA)
    known = {row.version for row in VERSIONS.read(spark, f"{store}/versions", like.schema).collect()}
    if missing := [version for version in due if version[0] not in known]:
        with ThreadPool(parallel) as pool:
            trained = pool.map(inheritable_thread_target(spark)(train), missing)
        VERSIONS.merge(spark.createDataFrame(trained, VERSION_SCHEMA), f"{store}/versions")
    stored = {row.version: row for row in VERSIONS.read(spark, f"{store}/versions", like.schema).collect()}

    report, used = [], None
    for name, month, n_test, _ in due:
        version = stored[name]
        scored = _predict(rows.where(F.col("month") == month), store, version, "new")
        scored = _predict(scored, store, used, "used") if used else scored.withColumn("used", F.lit(None).cast("double"))
        guesses = [F.col("new"), F.lit(version.mean_label), F.col("used")]
        mse, baseline, used_mse = scored.agg(*[F.avg((F.col("label") - guess) ** 2) for guess in guesses]).first()
        if used is None or mse < used_mse:
            used = version
        report.append((month, version.n_train, n_test, mse, baseline, used_mse, used.month))
    return spark.createDataFrame(report, REFRESH_SCHEMA)


def _predict(rows: DataFrame, store: str, version: Row, name: str) -> DataFrame:
    """Add what a stored version of the energy model makes of each row."""
    model = GBTRegressionModel.load(f"{store}/models/{version.folder}")
    return model.setPredictionCol(name).transform(rows)


def _ranked_report(spark: SparkSession, root: str) -> DataFrame:
    newest_first = Window.partitionBy("site_id").orderBy(F.col("ts").desc())
    return performance_report(spark, root).withColumn("rank", F.row_number().over(newest_first).cast("int"))


def _features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("fv", array_to_vector(F.array(*[F.col(c) for c in CLASS_FEATURES])))


def _class_fit(spark: SparkSession, root: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Store a forest and its class codes at ``path``; returns the ranked report and the rows that it was fitted on."""
    report = _ranked_report(spark, root).checkpoint()
    codes = code_classes(report).checkpoint()
    pool = (
        report.where(F.col("rank") > HELD_OUT_NEWEST)
        .join(codes.select("performance_class", "code"), "performance_class")
        .withColumn("label", F.col("code").cast("double"))
        .withColumn("is_test", is_test_row())
    )
    pool = _features(pool)
    forest = RandomForestClassifier(
        featuresCol="fv",
        labelCol="label",
        numTrees=100,
        maxDepth=4,
        featureSubsetStrategy="sqrt",
        seed=0,
    )
    model = forest.fit(pool.where(~F.col("is_test")))
    model.save(f"{path}/forest")
    codes.write.parquet(f"{path}/codes")
    return report, pool


def performance_classifier(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Per class: training rows, held-out rows and correct held-out predictions.

    The forest is stored in the new folder ``path``, from which :func:`score_latest_intervals` can load it.
    """
    path = path or job_folder(spark, "performance")
    _, pool = _class_fit(spark, root, path)
    scored = RandomForestClassificationModel.load(f"{path}/forest").transform(pool)
    correct = F.col("is_test") & (F.col("prediction") == F.col("label"))
    per_class = scored.groupBy("performance_class").agg(
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_if(F.col("is_test")).alias("n_test"),
        F.count_if(correct).alias("n_correct"),
    )
    return per_class


def score_latest_intervals(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The forest's class for each plant's five newest intervals, beside the rule's class.

    With the ``path`` of a stored forest nothing is fitted.
    """
    if path:
        report = _ranked_report(spark, root)
    else:
        path = job_folder(spark, "performance")
        report, _ = _class_fit(spark, root, path)
    latest = _features(report.where(F.col("rank") <= HELD_OUT_NEWEST))
    model = RandomForestClassificationModel.load(f"{path}/forest")
    scored = model.transform(latest).withColumn("code", F.col("prediction").cast("int"))
    names = spark.read.schema("performance_class string, code int").parquet(f"{path}/codes").select("code", F.col("performance_class").alias("predicted_class"))
    return scored.join(names, "code", "left").select(
        "site_id",
        "ts",
        "rank",
        round_half_even(F.col("actual_w") / 1000, 1).alias("actual_kw"),
        F.col("performance_class").alias("rule_class"),
        "predicted_class",
    )


__all__ = [
    "energy_model_evaluation",
    "energy_model_importances",
    "energy_model_refresh",
    "model_features",
    "performance_classifier",
    "score_latest_intervals",
    "train_test_split",
]
