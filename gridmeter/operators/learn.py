"""Learned models on readings: an anomaly classifier and load-shape clusters.

Both use Spark ML, so features are built with DataFrame expressions and
the models train and score on the executors.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeter.functions import calendar as cal
from gridmeter.functions.numeric import exact, mean_double
from gridmeter.operators.enrich import clean_readings
from gridmeter.operators.spread import spread_join
from gridmeter.sources.sinks import stored

HOLDOUT_PERCENT = 20
# Spikes are several times a meter's usual load for the hour and dropouts
# near zero, so the model sees how far above (spike) and below (dip) the
# hourly median a reading lies, on a log scale.
FEATURES = ["spike", "dip", "log_ratio_hour", "ratio_hour"]


def holdout_flag(seed: int) -> F.Column:
    """True for about HOLDOUT_PERCENT % of (device_id, timestamp) keys; repeats stay together."""
    return F.pmod(F.xxhash64(F.lit(seed), "device_id", "timestamp"), F.lit(100)) < HOLDOUT_PERCENT


def labelled_readings(readings: DataFrame) -> DataFrame:
    """Rows with a 0/1 flag and a wattage: the supervised examples."""
    return readings.where(F.col("is_anomaly").isin(0, 1) & F.col("wattage").isNotNull())


def device_baselines(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typical load per meter-hour and per meter from training rows the meter did not flag.

    Medians (approximate, fixed-size sketches) keep spikes from raising the
    baseline.
    """
    normal = clean_readings(train)
    hourly = normal.groupBy("device_id", cal.hour_of_day("timestamp").alias("hour_of_day")).agg(
        F.percentile_approx("wattage", 0.5, 1000).alias("hour_median")
    )
    overall = normal.groupBy("device_id").agg(F.percentile_approx("wattage", 0.5, 1000).alias("device_median"))
    return hourly, overall


def _hourly_ratios(rows: DataFrame, hourly: DataFrame, overall: DataFrame) -> DataFrame:
    """``rows`` with ``ratio_hour``, their wattage over the meter's typical one.

    Both baselines are put into one row per meter, so that large inputs are
    joined, and shuffled, once.
    """
    medians = [F.max(F.when(F.col("hour_of_day") == hour, F.col("hour_median"))) for hour in range(24)]
    by_hour = hourly.groupBy("device_id").agg(F.array(*medians).alias("hour_medians"))
    joined = spread_join(rows, overall.join(by_hour, "device_id", "left"), ["device_id"], "left")
    base = F.coalesce(F.get("hour_medians", cal.hour_of_day("timestamp")), F.col("device_median"), F.col("wattage"))
    ratio = F.col("wattage") / F.greatest(F.abs(base), F.lit(1.0))
    return joined.select(*rows.columns, ratio.alias("ratio_hour"))


def _features(rows: DataFrame) -> DataFrame:
    ratio = F.col("ratio_hour")
    log_ratio = F.log(F.greatest(ratio, F.lit(1e-6)))
    return rows.select(
        "*",
        F.log1p(F.greatest(ratio, F.lit(0.0))).alias("log_ratio_hour"),
        F.greatest(log_ratio, F.lit(0.0)).alias("spike"),
        F.greatest(-log_ratio, F.lit(0.0)).alias("dip"),
    )


def train_anomaly_model(train: DataFrame, hourly: DataFrame, overall: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50)
    rows = train.select("device_id", "timestamp", "wattage", F.col("is_anomaly").cast("double").alias("label"))
    # Training reads its rows several times; two numbers a row are kept for it, so none is joined again.
    with stored(_hourly_ratios(rows, hourly, overall).select("label", "ratio_hour"), "training_rows") as examples:
        return Pipeline(stages=[assembler, model]).fit(_features(examples))


def score_readings(model: PipelineModel, rows: DataFrame, hourly: DataFrame, overall: DataFrame) -> DataFrame:
    rows = rows.select("device_id", "timestamp", "wattage", "is_anomaly")
    scored = model.transform(_features(_hourly_ratios(rows, hourly, overall)))
    score = vector_to_array("probability")[1]
    return scored.select(
        "device_id",
        "timestamp",
        "wattage",
        F.col("is_anomaly").cast("int"),
        score.alias("score"),
        F.when(score >= 0.5, 1).otherwise(0).cast("int").alias("predicted"),
    )


def anomaly_classifier(readings: DataFrame, model_path: str, seed: int = 42) -> DataFrame:
    """Train on ~80 % of reading keys, save the model, and score the held-out rows.

    The split hashes (device_id, timestamp) with ``seed``.  Baselines come
    from training rows only, so no held-out flag reaches a feature.  The
    saved model is loaded back for scoring, as new readings would be.
    """
    labelled = labelled_readings(readings)
    held = holdout_flag(seed)
    train, test = labelled.where(~held), labelled.where(held)
    # Training reads the saved baselines, so the medians are worked out once.
    for name, baseline in zip(("hourly", "device"), device_baselines(train)):
        baseline.write.mode("overwrite").parquet(f"{model_path}/baselines_{name}")
    train_anomaly_model(train, *saved_baselines(train.sparkSession, model_path)).write().overwrite().save(f"{model_path}/model")
    return score_with_saved_model(test, model_path)


def saved_baselines(spark: SparkSession, model_path: str) -> tuple[DataFrame, DataFrame]:
    """The baselines per meter-hour and per meter that belong to a saved model."""
    return spark.read.parquet(f"{model_path}/baselines_hourly"), spark.read.parquet(f"{model_path}/baselines_device")


def score_with_saved_model(rows: DataFrame, model_path: str) -> DataFrame:
    """Score new readings with a model saved by :func:`anomaly_classifier`."""
    return score_readings(PipelineModel.load(f"{model_path}/model"), rows, *saved_baselines(rows.sparkSession, model_path))


# Load-shape clusters


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Per meter: mean clean wattage of each hour 0-23, divided by their sum.

    Only meters with a mean in all 24 hours and a positive sum qualify.
    """
    hourly = (
        clean_readings(readings)
        .groupBy("device_id", cal.hour_of_day("timestamp").alias("h"))
        .agg(F.count("wattage").alias("n"), F.sum(exact("wattage")).alias("s"))
        .withColumn("m", mean_double(F.col("s"), F.col("n")))
        .where(F.col("m").isNotNull())
    )
    wide = hourly.groupBy("device_id").pivot("h", list(range(24))).agg(F.first("m"))
    cols = [F.col(str(h)) for h in range(24)]
    total = sum(cols[1:], cols[0])
    complete = wide.where(F.greatest(*[c.isNull() for c in cols]) == F.lit(False)).where(total > 0)
    return complete.select("device_id", F.array(*[c / total for c in cols]).alias("profile"))


def load_shape_clusters(readings: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Cluster meters by daily load shape with k-means.

    Spark ML's KMeans gives the first centroids; rounds then go on until each
    centroid is the mean of its members and each meter sits with its nearest
    centroid.  A cluster that loses all members starts again at the meter
    farthest from its centroid, so every id from 0 to k - 1 is used; with
    fewer than k different shapes there is one cluster for each.  The k
    centroids (k x 24 numbers) are the only values brought to the driver.
    """
    profiles = daily_profiles(readings).cache()
    n = profiles.select("profile").distinct().count()
    if n == 0:
        profiles.unpersist()
        return profiles.select("device_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    k = min(k, n)
    data = profiles.select("device_id", "profile", array_to_vector("profile").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=1000, tol=1e-9, featuresCol="features").fit(data)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    centers += centers[:1] * (k - len(centers))  # it may give fewer; a repeated one has no members and starts again

    def assign(centers):
        dist = [
            F.sqrt(sum(((F.col("profile")[i] - F.lit(c[i])) ** 2 for i in range(24)), F.lit(0.0)))
            for c in centers
        ]
        best = F.least(*dist) if len(dist) > 1 else dist[0]
        cluster = F.lit(None).cast("int")
        for j in reversed(range(len(dist))):
            cluster = F.when(dist[j] == best, F.lit(j)).otherwise(cluster)
        return profiles.select("device_id", "profile", cluster.alias("cluster"), best.alias("distance"))

    while True:
        assigned = assign(centers)
        # Decimal means don't depend on the order of the rows, so the same members give the same centroid.
        means = assigned.groupBy("cluster").agg(*[F.avg(F.col("profile")[i].cast("decimal(20,18)")).alias(f"c{i}") for i in range(24)]).collect()
        found = {r["cluster"]: [float(r[f"c{i}"]) for i in range(24)] for r in means}
        empty = [j for j in range(k) if j not in found]
        if empty:
            far = assigned.orderBy(F.col("distance").desc(), "device_id").select("profile").first()
            found[empty[0]] = list(far["profile"])
        following = [found.get(j, c) for j, c in enumerate(centers)]
        moved = max(math.dist(a, b) for a, b in zip(following, centers))
        centers = following
        if not empty and moved <= 1e-14:
            break
    profiles.unpersist()
    return assigned.select("device_id", F.col("cluster").cast("int"), "distance")
