"""Models over traffic: geographic sites, volume forecasts and underpayment risk.

All three train and score with Spark (MLlib estimators or DataFrame
aggregates), so fitting and scoring scale with the cluster.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apmeter.functions.geo import haversine_m, unit_xyz, valid_coordinates
from apmeter.functions.money import record_charge
from apmeter.functions.timeparts import utc_day
from apmeter.operators.identity import resolved_users
from apmeter.plans.storage import written


def _to_lat_lon(x, y, z):
    lat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    lon = F.degrees(F.atan2(y, x))
    return lat, lon


def device_centroids(df: DataFrame) -> DataFrame:
    """Each device's record-weighted mean position over valid coordinates."""
    rows = df.where(
        F.col("device_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & valid_coordinates("latitude", "longitude")
    )
    x, y, z = unit_xyz("latitude", "longitude")
    agg = rows.groupBy("device_id").agg(
        F.avg(x).alias("x"), F.avg(y).alias("y"), F.avg(z).alias("z"), F.count(F.lit(1)).alias("n_records")
    )
    lat, lon = _to_lat_lon(F.col("x"), F.col("y"), F.col("z"))
    return agg.withColumns({"latitude": lat, "longitude": lon})


def device_site_kmeans(df: DataFrame, k: int = 50, seed: int = 42, max_iter: int = 40) -> DataFrame:
    """Assign every located device to one of ``k`` sites by k-means on its position.

    Positions are 3-D points on the sphere (so the antimeridian needs no
    care), weighted by record count.  Returns ``device_id, site_id,
    site_latitude, site_longitude, distance_m`` (device to its site centre).
    """
    cents = device_centroids(df)
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(cents)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, weightCol="n_records", featuresCol="features",
                   predictionCol="site_id").fit(vec)
    centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    spark = df.sparkSession
    centre_df = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(centers)], "site_id int, cx double, cy double, cz double"
    )
    slat, slon = _to_lat_lon(F.col("cx"), F.col("cy"), F.col("cz"))
    assigned = model.transform(vec).select("device_id", "latitude", "longitude", F.col("site_id").cast("int"))
    return (
        assigned.join(F.broadcast(centre_df.withColumns({"site_latitude": slat, "site_longitude": slon})), "site_id")
        .select(
            "device_id",
            "site_id",
            "site_latitude",
            "site_longitude",
            haversine_m("latitude", "longitude", "site_latitude", "site_longitude").alias("distance_m"),
        )
    )


def daily_device_volume(df: DataFrame) -> DataFrame:
    """Inbound plus outbound volume per device and UTC day (pass merged records)."""
    rows = df.where(F.col("device_id").isNotNull() & F.col("date").isNotNull())
    vol = F.coalesce(F.col("traffic_in"), F.lit(0)) + F.coalesce(F.col("traffic_out"), F.lit(0))
    return rows.groupBy("device_id", utc_day("date").alias("day")).agg(F.sum(vol).cast("double").alias("volume"))


def daily_traffic_forecast(df: DataFrame, horizon_days: int = 7, weeks: int = 4, until=None) -> DataFrame:
    """Forecast each device's daily volume for the ``horizon_days`` after the last day.

    Seasonal by weekday and robust to outliers: the forecast for a day is the
    median of the device's volumes on the same weekday over the last
    ``weeks`` weeks.  A day without records counts as zero from the device's
    first day on; a weekday not yet seen since then gets the device's mean
    daily volume.  Every device of the history has a forecast, which is zero
    once it has been silent for ``weeks`` weeks.  ``until`` (a date) ends the
    history; by default the last day in the data.  Returns ``device_id, day,
    forecast_volume``.
    """
    daily = daily_device_volume(df)
    last = daily.agg(F.max("day").alias("_last")) if until is None else daily.sparkSession.createDataFrame(
        [(until,)], "_last date"
    )
    span = 7 * weeks
    history = daily.join(F.broadcast(last), F.col("day") <= F.col("_last"))
    recent = F.col("day") > F.date_sub("_last", span)
    devices = history.groupBy("device_id", "_last").agg(
        F.min("day").alias("_first"), F.coalesce(F.sum(F.when(recent, F.col("volume"))), F.lit(0.0)).alias("_total")
    )
    seen = history.where(recent).groupBy("device_id", F.dayofweek("day").alias("wd")).agg(F.collect_list("volume").alias("_v"))
    future = devices.select(
        "device_id", "_first", "_last",
        (F.col("_total") / F.least(F.date_diff("_last", "_first") + 1, F.lit(span))).alias("_mean"),
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("day"),
    ).withColumn("wd", F.dayofweek("day"))
    weeks_ahead = F.ceil(F.date_diff("day", "_last") / 7).cast("int")
    same_weekday = F.date_sub("day", 7 * weeks_ahead)
    n = F.least(F.lit(weeks), F.floor(F.date_diff(same_weekday, "_first") / 7) + 1).cast("int")
    values = F.coalesce("_v", F.array().cast("array<double>"))
    padded = F.array_sort(F.concat(values, F.array_repeat(F.lit(0.0), F.col("_n") - F.size(values))))
    lo, hi = (F.get(padded, F.floor(k / 2).cast("int")) for k in (F.col("_n") - 1, F.col("_n")))
    return future.join(seen, ["device_id", "wd"], "left").withColumn("_n", n).select(
        "device_id", "day", F.when(F.col("_n") > 0, (lo + hi) / 2).otherwise(F.col("_mean")).alias("forecast_volume")
    )


FEATURES = ["n_records", "volume", "charge", "n_devices", "prior_days", "prior_underpaid_share", "prior_gap_share",
            "prior_null_share"]


def user_day_features(df: DataFrame) -> DataFrame:
    """Per user and UTC day: activity, charge and the user's history before that day.

    ``underpaid`` is the label: payments below the charge that day (NULL when
    either total is missing).  Payments enter the features from earlier days only.
    """
    users = resolved_users(df.where(F.col("date").isNotNull()), name_col=None).withColumn("day", utc_day("date"))
    charge = record_charge()
    vol = F.coalesce(F.col("traffic_in"), F.lit(0)) + F.coalesce(F.col("traffic_out"), F.lit(0))
    daily = users.groupBy("user_num_id", "day").agg(
        F.count(F.lit(1)).cast("double").alias("n_records"),
        F.sum(vol).cast("double").alias("volume"),
        F.sum(charge).alias("_expected"),
        F.sum("payment").alias("_paid"),
        F.count_distinct("device_id").cast("double").alias("n_devices"),
        F.avg(F.col("payment").isNull().cast("double")).alias("_null_share"),
    )
    daily = daily.withColumns(
        {
            "charge": F.coalesce(F.col("_expected").cast("double"), F.lit(0.0)),
            "underpaid": F.col("_paid") < F.col("_expected"),
            "_gap": (F.col("_paid") != F.col("_expected")).cast("double"),
        }
    )
    past = Window.partitionBy("user_num_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.withColumns(
        {
            "prior_days": F.count(F.lit(1)).over(past).cast("double"),
            "prior_underpaid_share": F.coalesce(F.avg(F.col("underpaid").cast("double")).over(past), F.lit(-1.0)),
            "prior_gap_share": F.coalesce(F.avg("_gap").over(past), F.lit(-1.0)),
            "prior_null_share": F.coalesce(F.avg("_null_share").over(past), F.lit(-1.0)),
        }
    ).drop("_expected", "_paid", "_gap", "_null_share")


def underpayment_risk_model(df: DataFrame, train_until=None, seed: int = 7) -> DataFrame:
    """Score every user-day with the probability of underpayment.

    A logistic regression is fitted on labelled user-days up to
    ``train_until`` (default: all but the last 14 days) and applied to every
    user-day.  Returns ``user_num_id, day, risk_score, underpaid``.
    """
    # Every step of the fit reads the features again, so they are stored once.
    feats = written(user_day_features(df), "user-days")
    if train_until is None:
        cut = feats.agg(F.date_sub(F.max("day"), 14).alias("c")).first()["c"]
    else:
        cut = train_until
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(feats)
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(assembled.where(F.col("day") <= F.lit(cut)))
    scaled = scaler.transform(assembled)
    train = scaled.where((F.col("day") <= F.lit(cut)) & F.col("underpaid").isNotNull()).withColumn(
        "label", F.col("underpaid").cast("double")
    )
    model = LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features", labelCol="label").fit(train)
    scored = model.transform(scaled)
    return scored.select(
        "user_num_id", "day", vector_to_array("probability")[1].alias("risk_score"), "underpaid"
    )
