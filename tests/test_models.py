"""Models checked by exact properties and held-out accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from apmeter.functions.geo import haversine_m
from apmeter.operators import models, versions
from apmeter.plans.storage import written
from apmeter.sources import read_traffic
from tests.rows import day, record, traffic


def test_sites_assign_each_device_to_its_nearest_centre(spark, sf001):
    t = read_traffic(spark, sf001)
    sites = models.device_site_kmeans(t, k=50).cache()
    centres = sites.select("site_id", "site_latitude", "site_longitude").distinct()
    assert centres.count() <= 50
    cents = models.device_centroids(t).select("device_id", "latitude", "longitude")
    assert sites.count() == cents.count()
    nearest = (
        cents.crossJoin(F.broadcast(centres))
        .withColumn("d", haversine_m("latitude", "longitude", "site_latitude", "site_longitude"))
        .groupBy("device_id")
        .agg(F.min("d").alias("best"))
    )
    worse = sites.join(nearest, "device_id").where(F.col("distance_m") > F.col("best") + 1e-3)
    assert worse.count() == 0


def test_forecast_beats_zero_on_held_out_week(spark, sf001):
    merged = versions.latest_versions(read_traffic(spark, sf001))
    last = merged.agg(F.max(F.to_date("date"))).first()[0]
    cut = last - dt.timedelta(days=7)
    history = merged.where(F.to_date("date") <= F.lit(cut))
    fc = models.daily_traffic_forecast(history, until=cut)
    actual = models.daily_device_volume(merged).where(F.col("day") > F.lit(cut))
    j = fc.join(actual, ["device_id", "day"], "left").fillna(0.0, ["volume"])
    err = j.agg(F.avg(F.abs(F.col("forecast_volume") - F.col("volume"))).alias("m"),
                F.avg(F.abs(F.col("volume"))).alias("z")).first()
    assert fc.count() == fc.select("device_id").distinct().count() * 7
    assert err["m"] < err["z"]


def test_forecast_counts_days_from_the_first_one_seen(spark):
    steady = [record(device_id="ap-1", date=day(2026, 4, d), traffic_in=10, traffic_out=0) for d in range(20, 27)]
    silent = [record(device_id="ap-2", date=day(2026, 1, 5), traffic_in=10, traffic_out=0)]
    new = [record(device_id="ap-3", date=day(2026, 4, d), traffic_in=4, traffic_out=2) for d in (25, 26)]
    rows = models.daily_traffic_forecast(traffic(spark, steady + silent + new)).collect()
    assert len(rows) == 21
    assert {(r.device_id, r.forecast_volume) for r in rows} == {("ap-1", 10.0), ("ap-2", 0.0), ("ap-3", 6.0)}


def test_risk_features_ignore_payments_of_the_scored_day(spark):
    def features(payment):
        rows = [record(user_id="p_a_1", date=day(2026, 4, 1), payment=1), record(user_id="p_a_1", date=day(2026, 4, 2), payment=payment)]
        last = models.user_day_features(traffic(spark, rows)).orderBy("day").collect()[-1]
        return [last[f] for f in models.FEATURES]

    assert features(None) == features(5)


def _auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_risk_scores_rank_held_out_underpayment(spark, sf001):
    merged = versions.latest_versions(read_traffic(spark, sf001))
    last = merged.agg(F.max(F.to_date("date"))).first()[0]
    cut = last - dt.timedelta(days=14)
    scored = models.underpayment_risk_model(merged, train_until=cut)
    held = [(r.risk_score, r.underpaid) for r in scored.where((F.col("day") > F.lit(cut)) & F.col("underpaid").isNotNull()).collect()]
    assert all(0.0 <= s <= 1.0 for s, _ in held)
    assert _auc(held) > 0.6


def test_risk_model_computes_its_features_once(spark, monkeypatch):
    rows = [record(user_id=f"p_a_{u}", date=day(2026, 4, d), payment=(u + d) % 2, traffic_in=1, price_in=1, traffic_out=0, price_out=0)
            for u in range(6) for d in range(1, 4)]
    stored = []
    monkeypatch.setattr(models, "written", lambda df, name: stored.append(name) or written(df, name))
    scored = models.underpayment_risk_model(traffic(spark, rows), train_until=dt.date(2026, 4, 3))
    assert scored.count() == 18 and stored == ["user-days"]
    assert "user-days" in scored.inputFiles()[0]
