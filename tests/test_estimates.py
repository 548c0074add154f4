"""Sketches, sample, models and rankings against brute force on the same tables."""

import math

import pytest

import numpy as np
from pyspark.sql import functions as F

from tollgate.plans import estimates, flow, taxi, zones
from tollgate.functions.time import duration_micros, duration_seconds, month_label


def test_distinct_pairs_within_five_percent(spark, sf001):
    approx = {r["reference_month"]: r for r in estimates.approx_distinct_zone_pairs_by_month(spark, sf001).collect()}
    trips = flow.approved_raw_rows(spark, sf001)
    exact = trips.where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL").groupBy(
        month_label(taxi.PICKUP).alias("m")).agg(F.countDistinct("PULocationID", "DOLocationID").alias("d")).collect()
    for r in exact:
        assert abs(approx[r["m"]]["approx_zone_pairs"] - r["d"]) <= 0.05 * r["d"]


def test_quantiles_within_rank_error(spark, sf001):
    silver = flow.silver_rows(spark, sf001)
    d = silver.select(month_label(taxi.PICKUP).alias("m"), duration_seconds(taxi.DROPOFF, taxi.PICKUP).alias("s")).toPandas()
    for r in estimates.approx_duration_quantiles(spark, sf001).collect():
        values = np.sort(d[d.m == r["reference_month"]].s.to_numpy())
        n = len(values)
        assert r["trips"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            v = r[col]
            ranks = np.nonzero(values == v)[0] + 1
            target = math.ceil(q * n)
            assert ranks.size and min(abs(ranks - target)) <= 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    out = estimates.heavy_hitter_pickup_zones(spark, sf001).collect()
    trips = flow.approved_raw_rows(spark, sf001)
    exact = trips.groupBy(month_label(taxi.PICKUP).alias("m"), "PULocationID").count().toPandas()
    totals = exact.groupby("m")["count"].sum()
    listed = {(r["reference_month"], r["PULocationID"]): r for r in out}
    for _, e in exact.iterrows():
        n = totals[e.m]
        key = (e.m, e.PULocationID)
        if e["count"] >= 0.02 * n and e.PULocationID == e.PULocationID:
            assert key in listed
        if key in listed:
            assert e["count"] >= 0.015 * n
            assert abs(listed[key]["approx_trips"] - e["count"]) <= 0.005 * n
            assert listed[key]["month_trips"] == n
    assert {m for m, z in listed if z == 161} == set(totals.index)


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = estimates.silver_sample(spark, sf001)
    ra = sorted(map(tuple, a.collect()))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")  # other tasks, same rows
    try:
        assert sorted(map(tuple, estimates.silver_sample(spark, sf001).collect())) == ra
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    n = flow.silver_rows(spark, sf001).count()
    assert abs(len(ra) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2


def test_regression_matches_least_squares(spark, sf001):
    got = estimates.total_amount_regression(spark, sf001).first()
    trips = flow.approved_raw_rows(spark, sf001)
    minutes = duration_micros(taxi.DROPOFF, taxi.PICKUP) / 60_000_000.0
    pdf = trips.select("trip_distance", minutes.alias("m"), "total_amount").where(
        F.col("trip_distance").between(0, 100) & (F.col("m") <= 180)).toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.trip_distance, pdf.m])
    beta, *_ = np.linalg.lstsq(x, pdf.total_amount.to_numpy(), rcond=None)
    resid = pdf.total_amount - x @ beta
    r2 = 1 - (resid ** 2).sum() / ((pdf.total_amount - pdf.total_amount.mean()) ** 2).sum()
    assert got["rows_used"] == len(pdf)
    assert np.allclose([got["intercept"], got["coef_distance"], got["coef_minutes"]], beta, rtol=1e-6, atol=1e-9)
    assert abs(got["r2"] - r2) < 1e-9


def test_flow_rank_matches_power_iteration(spark, sf0001):
    got = {r["location_id"]: r["flow_rank"] for r in zones.zone_flow_rank(spark, sf0001).collect()}
    trips = flow.approved_raw_rows(spark, sf0001).where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
    edges = trips.groupBy("PULocationID", "DOLocationID").count().toPandas()
    nodes = sorted(set(edges.PULocationID) | set(edges.DOLocationID))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, e in edges.iterrows():
        w[idx[e.PULocationID], idx[e.DOLocationID]] += e["count"]
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        contrib = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, i in idx.items():
        assert abs(got[v] - r[i]) < 1e-9


def test_forecast_beats_flat_mean_on_held_out_week(spark, sf001):
    fc = estimates.hourly_demand_forecast(spark, sf001, horizon_start="2023-05-25 00:00:00", horizon_hours=168).toPandas()
    silver = flow.silver_rows(spark, sf001)
    actual = silver.where("tpep_pickup_datetime >= '2023-05-25' AND tpep_pickup_datetime < '2023-06-01'").groupBy(
        F.date_trunc("hour", taxi.PICKUP).alias("h")).count().toPandas()
    got = dict(zip(actual.h, actual["count"]))
    fc = fc[fc.forecast_hour < "2023-06-01"]
    truth = np.array([got.get(h, 0) for h in fc.forecast_hour])
    mae = np.abs(fc.forecast_trips.to_numpy() - truth).mean()
    flat = np.abs(truth.mean() - truth).mean()
    assert len(fc) == 168 and mae < flat


def test_anomaly_scores_cover_every_approved_trip(spark, sf001):
    scores = estimates.trip_anomaly_scores(spark, sf001)
    assert scores.count() == flow.approved_raw_rows(spark, sf001).count()
    top = scores.orderBy(F.desc("anomaly_score")).limit(5).collect()
    assert all(r["is_anomaly"] for r in top)


def test_anomaly_scores_brute_force(spark, sf0001):
    import pandas as pd

    got = estimates.trip_anomaly_scores(spark, sf0001, min_pair_trips=3).toPandas()
    trips = flow.approved_raw_rows(spark, sf0001)
    minutes = duration_micros(taxi.DROPOFF, taxi.PICKUP) / 60_000_000.0
    pdf = trips.select("PULocationID", "DOLocationID", "trip_distance", minutes.alias("m"), "total_amount").toPandas()
    feats = pd.DataFrame({
        "PU": pdf.PULocationID, "DO": pdf.DOLocationID,
        "a": np.log1p(pdf.trip_distance.clip(lower=0)), "b": np.log1p(pdf.m.clip(lower=0)),
        "c": np.log1p(pdf.total_amount.clip(lower=0)),
    })
    g = feats[["a", "b", "c"]].agg(["mean", lambda x: x.std(ddof=0)])
    grp = feats.groupby(["PU", "DO"], dropna=False)
    scores = []
    for i, r in feats.iterrows():
        key = (r.PU, r.DO)
        try:
            part = grp.get_group(key)
        except KeyError:
            part = feats.iloc[0:0]
        z2 = []
        for f in "abc":
            if len(part) >= 3 and part[f].std(ddof=0) > 0 and not pd.isna(r.PU) and not pd.isna(r.DO):
                mean, sd = part[f].mean(), part[f].std(ddof=0)
            else:
                mean, sd = g[f].iloc[0], g[f].iloc[1]
            z2.append(0.0 if not sd else ((r[f] - mean) / sd) ** 2)
        scores.append(np.sqrt(sum(z2) / 3))
    assert len(got) == len(scores)
    assert np.allclose(np.sort(got.anomaly_score.to_numpy()), np.sort(np.array(scores)), rtol=1e-9, atol=1e-9)


def test_preview_is_ordered_silver_rows(spark, sf0001):
    from tollgate.plans import gold

    rows = gold.silver_preview(spark, sf0001).collect()
    assert len(rows) == 10
    keys = [(r["tpep_pickup_datetime"], r["source_file"], r["total_amount"]) for r in rows]
    assert keys == sorted(keys)
    first = flow.silver_rows(spark, sf0001).orderBy(taxi.PICKUP).first()
    assert rows[0]["tpep_pickup_datetime"] == first["tpep_pickup_datetime"]


def test_flow_rank_large_graph_path_agrees(spark, sf0001):
    from tollgate.operators.graph import flow_rank

    trips = flow.approved_raw_rows(spark, sf0001).where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
    edges = trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    small = {r["node"]: r["rank"] for r in flow_rank(edges, tol=1e-11).collect()}
    large = {r["node"]: r["rank"] for r in flow_rank(edges, tol=1e-11, broadcast_nodes=1).collect()}
    assert set(small) == set(large)
    assert max(abs(small[k] - large[k]) for k in small) < 1e-9


def test_distinct_pairs_against_exact_sql(spark, sf001):
    from tests.compare import run_reference
    from tollgate.plans import reference_sql as ref

    _, exact = run_reference(sf001, ref.APPROX_DISTINCT_ZONE_PAIRS_EXACT_SQL)
    exact = {r[0]: (r[1], r[2]) for r in exact}
    for r in estimates.approx_distinct_zone_pairs_by_month(spark, sf001).collect():
        trips, pairs = exact[r["reference_month"]]
        assert r["total_trips"] == trips
        assert abs(r["approx_zone_pairs"] - pairs) <= 0.05 * pairs


def test_forecast_covers_the_horizon(spark, sf0001):
    rows = estimates.hourly_demand_forecast(spark, sf0001, horizon_hours=336).collect()
    assert len({r["forecast_hour"] for r in rows}) == len(rows) == 336


def test_ranking_says_when_it_has_not_converged(spark):
    from tollgate.operators.graph import NotConvergedError, flow_rank

    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (3, 1, 2.0)], "src long, dst long, weight double")
    with pytest.raises(NotConvergedError):
        flow_rank(edges, max_iter=10)


def test_balance_finds_an_altered_gold_month(spark, sf0001):
    from tollgate.plans import gold, quality

    monthly = gold.gold_monthly_from_tables(spark, sf0001)
    altered = monthly.withColumn("total_trips", F.col("total_trips") + (F.col("reference_month") == "2023-03").cast("int"))
    rows = quality.layer_balance(flow.validated_rows(spark, sf0001), altered).collect()
    assert {r["reference_month"] for r in rows if not r["balanced"]} == {"2023-03"}
