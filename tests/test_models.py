"""Learned views checked against brute force on the sf0.01 history."""

import math
import os

import numpy as np
import pandas as pd
from flightfold.plans import history
from flightfold.sources.tables import read_history


def test_anomaly_scores_match_band_statistics(spark, tables):
    got = history.altitude_anomaly_scores(spark, tables).toPandas().set_index("id")
    logs = pd.read_parquet(os.path.join(tables, "flight_logs.parquet")).set_index("id")
    assert len(got) == len(logs)
    alt = logs.altitude.astype("float64").clip(-1000, 20000)
    band = np.floor((alt + 1000) / 500)
    ok = logs.velocity.notna() & logs.altitude.notna()
    stats = logs[ok].assign(b=band[ok]).groupby("b").velocity.agg(
        lambda v: (v.astype("float64").mean(), v.astype("float64").std(ddof=1)))
    for i, row in got.sample(200, random_state=1).iterrows():
        if row.score is None or pd.isna(row.score):
            continue
        mean, std = stats[band[i]]
        assert math.isclose(row.score, abs(float(logs.velocity[i]) - mean) / std, rel_tol=1e-6)


def test_clusters_cover_every_position(spark, tables):
    clusters = history.position_clusters(spark, tables, k=6).toPandas()
    total = read_history(spark, tables).where("lat IS NOT NULL AND lon IS NOT NULL").count()
    assert len(clusters) <= 6 and clusters.n_reports.sum() == total
    assert clusters.center_lat.between(33, 39).all() and clusters.center_lon.between(124, 132).all()
