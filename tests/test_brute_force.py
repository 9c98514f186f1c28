"""Queries without reference SQL, checked against brute-force computations in Python."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seqforge import jobs
from seqforge.functions.fingerprint import fingerprint64_bytes
from seqforge.operators import spatial
from seqforge.reference_sql import reference_sql

from .oracle_compare import duckdb_rows

R = 6371.0088


def _good_tmax(folder):
    cols, rows = duckdb_rows(folder, reference_sql()["merge_sources"])
    df = pd.DataFrame(rows, columns=cols)
    return df[(df.qflag.isna()) & (df.element == "TMAX")]


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def _stations(folder):
    return pd.read_parquet(os.path.join(folder, "stations.parquet"))


def _table_folders():
    from .conftest import data_root
    root = data_root()
    folders = [os.path.join(root, "sf0.01")]
    for odd in (os.path.join(root, "odd"), os.path.join(os.path.dirname(root.rstrip("/")), "odd")):
        if os.path.isdir(odd):
            folders.append(odd)
            break
    return folders


FOLDERS = pytest.mark.parametrize("folder", _table_folders(), ids=os.path.basename)


@FOLDERS
def test_nearest_stations_exact(spark, folder):
    st = _stations(folder)
    got = {(r["id"], r["rank"]): (r["neighbor_id"], r["distance_km"])
           for r in jobs.nearest_stations(spark, folder).collect()}
    pts = {r.id: (r.latitude, r.longitude) for r in st.itertuples()}
    for sid, p in pts.items():
        others = sorted((_haversine(p, q), oid) for oid, q in pts.items() if oid != sid)[:5]
        for rank, (d, oid) in enumerate(others, start=1):
            assert got[(sid, rank)][0] == oid
            assert got[(sid, rank)][1] == pytest.approx(d, abs=1e-6)
    assert len(got) == sum(min(5, len(pts) - 1) for _ in pts)


def test_nearest_stations_dense_grid(spark):
    # Made-up stations on a regular grid, plus one duplicate location.
    rows = [(f"S{i:03d}{j:03d}", 40 + i * 0.1, -100 + j * 0.1) for i in range(12) for j in range(12)]
    rows += [("DUP000000", 40.0, -100.0)]
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    got = {(r["id"], r["rank"]): r["neighbor_id"] for r in spatial.nearest_stations(df).collect()}
    pts = {i: (a, b) for i, a, b in rows}
    for sid, p in pts.items():
        best = sorted((_haversine(p, q), oid) for oid, q in pts.items() if oid != sid)[:5]
        assert [got[(sid, k)] for k in range(1, 6)] == [o for _, o in best]


def test_components_match_union_find(spark):
    # Made-up stations: a chain under 25 km apart, a co-located pair and loners.
    rows = [("A", 0.0, 0.0), ("B", 0.0, 0.2), ("C", 0.0, 0.4), ("D", 10.0, 10.0), ("E", 10.0, 10.0),
            ("F", -30.0, 100.0), ("G", 0.0, 0.6)]
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    got = {r["id"]: (r["component"], r["size"]) for r in spatial.station_neighbor_components(df).collect()}
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in rows:
        for b in rows:
            if a[0] < b[0] and _haversine(a[1:], b[1:]) <= 25.0:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    for members in groups.values():
        for m in members:
            assert got[m] == (min(members), len(members))


@FOLDERS
def test_components_on_tables(spark, folder):
    out = jobs.station_neighbor_components(spark, folder).collect()
    assert len(out) == len(_stations(folder))


@FOLDERS
def test_kmeans_matches_numpy_lloyd(spark, folder):
    g = _good_tmax(folder).copy()
    g["month"] = pd.to_datetime(g.date).dt.month
    g["t"] = g.value / 10
    prof = g.groupby(["id", "month"]).t.mean().unstack()
    prof = prof.dropna().sort_index()
    ids, x = list(prof.index), prof.to_numpy()
    k = min(8, len(ids))
    centres = x[:k].copy()
    assign = None
    for _ in range(100):
        d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
        new = d.argmin(1)
        for c in range(k):
            if (new == c).any():
                centres[c] = x[new == c].mean(0)
        if assign is not None and (new == assign).all():
            break
        assign = new
    got = {r["id"]: (r["cluster"], r["distance"]) for r in jobs.kmeans_station_climate(spark, folder).collect()}
    assert set(got) == set(ids)
    for i, sid in enumerate(ids):
        assert got[sid][0] == assign[i]
        assert got[sid][1] == pytest.approx(np.sqrt(((x[i] - centres[assign[i]]) ** 2).sum()), abs=1e-6)


@FOLDERS
def test_approx_percentiles_within_rank_error(spark, folder):
    g = _good_tmax(folder).copy()
    g["month"] = pd.to_datetime(g.date).dt.month
    got = {(r["id"], r["month"]): r for r in jobs.approx_station_percentiles(spark, folder).collect()}
    groups = g.groupby(["id", "month"])
    assert len(got) == groups.ngroups
    for (sid, month), grp in groups:
        vals = sorted(grp.value / 10)
        n = len(vals)
        r = got[(sid, month)]
        assert r["n"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            if n <= 100:
                assert r[name] == vals[int(math.floor(q * (n - 1)))]
            else:
                tol = max(1, 0.01 * n)
                positions = [i for i, v in enumerate(vals) if v == r[name]]
                assert positions and min(abs(p - q * (n - 1)) for p in positions) <= tol


@FOLDERS
def test_event_sequences_brute_force(spark, folder):
    ev = pd.read_parquet(os.path.join(folder, "events.parquet"))
    ev = ev[ev.user_id.notna() & ev.ts.notna()].copy()
    ev["day"] = ev.ts.dt.date
    got = {(r["user_id"], r["day"]): r for r in jobs.build_event_sequences(spark, folder).collect()}
    cutoff = datetime.date(2024, 1, 25)
    groups = ev.sort_values(["ts", "event_id"]).groupby(["user_id", "day"])
    assert len(got) == groups.ngroups
    for (uid, day), grp in groups:
        r = got[(int(uid), day)]
        ts = list(grp.ts)
        gaps = [0] + [int((ts[i] - ts[i - 1]) / pd.Timedelta(seconds=1)) for i in range(1, len(ts))]
        assert list(r["gaps"]) == gaps
        assert list(r["types"]) == [None if pd.isna(t) else t for t in grp.event_type]
        h = int(fingerprint64_bytes([str(int(uid)).encode()])[0])
        mode = "analysis,training" if day < cutoff else ("validation" if abs(h) % 100 < 50 else "testing")
        assert r["mode"] == mode


@FOLDERS
def test_qflag_classifier_beats_chance(spark, folder):
    scored = jobs.qflag_classifier(spark, folder).toPandas()
    pos, neg = scored[scored.label].score.to_numpy(), scored[~scored.label].score.to_numpy()
    assert len(pos) and len(neg)
    assert ((scored.score >= 0) & (scored.score <= 1)).all()
    auc = ((pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean())
    assert auc >= 0.55


def test_predict_next_tmax_beats_persistence(spark):
    from .conftest import data_root
    folder = os.path.join(data_root(), "sf0.1")
    rows = jobs.predict_next_tmax(spark, folder)
    exs = jobs.build_examples(spark, folder).where(F.col("mode") == "validation")
    prev = exs.select("id", "date", F.posexplode("temperature").alias("position", "t")) \
        .select("id", "date", (F.col("position") + 1).alias("position"), F.col("t").alias("last"))
    joined = rows.join(prev, ["id", "date", "position"]).toPandas()
    assert len(joined) == rows.count() > 0
    model = np.sqrt(((joined.actual - joined.predicted) ** 2).mean())
    persistence = np.sqrt(((joined.actual - joined["last"]) ** 2).mean())
    assert model < persistence


def test_gap_fill_only_fills_missing_days(spark):
    # Made-up readings of two nearby stations; station A misses one day.
    days = pd.date_range("2020-06-01", "2020-06-10").date
    rows = [("A", d, "TMAX", 200 + i, None) for i, d in enumerate(days) if i != 4]
    rows += [("B", d, "TMAX", 250 + i, None) for i, d in enumerate(days)]
    good = spark.createDataFrame(rows, "id string, date date, element string, value bigint, qflag string")
    st = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 0.5)], "id string, latitude double, longitude double")
    filled = spatial.neighbor_gap_fill(good, spatial.nearest_stations(st)).collect()
    assert [(r["id"], r["date"]) for r in filled] == [("A", days[4])]
    a_mean = np.mean([200 + i for i in range(10) if i != 4]) / 10
    b_anom = (254 - np.mean([250 + i for i in range(10)])) / 10
    assert filled[0]["estimate"] == pytest.approx(a_mean + b_anom)


def test_crowded_sites(spark):
    # Made-up stations: a crowded site of 8 co-located ids plus scattered ones.
    rows = [(f"C{i:02d}", 10.0, 10.0) for i in range(8)]
    rows += [("N1", 10.0, 10.1), ("N2", 10.2, 10.0), ("FAR", -40.0, 170.0), ("P1", 10.0, 10.0001)]
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    got = {(r["id"], r["rank"]): (r["neighbor_id"], r["distance_km"])
           for r in spatial.nearest_stations(df).collect()}
    pts = {i: (a, b) for i, a, b in rows}
    for sid, p in pts.items():
        best = sorted((_haversine(p, q), oid) for oid, q in pts.items() if oid != sid)[:5]
        assert [got[(sid, r)][0] for r in range(1, 6)] == [o for _, o in best], sid
        assert [got[(sid, r)][1] for r in range(1, 6)] == pytest.approx([d for d, _ in best], abs=1e-9)
    comps = {r["id"]: (r["component"], r["size"]) for r in spatial.station_neighbor_components(df).collect()}
    assert comps["C05"] == ("C00", 11) and comps["FAR"] == ("FAR", 1)
