"""Folds of a cross-validation, on stations and examples made up for the test."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqforge.context import workspace
from seqforge.functions.fingerprint import fingerprint64, hash_bucket
from seqforge.plans import cross_validation
from seqforge.plans.preprocess import RunConfig
from seqforge.sources import runs

# Pairs of stations some 11 km apart; the pairs are far from each other.
PLACES = {f"USC{i:08d}": (30.0 + 3 * (i // 2), -100.0 + 0.1 * (i % 2)) for i in range(16)}
EXAMPLES = [(name, datetime.date(year, 6, 1), *PLACES[name], [0, 1 + i % 3], [20.0 + i, 21.0 + year % 7], mode)
            for i, name in enumerate(PLACES) for year, mode in ((2015, "analysis,training"), (2016, "analysis,training"), (2019, "testing"))]
SCHEMA = "id string, date date, latitude double, longitude double, duration array<bigint>, temperature array<double>, mode string"


def _runs(spark, names):
    stations = spark.createDataFrame([(n, *PLACES[n]) for n in names], "id string, latitude double, longitude double")
    config = RunConfig(output_root=workspace(spark, "folds"), shards=2)
    examples = spark.createDataFrame([e for e in EXAMPLES if e[0] in names], SCHEMA)
    return cross_validation.cross_validation_runs(spark, examples, stations, config), config.output_root


def test_neighbours_stay_together_and_training_sets_the_scale(spark):
    found, root = _runs(spark, list(PLACES))
    rows = found.collect()
    firsts = spark.createDataFrame([(n,) for n in list(PLACES)[::2]], "id string")
    fold_of = {r["id"]: r["b"] % 5 for r in firsts.select("id", hash_bucket(fingerprint64(F.col("id")), 100).alias("b")).collect()}
    fold_of |= {second: fold_of[first] for first, second in zip(list(PLACES)[::2], list(PLACES)[1::2])}
    assert len(set(fold_of.values())) > 1
    raw = {e[:2]: e for e in EXAMPLES if "training" in e[-1]}
    assert sorted((r["fold"], r["id"], r["date"]) for r in rows) == sorted((f, *k) for f in set(fold_of.values()) for k in raw)
    for fold in set(fold_of.values()):
        assert runs.latest_committed_run(f"{root}/fold={fold}")
        pool = np.concatenate([e[5] for e in raw.values() if fold_of[e[0]] != fold])
        for r in (r for r in rows if r["fold"] == fold):
            assert r["mode"] == ("validation" if fold_of[r["id"]] == fold else "training")
            assert r["temperature"] == pytest.approx((np.array(raw[r["id"], r["date"]][5]) - pool.mean()) / pool.std(), abs=1e-5)


def test_one_group_of_neighbours_gives_no_run(spark):
    found, _ = _runs(spark, list(PLACES)[:2])
    assert found.count() == 0 and found.columns[:4] == ["fold", "mode", "id", "date"]
