"""Runs compared with each other, on made-up examples of known difference."""

from __future__ import annotations

import datetime

import pytest

from seqforge.context import workspace
from seqforge.operators.examples import label_splits
from seqforge.plans import preprocess, run_comparison

FIRST = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
SCHEMA = "id string, date date, latitude double, longitude double, duration array<bigint>, temperature array<double>, year int"


def _example(station, year, days, values):
    gaps = [b - a for a, b in zip([days[0], *days], days)]
    return station, datetime.date(year, 6, days[0]), 40.0, -100.0 + len(station), gaps, [v / 10 for v in values], year


OLD = [_example("same", 2015, [1, 2, 9], [251, -13, 0]), _example("moved", 2015, [1, 2, 3], [200, 210, 220]),
       _example("gone", 2016, [4], [150]), _example("held", 2019, [5, 6], [333, 334])]
NEW = [_example("same", 2015, [1, 2, 9], [251, -13, 0]), _example("moved", 2015, [2, 3, 4, 8], [210, 225, 230, 240]),
       _example("fresh", 2017, [7, 8], [10, 20]), _example("held", 2019, [5, 6], [333, 335])]


@pytest.fixture(scope="module")
def two_runs(spark):
    config = preprocess.RunConfig(output_root=workspace(spark, "compared"), shards=2)
    return [preprocess.preprocess_run(spark, label_splits(spark.createDataFrame(rows, SCHEMA)).drop("year"), config,
                                      clock=lambda i=i: FIRST + datetime.timedelta(days=i))
            for i, rows in enumerate((OLD, NEW))]


def _changes(spark, old, new):
    return {r["id"]: (r["change"], r["days_added"], r["days_removed"], r["days_changed"])
            for r in run_comparison.compare_runs(spark, old, new).collect()}


def test_days_gained_lost_and_changed(spark, two_runs):
    assert _changes(spark, *two_runs) == {"same": ("same", 0, 0, 0), "moved": ("changed", 2, 1, 1), "gone": ("removed", 0, 1, 0),
                                          "fresh": ("added", 2, 0, 0), "held": ("changed", 0, 0, 1)}


def test_swapped_and_equal_runs(spark, two_runs):
    old, new = two_runs
    swapped = {"added": "removed", "removed": "added"}
    want = {k: (swapped.get(c, c), lost, gained, other) for k, (c, gained, lost, other) in _changes(spark, old, new).items()}
    assert _changes(spark, new, old) == want
    assert set(_changes(spark, new, new).values()) == {("same", 0, 0, 0)}


def test_statistics_side_by_side(spark, two_runs):
    rows = {r["field"]: r for r in run_comparison.compare_statistics(spark, *two_runs).collect()}
    assert set(rows) == {"latitude", "longitude", "duration", "temperature"}
    trained = [[v for e in side if e[-1] < 2019 for v in e[5]] for side in (OLD, NEW)]
    got = rows["temperature"]
    assert (got["old_mean"], got["new_mean"]) == pytest.approx([sum(v) / len(v) for v in trained])
