"""Held-out rows read in stored order, and fields split by scope."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from seqforge import jobs
from seqforge.context import workspace
from seqforge.operators import scaling
from seqforge.operators.schema import WEATHER_SCHEMA, merge_scope
from seqforge.plans import batches, preprocess as prep


def test_testing_rows_are_scaled_in_stored_order(spark, sf01):
    year = F.year("date")  # split by year here, so that many rows are held out
    examples = jobs.build_examples(spark, sf01).withColumn(
        "mode", F.when(year < 2014, "analysis,training").when(year == 2014, "validation").otherwise("testing"))
    config = prep.RunConfig(output_root=workspace(spark, "held-out-runs"), shards=3, seed=1)
    run = prep.preprocess_run(spark, examples, config)
    read = batches.read_in_stored_order(spark, config.output_root, "testing", WEATHER_SCHEMA, 8)
    rows = sorted(read.collect(), key=lambda r: r["order"])
    assert len(rows) > 8 and [r["order"] for r in rows] == list(range(len(rows)))
    assert all((r["batch_id"], r["slot"]) == divmod(r["order"], 8) for r in rows)

    # One row in turn from every shard that still has some, in name order.
    shards: dict[str, int] = {}
    for r in batches.read_run_mode(spark, run, "testing").select("shard").collect():
        shards[r["shard"]] = shards.get(r["shard"], 0) + 1
    turns = sorted((position, shard) for shard, n in shards.items() for position in range(n))
    assert [(r["position"], r["shard"]) for r in rows] == turns

    stats = prep.load_statistics(prep.fit_transforms(examples, config),
                                 "analysis", WEATHER_SCHEMA.names)
    raw = prep.mode_rows(examples, "testing")
    scaled = scaling.apply_zscore(raw, stats, ["latitude", "longitude"], ["duration", "temperature"])
    expected = {(r["id"], r["date"]): r for r in scaled.collect()}
    assert expected.keys() == {(r["id"], r["date"]) for r in rows}
    for r in rows:
        want = expected[r["id"], r["date"]]
        assert math.isclose(r["latitude"], want["latitude"], rel_tol=1e-4, abs_tol=1e-4)
        assert len(r["temperature"]) == len(want["temperature"])
        assert all(math.isclose(a, b, rel_tol=1e-4, abs_tol=1e-4)
                   for a, b in zip(r["temperature"], want["temperature"], strict=True))

    whole = batches.read_in_stored_order(spark, config.output_root, "testing", WEATHER_SCHEMA, 8,
                                         drop_remainder=True)
    assert whole.count() == len(rows) // 8 * 8
    padded = batches.load_batches(spark, config.output_root, "testing", 2, 0, WEATHER_SCHEMA, 8,
                                  order="stored", drop_remainder=True)
    keys = {(r["epoch"], r["batch_id"], r["slot"]): (r["id"], r["date"]) for r in padded.collect()}
    assert keys == {(e, r["batch_id"], r["slot"]): (r["id"], r["date"]) for e in (0, 1)
                    for r in rows[:len(rows) // 8 * 8]}


def test_scopes_merge_back_to_the_projected_rows(spark, sf001):
    split = jobs.project_scope(spark, sf001)
    assert split.columns == ["id", "date", "context", "sequence"]
    merged, plain = merge_scope(split, WEATHER_SCHEMA), jobs.project_schema(spark, sf001)
    assert merged.schema.simpleString() == plain.schema.simpleString()
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, plain.collect()))


def test_open_periods_are_the_corrected_readings(spark, sf001):
    columns = ["id", "date", "element", "value", "qflag"]
    still = jobs.reading_history(spark, sf001).where("valid_to is null").select(columns)
    today = jobs.apply_corrections(spark, sf001).select(columns)
    assert sorted(map(repr, still.collect())) == sorted(map(repr, today.collect()))
