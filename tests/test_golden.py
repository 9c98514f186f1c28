"""The golden example end to end: examples, statistics, scaling, runs and padding."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from seqforge.operators.examples import build_examples
from seqforge.operators.ordering import batch_examples
from seqforge.plans import batches, preprocess
from seqforge.plans.batches import sparsify_sequences
from seqforge.sources import runs, storage

from . import golden


def _approx(a, b, tol=1e-5):
    return all(abs(x - y) <= tol for x, y in zip(a, b)) and len(a) == len(b)


@pytest.fixture(scope="module")
def examples(spark):
    return build_examples(golden.readings(spark), golden.stations(spark), golden.RECIPE)


def test_examples(examples):
    rows = examples.collect()
    got = {(r["id"], r["date"]): (r["duration"], r["temperature"], r["mode"]) for r in rows}
    assert got == golden.EXPECTED_EXAMPLES
    assert examples.columns == ["id", "date", "latitude", "longitude", "duration", "temperature",
                                "mode"]


def test_statistics(spark, examples, scratch):
    config = preprocess.RunConfig(output_root=scratch)
    stats = preprocess.fit_transforms(examples, config).collect()
    got = {r["field"]: (r["count"], r["mean"], r["variance"]) for r in stats}
    assert set(got) == set(golden.EXPECTED_STATS)
    for field, (count, mean, var) in golden.EXPECTED_STATS.items():
        assert got[field][0] == count
        assert got[field][1] == pytest.approx(mean)
        assert got[field][2] == pytest.approx(var)


def test_held_out_rows_never_change_statistics(spark, examples, scratch):
    config = preprocess.RunConfig(output_root=scratch)
    base = sorted(preprocess.fit_transforms(examples, config).collect())
    changed = examples.withColumn(
        "temperature", F.when(F.col("mode") != "analysis,training",
                              F.transform("temperature", lambda v: v * 100)).otherwise(F.col("temperature")))
    assert sorted(preprocess.fit_transforms(changed, config).collect()) == base


def _clock():
    return datetime.datetime(2024, 5, 6, 7, 8, 9, tzinfo=datetime.timezone.utc)


def test_preprocess_run_scales_and_round_trips(spark, examples, scratch):
    config = preprocess.RunConfig(output_root=scratch, shards=2, seed=1)
    run = preprocess.preprocess_run(spark, examples, config, clock=_clock)
    assert run.endswith("/2024-05-06-07-08-09")
    assert runs.is_committed(run)
    training = batches.read_run_mode(spark, run, "training").collect()
    validation = batches.read_run_mode(spark, run, "validation").collect()
    testing = batches.read_run_mode(spark, run, "testing").collect()
    assert len(training) == 2 and len(validation) == 1 and len(testing) == 1
    for r in training + validation:
        lat, lon, dur, temp = golden.EXPECTED_SCALED[(r["id"], r["date"])]
        assert r["latitude"] == pytest.approx(lat, abs=1e-5)
        assert r["longitude"] == pytest.approx(lon, abs=1e-5)
        assert _approx(r["duration"], dur) and _approx(r["temperature"], temp)
    raw = testing[0]
    assert raw["latitude"] == pytest.approx(-5.0) and list(raw["temperature"]) == [25.0]
    # Scaling on read equals scaling on write, including the zero-variance rule.
    loaded = batches.load_batches(spark, scratch, "testing", 1, 3, config.schema).collect()
    lat, lon, dur, temp = golden.EXPECTED_SCALED[("ST000000003", datetime.date(2019, 7, 4))]
    assert loaded[0]["longitude"] == pytest.approx(lon) and loaded[0]["latitude"] == pytest.approx(lat)
    assert _approx(loaded[0]["temperature"], temp)
    with pytest.raises(FileExistsError):
        preprocess.preprocess_run(spark, examples, config, clock=_clock)


def test_reader_ignores_uncommitted_and_fails_without_runs(spark, examples, scratch):
    with pytest.raises(FileNotFoundError):
        runs.latest_committed_run(scratch)
    config = preprocess.RunConfig(output_root=scratch)
    run = preprocess.preprocess_run(spark, examples, config, clock=_clock)
    storage.make_dirs(f"{scratch}/2030-01-01-00-00-00/staging")
    storage.make_dirs(f"{scratch}/not-a-run")
    assert runs.latest_committed_run(scratch) == run


def test_empty_analysis_set_fails_before_writing(spark, examples, scratch):
    config = preprocess.RunConfig(output_root=scratch)
    held_out = examples.where(F.col("mode") != "analysis,training")
    with pytest.raises(ValueError):
        preprocess.preprocess_run(spark, held_out, config, clock=_clock)
    assert storage.list_dirs(scratch) == []


def test_unknown_transform_is_rejected_before_any_job(scratch):
    bad = preprocess.RunConfig(output_root=scratch, modes=(
        preprocess.Mode("analysis"), preprocess.Mode("training", transform="nope")))
    with pytest.raises(ValueError):
        bad.validate()


def test_padding_keeps_true_lengths(spark, examples):
    rows = examples.where(F.col("id") != "ST000000003").drop("mode")
    batched = batch_examples(rows, batch_size=128).collect()
    by_key = {(r["id"], r["date"]): r for r in batched}
    short = by_key[("ST000000002", datetime.date(2019, 6, 1))]
    assert list(short["temperature"]) == [-1.0, 0.0, 0.0]
    assert short["temperature_length"] == 2
    sparse = sparsify_sequences(spark.createDataFrame([short]).withColumn("epoch", F.lit(0)),
                                fields=["temperature"]).first()
    assert list(sparse["indices"]) == [0, 1] and sparse["size"] == 3
    legacy = sparsify_sequences(spark.createDataFrame([short]).withColumn("epoch", F.lit(0)),
                                fields=["temperature"], sentinel=True).first()
    assert list(legacy["indices"]) == [1, 2]


def test_scope_split_and_merge_round_trip(examples):
    from seqforge.operators.schema import WEATHER_SCHEMA, merge_scope, split_scope
    split = split_scope(examples, WEATHER_SCHEMA)
    assert split.schema["context"].dataType.names == ["latitude", "longitude"]
    assert split.schema["sequence"].dataType.names == ["duration", "temperature"]
    back = merge_scope(split, WEATHER_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(
        map(tuple, examples.select("id", "date", *WEATHER_SCHEMA.names).collect()))


def test_statistics_from_another_run(spark, examples, scratch):
    data_root, stats_root = f"{scratch}/data", f"{scratch}/stats"
    config = preprocess.RunConfig(output_root=data_root)
    preprocess.preprocess_run(spark, examples, config, clock=_clock)
    shifted = examples.withColumn("latitude", F.col("latitude") + 100)
    preprocess.preprocess_run(spark, shifted, preprocess.RunConfig(output_root=stats_root), clock=_clock)
    same = batches.load_batches(spark, data_root, "testing", 1, 3, config.schema).first()
    other = batches.load_batches(spark, data_root, "testing", 1, 3, config.schema,
                                 transform_root=stats_root).first()
    assert same["latitude"] == pytest.approx(-4.0)
    assert other["latitude"] == pytest.approx(-4.0 - 100 / 5.0)


def test_scaled_analysis_data_has_zero_mean_and_unit_variance(spark, sf01, scratch):
    from seqforge import jobs
    from seqforge.operators.scaling import apply_zscore
    exs = jobs.build_examples(spark, sf01)
    config = preprocess.RunConfig(output_root=scratch)
    fitted = preprocess.fit_transforms(exs, config).collect()
    stats = {r["field"]: (r["mean"], r["variance"]) for r in fitted}
    analysis = exs.where(F.col("mode").contains("analysis"))
    scaled = apply_zscore(analysis, stats, ["latitude", "longitude"], ["duration", "temperature"],
                          store_float=False).withColumn("mode", F.lit("analysis"))
    again = {r["field"]: r for r in preprocess.fit_transforms(scaled, config).collect()}
    for field, (_mean, variance) in stats.items():
        assert again[field]["mean"] == pytest.approx(0.0, abs=1e-9)
        assert again[field]["variance"] == pytest.approx(1.0 if variance else 0.0, abs=1e-9)


def test_sharded_catalog_tables(spark):
    # Made-up yearly tables registered as temporary views, plus a decoy.
    for year, n in ((2010, 2), (2011, 3)):
        spark.range(n).selectExpr(f"{year} AS year", "id").createOrReplaceTempView(f"obs_{year}")
    spark.range(1).selectExpr("0 AS year", "id").createOrReplaceTempView("obs_201x_old")
    from seqforge.sources.sharded import filter_shard_range, scan_sharded_tables
    rows = filter_shard_range(scan_sharded_tables(spark, "obs_201"), 0, 9).collect()
    assert sorted((r["year"], r["suffix"]) for r in rows) == [(2010, "0")] * 2 + [(2011, "1")] * 3


def test_runs_in_record_format(spark, examples, scratch):
    parquet_root, record_root = f"{scratch}/parquet", f"{scratch}/records"
    preprocess.preprocess_run(spark, examples, preprocess.RunConfig(output_root=parquet_root), clock=_clock)
    run = preprocess.preprocess_run(spark, examples,
                                    preprocess.RunConfig(output_root=record_root, format="tfrecord"),
                                    clock=_clock)
    import os
    assert sorted(os.listdir(f"{run}/validation/examples"))[1].startswith("part-00000-of-")
    for mode in ("training", "validation", "testing"):
        a = batches.read_run_mode(spark, runs.latest_committed_run(parquet_root), mode).drop("shard", "position")
        b = batches.read_run_mode(spark, run, mode).drop("shard", "position")
        assert a.schema == b.schema
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    loaded = batches.load_batches(spark, record_root, "testing", 1, 3, preprocess.RunConfig("x").schema).first()
    assert loaded["longitude"] == pytest.approx(10.0)


def test_newest_committed_run_wins(spark, examples, scratch):
    config = preprocess.RunConfig(output_root=scratch)
    older = preprocess.preprocess_run(spark, examples, config, clock=_clock)
    newer = preprocess.preprocess_run(
        spark, examples, config,
        clock=lambda: datetime.datetime(2025, 1, 2, 3, 4, 5, tzinfo=datetime.timezone.utc))
    assert newer.endswith("/2025-01-02-03-04-05") and older != newer
    assert runs.latest_committed_run(scratch) == newer
