"""How much work the readers of the feed's stored results do, on made-up deliveries."""

from __future__ import annotations

import datetime

from pyarrow.parquet import ParquetFile
from pyspark.sql import functions as F

from seqforge.context import PLAIN_TIMESTAMPS, local_path, workspace
from seqforge.operators import cleaning
from seqforge.streaming import feed as streams

SCHEMA = ("id string, date date, element string, value bigint, mflag string, qflag string, sflag string, "
          "obs_time string, loaded_at timestamp")


def _reading(station, value, day, hour):
    return (station, datetime.date(2020, 7, 1), "TMAX", value, None, None, "S", None,
            datetime.datetime(2020, 7, day, hour, tzinfo=datetime.timezone.utc))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_changes_are_sorted_once(spark):
    log = spark.createDataFrame([_reading("USC00000001", 200, 2, 1), _reading("USC00000001", 210, 2, 2),
                                 _reading("USC00000002", 90, 2, 1)], SCHEMA).withColumn("copies", F.lit(1).cast("bigint"))
    merged = streams.merge_changes(log)
    assert _plan(merged).count("Sort [") == 1 and _plan(merged).count("Exchange ") == 1
    assert sorted((r["id"], r["value"], r["copies"]) for r in merged.collect()) == [
        ("USC00000001", 210, 2), ("USC00000002", 90, 1)]


def test_current_rows_are_picked_as_they_are(spark):
    ties = [(*_reading("USC00000001", value, 2, 1)[:4], mflag, qflag, sflag, obs_time, _reading("", 0, 2, 1)[8])
            for value in (5, 7) for mflag in (None, "T") for qflag in (None, "D") for sflag in (None, "7", "S") for obs_time in (None, "0700")]
    rows = [(station, *row[1:]) for i in range(len(ties)) for station, row in ((f"USC{i:08d}", r) for r in ties[i:])]
    log = spark.createDataFrame(rows, SCHEMA).withColumn("copies", F.lit(1).cast("bigint"))
    merged, want = streams.merge_changes(log), cleaning.current_readings(log)
    assert "Aggregate" not in _plan(merged) and merged.columns == want.columns
    assert sorted(merged.collect(), key=repr) == sorted(want.collect(), key=repr) and want.count() == len(ties)


def test_change_log_stores_plain_timestamps(spark):
    out, before = workspace(spark, "timestamps-test"), spark.conf.get(PLAIN_TIMESTAMPS[0])
    row = _reading("USC00000001", 200, 2, 1)
    spark.createDataFrame([row], SCHEMA).coalesce(1).write.parquet(f"{out}/feed")
    streams.ingest_feed(spark, streams.read_feed(spark, f"{out}/feed", spark.createDataFrame([], SCHEMA).schema),
                        spark.createDataFrame([row[:1]], "id string"), spark.createDataFrame([("TMAX",)], "element string"),
                        f"{out}/curated", f"{out}/quarantine", f"{out}/checkpoint")
    [log] = spark.read.parquet(f"{out}/curated/{streams.LOG}").inputFiles()
    stored = ParquetFile(local_path(log)).schema
    assert stored.column(stored.names.index("loaded_at")).physical_type == "INT64"
    assert spark.conf.get(PLAIN_TIMESTAMPS[0]) == before


def test_only_days_of_several_batches_are_reduced_per_station(spark):
    out = workspace(spark, "counts-test")
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in ([_reading("A", 1, 2, 1), _reading("B", 1, 2, 1), _reading("A", 1, 3, 1)],
                 [_reading("A", 1, 3, 5), _reading("C", 1, 3, 5), _reading("A", 1, 4, 1), _reading("A", 2, 4, 1)]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/feed")
        streams.load_counts(spark, streams.read_feed(spark, f"{out}/feed", schema, 100), f"{out}/partials", f"{out}/checkpoint")
    counts = streams.read_load_counts(spark, f"{out}/partials")
    assert sorted((r["load_day"].day, r["readings"], r["stations"]) for r in counts.collect()) == [(2, 2, 2), (3, 3, 2), (4, 2, 1)]
    # Stations of the other days are not even read.
    assert "ReadSchema: struct<load_day:date,element:string,rows:bigint,late:bigint>" in _plan(counts)
