"""Yearly publishing: only changed years are rewritten and reruns are harmless."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from seqforge.plans import publish


def _table(spark, rows):
    return spark.createDataFrame(rows, "id string, date date, value bigint").withColumn("year", F.year("date"))


D = datetime.date


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_rewrites_only_changed_years(spark, scratch):
    # Made-up rows spread over three years.
    rows = [("A", D(2010, 1, 1), 1), ("A", D(2011, 1, 1), 2), ("B", D(2012, 5, 5), 3)]
    df = _table(spark, rows)
    first = publish.publish_by_year(spark, df, scratch)
    assert first["sequence"] == 1 and sorted(first["years"]) == ["2010", "2011", "2012"]
    assert _sorted(publish.read_published(spark, scratch)) == _sorted(df)

    again = publish.publish_by_year(spark, df, scratch)
    assert again == first

    changed = _table(spark, [("A", D(2010, 1, 1), 1), ("A", D(2011, 1, 1), 20)])
    second = publish.publish_by_year(spark, changed, scratch)
    assert second["sequence"] == 2
    assert second["years"]["2010"] == first["years"]["2010"]
    assert second["years"]["2011"]["path"] != first["years"]["2011"]["path"]
    assert "2012" not in second["years"]
    assert _sorted(publish.read_published(spark, scratch)) == _sorted(changed)


def test_stopped_publish_leaves_previous_table(spark, scratch):
    df = _table(spark, [("A", D(2010, 1, 1), 1), ("B", D(2011, 1, 1), 2)])
    publish.publish_by_year(spark, df, scratch)
    # A run stopped after writing data but before swapping the manifest.
    df.where("year = 2011").withColumn("value", F.lit(99)).write.parquet(
        os.path.join(scratch, "data", "v-stopped", "_year=2011"))
    assert _sorted(publish.read_published(spark, scratch)) == _sorted(df)
    publish.publish_by_year(spark, df, scratch)
    assert _sorted(publish.read_published(spark, scratch)) == _sorted(df)


def test_validated_feed_is_split_into_tables(spark, sf01, scratch):
    from seqforge import jobs
    from seqforge.operators import cleaning
    from seqforge.sources import tables
    out = jobs.validate_readings(spark, sf01)
    total = spark.read.parquet(os.path.join(sf01, "readings.parquet")).count()
    assert out.count() == total
    checked = cleaning.validate_readings(tables.readings(spark, sf01), tables.stations(spark, sf01),
                                         tables.element_codes(spark, sf01))
    curated, quarantine = publish.split_by_problem(checked, scratch)
    assert spark.read.parquet(curated).where(F.col("problem").isNotNull()).count() == 0
    bad = spark.read.parquet(quarantine)
    assert bad.where(F.col("problem").isNull()).count() == 0 and bad.count() > 0


def test_corrections_rewrite_only_corrected_years(spark, scratch):
    # Made-up merged readings over two years and one correction in 2011.
    base = spark.createDataFrame(
        [("A", D(2010, 1, 1), "TMAX", 10, None, None, "S", None, datetime.datetime(2012, 1, 1), 1),
         ("A", D(2011, 1, 1), "TMAX", 20, None, None, "S", None, datetime.datetime(2012, 1, 1), 1)],
        "id string, date date, element string, value bigint, mflag string, qflag string, "
        "sflag string, obs_time string, loaded_at timestamp, copies bigint")
    fixes = spark.createDataFrame(
        [("A", D(2011, 1, 1), "TMAX", 25, None, datetime.datetime(2013, 1, 1), "re-read")],
        "id string, date date, element string, value bigint, qflag string, corrected_at timestamp, "
        "reason string")
    first = publish.merge_corrections(spark, scratch, base, fixes.where(F.lit(False)))
    second = publish.merge_corrections(spark, scratch, base, fixes)
    assert second["years"]["2010"] == first["years"]["2010"]
    assert second["years"]["2011"]["path"] != first["years"]["2011"]["path"]
    rows = {r["date"].year: (r["value"], r["corrected"]) for r in publish.read_published(spark, scratch).collect()}
    assert rows == {2010: (10, False), 2011: (25, True)}


def test_batches_of_corrections_add_up(spark, scratch):
    from seqforge.operators import cleaning
    # Made-up merged readings over three years, corrected in three batches.
    base = spark.createDataFrame(
        [(i, D(year, 1, 1), "TMAX", 10, "M", None, "S", None, datetime.datetime(2013, 1, 1), 1)
         for year in (2010, 2011, 2012) for i in "AB"],
        "id string, date date, element string, value bigint, mflag string, qflag string, "
        "sflag string, obs_time string, loaded_at timestamp, copies bigint")
    fix = lambda i, year, value, day: (i, D(year, 1, 1), "TMAX", value, None, datetime.datetime(2014, 1, day), "r")
    batches = [[fix("A", 2010, 25, 5), fix("B", 2010, None, 5), fix("B", 2011, None, 5)],
               [fix("A", 2011, 30, 6), fix("C", 2009, 7, 6)],
               [fix("A", 2010, 99, 4), fix("B", 2010, 98, 4), fix("B", 2011, 40, 7)]]
    frame = lambda rows: spark.createDataFrame(
        rows, "id string, date date, element string, value bigint, qflag string, corrected_at timestamp, reason string")
    manifests = [publish.merge_corrections(spark, scratch, base, frame(rows)) for rows in batches]
    assert manifests[1]["years"]["2010"] == manifests[0]["years"]["2010"] == manifests[2]["years"]["2010"]
    once = cleaning.apply_corrections(base, frame(sum(batches, [])))
    got = publish.read_curated(spark, scratch)
    assert got.columns == once.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, once.collect()))


def test_no_readings_and_no_corrections_give_an_empty_table(spark, sf001, scratch):
    from seqforge import jobs
    from seqforge.sources import tables
    for name in (tables.READINGS, tables.CORRECTIONS):
        tables.read_table(spark, sf001, name).where("false").write.parquet(tables.table_path(scratch, name))
    found = jobs.apply_corrections(spark, scratch)
    assert found.collect() == [] and found.columns == jobs.apply_corrections(spark, sf001).columns


def test_unchanged_years_leave_no_second_copy(spark, scratch):
    # Made-up rows over two years, of which one changes.
    rows = [("A", D(2010, 1, 1), 1), ("A", D(2011, 1, 1), 2)]
    publish.publish_by_year(spark, _table(spark, rows), scratch)
    publish.publish_by_year(spark, _table(spark, rows), scratch)
    publish.publish_by_year(spark, _table(spark, [rows[0], ("A", D(2011, 1, 1), 3)]), scratch)
    versions = sorted(os.listdir(os.path.join(scratch, "data")))
    years = [[n for n in sorted(os.listdir(os.path.join(scratch, "data", v))) if n.startswith("_year=")] for v in versions]
    assert years == [["_year=2010", "_year=2011"], ["_year=2011"]]


def test_publishing_writes_its_content_once(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: (written.append(path), write(self, path, *a, **b))[1])
    publish.publish_by_year(spark, _table(spark, [("A", D(2010, 1, 1), 1)]), scratch)
    assert len(written) == 1
