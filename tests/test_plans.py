"""Physical plans: filters reach the scan, the builder shuffles once, no unpartitioned windows."""

from __future__ import annotations

import json
import re

import pytest

from seqforge import jobs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_builder_shuffles_once_and_pushes_filters(spark, sf01):
    spark.catalog.clearCache()
    df = jobs.build_examples(spark, sf01)
    plan = _plan(df)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1, plan
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "EqualTo(element,TMAX)" in formatted and "IsNull(qflag)" in formatted
    assert "GreaterThanOrEqual(date,2010-01-01)" in formatted
    assert "ReadSchema: struct<id:string,date:date,element:string,value:bigint,qflag:string>" in formatted


def _unpartitioned_windows(spark, df) -> list[str]:
    """Window operators of the physical plan that have no partition key.

    Planned without adaptive execution so the plan is one plain tree.
    """
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        nodes = json.loads(df._jdf.queryExecution().executedPlan().toJSON())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    return [json.dumps(n.get("windowExpression")) for n in nodes
            if n["class"].endswith("WindowExec") and not n.get("partitionSpec")]


JOBS = ["merge_sources", "apply_corrections", "tmax_anomalies", "heat_spells", "dry_spells",
        "hottest_station_years", "late_readings_report", "approx_station_percentiles",
        "station_percentiles", "padded_batches", "repeat_epochs", "shuffle_rows", "window_lag",
        "stats_drift", "yearly_rollup", "element_inventory", "scan_sql_source"]


@pytest.mark.parametrize("name", JOBS)
def test_no_window_without_partition_key(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    # The only window allowed without a key is the prefix sum over the
    # per-partition count table of global positions: one row per partition.
    offenders = [w for w in _unpartitioned_windows(spark, df) if '"_cnt"' not in w]
    assert not offenders, [w[:300] for w in offenders]


def test_flag_model_merges_the_readings_once(spark, sf001, monkeypatch):
    from seqforge.operators import cleaning, learning
    from seqforge.sources import tables
    purposes, keep = [], learning.materialize
    monkeypatch.setattr(learning, "materialize", lambda df, purpose: (purposes.append(purpose), keep(df, purpose))[1])
    scored = learning.qflag_classifier(cleaning.merge_sources(tables.readings(spark, sf001)))
    assert purposes and not any("readings.parquet" in path for path in scored.inputFiles())
