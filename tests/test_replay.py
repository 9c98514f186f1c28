"""Rows taken back from the quarantine, on made-up deliveries."""

from __future__ import annotations

import datetime

import pytest

from seqforge.context import workspace
from seqforge.sources import storage
from seqforge.streaming import feed as streams

DAY = datetime.date(2020, 7, 1)
SCHEMA = ("id string, date date, element string, value bigint, mflag string, qflag string, sflag string, "
          "obs_time string, loaded_at timestamp")


def _reading(station, element, value, hour):
    return (station, DAY, element, value, None, None, "S", None,
            datetime.datetime(2020, 7, 2, hour, tzinfo=datetime.timezone.utc))


@pytest.fixture
def store(spark):
    """Folders of an ingest, its two dimension tables and a function that delivers more rows."""
    out = workspace(spark, "replay-test")
    known = (spark.createDataFrame([("USC00000001",), ("USC00000002",)], "id string"),
             spark.createDataFrame([("TMAX",), ("TMIN",)], "element string"))

    def deliver(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/feed")
        streams.ingest_feed(spark, streams.read_feed(spark, f"{out}/feed", spark.createDataFrame([], SCHEMA).schema, 100), *known,
                            f"{out}/curated", f"{out}/quarantine", f"{out}/checkpoint")

    return f"{out}/curated", f"{out}/quarantine", known, deliver


def _curated(spark, curated):
    rows = streams.read_curated(spark, curated, count_repaired=True).collect()
    return {(r["id"], r["element"]): (r["value"], r["copies"], r["repaired"]) for r in rows}


def _left(spark, curated, quarantine):
    return sorted((r["id"], r["element"], r["problem"]) for r in streams.read_quarantine(spark, curated, quarantine).collect())


def test_mistyped_rows_return_and_others_stay(spark, store):
    curated, quarantine, known, deliver = store
    deliver([_reading("USC00000001", "TMAX", 200, 1), _reading(" usc00000001\t", "TMAX", 210, 2),
             _reading("USC00000002", "tmin\n", 90, 1), _reading("usc00000009", "TMAX", 50, 1),
             _reading("usc00000001", "TMAX", None, 3), _reading("USC 00000001", "TMAX", 1, 3)])
    before = _curated(spark, curated)
    assert before == {("USC00000001", "TMAX"): (200, 1, 0)}
    streams.replay_quarantine(spark, curated, quarantine, *known)
    after = {("USC00000001", "TMAX"): (210, 2, 1), ("USC00000002", "TMIN"): (90, 1, 1)}
    left = [("USC 00000001", "TMAX", "bad_id"), ("usc00000001", "TMAX", "bad_id"), ("usc00000009", "TMAX", "bad_id")]
    assert _curated(spark, curated) == after and _left(spark, curated, quarantine) == left

    # Replaying again and folding the change log change nothing.
    streams.replay_quarantine(spark, curated, quarantine, *known)
    streams.compact(spark, curated)
    assert _curated(spark, curated) == after and _left(spark, curated, quarantine) == left

    # Later deliveries join the rows left over, and a second replay adds to the first.
    deliver([_reading("usc00000002", "TMIN", 80, 5), _reading("USC00000002", "XXXX", 80, 5)])
    streams.replay_quarantine(spark, curated, quarantine, *known)
    assert _curated(spark, curated) == {**after, ("USC00000002", "TMIN"): (80, 2, 2)}
    assert _left(spark, curated, quarantine) == sorted([*left, ("USC00000002", "XXXX", "unknown_element")])


def test_stopped_replay_changes_neither_table(spark, store, monkeypatch):
    curated, quarantine, known, deliver = store
    deliver([_reading("USC00000001", "TMAX", 200, 1), _reading("usc00000001", "TMAX", 210, 2)])
    before = _curated(spark, curated), _left(spark, curated, quarantine)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(storage, "publish_record", stop)
        with pytest.raises(KeyboardInterrupt):
            streams.replay_quarantine(spark, curated, quarantine, *known)
    assert (_curated(spark, curated), _left(spark, curated, quarantine)) == before
    streams.replay_quarantine(spark, curated, quarantine, *known)
    assert _curated(spark, curated) == {("USC00000001", "TMAX"): (210, 2, 1)}
    assert _left(spark, curated, quarantine) == []


def test_batches_are_appended_as_delivered_and_reduced_by_readers(spark, store):
    curated, _, _, deliver = store
    deliver([_reading("USC00000001", "TMAX", 200, 1), _reading("USC00000001", "TMAX", 210, 2)])
    log = spark.read.parquet(f"{curated}/{streams.LOG}")
    assert sorted((r["value"], r["copies"]) for r in log.collect()) == [(200, 1), (210, 1)]
    assert _curated(spark, curated) == {("USC00000001", "TMAX"): (210, 2, 0)}
    streams.compact(spark, curated)
    assert [(r["value"], r["copies"]) for r in streams.read_base(spark, curated).collect()] == [(210, 2)]
