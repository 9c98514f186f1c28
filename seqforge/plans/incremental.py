"""Incremental upkeep of a stored examples table.

The store holds snapshots of the examples and a progress record naming the
current snapshot and the delivery cutoff it covers.  An update reads readings
delivered since that cutoff, finds the station-years that gained a selected
reading, rebuilds exactly those from all readings delivered so far, and
carries every other example over unchanged.  The new snapshot is written
first and the progress record is swapped last, so a stopped update leaves the
previous state in force and simply runs again from the recorded cutoff.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.context import join_dimension, materialize
from seqforge.operators.examples import DEFAULT_RECIPE, ExampleRecipe, build_examples, select_season_readings
from seqforge.sources import storage

PROGRESS = "_progress"


def _progress(store: str) -> dict | None:
    return storage.latest_record(f"{store}/{PROGRESS}")[1]


def _swap_progress(store: str, record: dict) -> None:
    number, _ = storage.latest_record(f"{store}/{PROGRESS}")
    storage.publish_record(f"{store}/{PROGRESS}", number + 1, record)


def _iso(ts: datetime.datetime) -> str:
    return _utc(ts).isoformat()


def _utc(ts: datetime.datetime) -> datetime.datetime:
    if ts.tzinfo is None:
        return ts.replace(tzinfo=datetime.timezone.utc)
    return ts.astimezone(datetime.timezone.utc)


def _before(ts: datetime.datetime) -> Column:
    """Delivered strictly before ``ts`` (compared on epoch microseconds)."""
    delta = _utc(ts) - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.unix_micros("loaded_at") < F.lit(micros)


def recorded_cutoff(store: str) -> datetime.datetime | None:
    """The delivery cutoff the store covers, or None before the first build."""
    record = _progress(store)
    return datetime.datetime.fromisoformat(record["cutoff"]) if record else None


def read_examples(spark: SparkSession, store: str) -> DataFrame:
    """The examples snapshot currently named by the store's progress record."""
    record = _progress(store)
    if record is None:
        raise FileNotFoundError(f"no examples stored under {store}")
    return spark.read.parquet(record["snapshot"])


def initialize(spark: SparkSession, store: str, readings: DataFrame, stations: DataFrame,
               cutoff: datetime.datetime, recipe: ExampleRecipe = DEFAULT_RECIPE) -> str:
    """First build: examples from readings delivered before ``cutoff``."""
    if _progress(store) is not None:
        raise FileExistsError(f"{store} already holds examples")
    delivered = readings.where(_before(cutoff))
    snapshot = f"{store}/snapshots/{uuid.uuid4().hex}"
    build_examples(delivered, stations, recipe).write.parquet(snapshot)
    _swap_progress(store, {"cutoff": _iso(cutoff), "snapshot": snapshot})
    return snapshot


def update(spark: SparkSession, store: str, readings: DataFrame, stations: DataFrame,
           cutoff: datetime.datetime, recipe: ExampleRecipe = DEFAULT_RECIPE) -> str:
    """Bring the store up to readings delivered before ``cutoff``."""
    record = _progress(store)
    if record is None:
        raise FileNotFoundError(f"no examples stored under {store}; initialize first")
    previous = datetime.datetime.fromisoformat(record["cutoff"])
    cutoff = _utc(cutoff)
    if cutoff <= previous:
        return record["snapshot"]
    delivered = readings.where(_before(cutoff))
    fresh = delivered.where(~_before(previous))
    touched = materialize(select_season_readings(fresh, recipe)
                          .select("id", F.year("date").alias("year")).distinct(), "touched-station-years")
    affected = join_dimension(
        delivered.withColumn("_year", F.year("date")),
        touched.withColumnRenamed("year", "_year"), ["id", "_year"], "left_semi").drop("_year")
    rebuilt = build_examples(affected, stations, recipe)
    stored = spark.read.parquet(record["snapshot"])
    kept = stored.withColumn("_year", F.year("date")).join(
        touched.withColumnRenamed("year", "_year"), ["id", "_year"], "left_anti").drop("_year")
    snapshot = f"{store}/snapshots/{uuid.uuid4().hex}"
    kept.unionByName(rebuilt).write.parquet(snapshot)
    _swap_progress(store, {"cutoff": _iso(cutoff), "snapshot": snapshot,
                           "previous": record["snapshot"]})
    return snapshot
