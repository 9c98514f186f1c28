"""Sequence examples: one labelled row per entity and period.

The builder filters the observations, collects each station-year's readings
into one date-ordered struct array and derives the aligned ``duration`` (days
since the previous reading) and ``temperature`` arrays from it.  Gaps are read
off the sorted array by index, so the plan needs a single hash aggregation on
``(id, year)`` with map-side partial collection, and no window sort.  The
station join runs after the aggregation, on one row per station-year.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.context import join_dimension
from seqforge.functions.fingerprint import fingerprint64, hash_bucket
from seqforge.functions.sequences import gaps_from_sorted
from seqforge.operators.cleaning import usable
from seqforge.sources.tables import select_years

TRAINING_MODE = "analysis,training"


@dataclass(frozen=True)
class ExampleRecipe:
    """Which readings make the examples and how they are split.

    Defaults are the summer maximum-temperature recipe: ``TMAX`` readings that
    passed quality control, June-August of 2010-2019; years before 2019 train,
    later years are split by a stable hash of the station id.
    """

    element: str = "TMAX"
    first_year: int = 2010
    last_year: int = 2019
    first_month: int = 6
    last_month: int = 8
    cutoff_year: int = 2019
    buckets: int = 100
    validation_buckets: int = 50
    divisor: int = 10


DEFAULT_RECIPE = ExampleRecipe()


def split_mode(is_training: Column, bucket: Column, validation_buckets: int) -> Column:
    """``analysis,training`` before the cutoff; after it validation or testing by bucket."""
    return (F.when(is_training, F.lit(TRAINING_MODE))
            .when(bucket < F.lit(validation_buckets), F.lit("validation"))
            .otherwise(F.lit("testing")))


def select_season_readings(readings: DataFrame, recipe: ExampleRecipe = DEFAULT_RECIPE,
                           columns: Sequence[str] = ("id", "date", "value")) -> DataFrame:
    """Readings that feed the examples: one element, unflagged, in season, with a value.

    The element is matched exactly (case and padding count) and an empty-string
    ``qflag`` counts as a flag.  The year range and element filters reach the
    Parquet scan; the month filter runs right after it.
    """
    rows = select_years(readings, recipe.first_year, recipe.last_year)
    return (rows.where((F.col("element") == F.lit(recipe.element))
                       & F.col("qflag").isNull()
                       & usable()
                       & F.month("date").between(recipe.first_month, recipe.last_month))
            .select(*columns))


def sorted_station_years(selected: DataFrame) -> DataFrame:
    """Group selected readings per station and year into a sorted struct array.

    Readings sort by date, ties by value; repeated readings all stay.
    """
    return (selected.groupBy("id", F.year("date").alias("year"))
            .agg(F.array_sort(F.collect_list(F.struct("date", "value"))).alias("readings")))


def build_examples(readings: DataFrame, stations: DataFrame,
                   recipe: ExampleRecipe = DEFAULT_RECIPE) -> DataFrame:
    """One labelled sequence example per station and year.

    Columns: id, date (first selected date), latitude, longitude,
    duration (days since the previous selected reading, 0 first and on ties),
    temperature (value / divisor) and mode.
    """
    grouped = sorted_station_years(select_season_readings(readings, recipe))
    coords = stations.select("id", "latitude", "longitude")
    joined = join_dimension(grouped, coords, "id", "inner")
    with_arrays = joined.select(
        "id",
        F.col("readings")[0]["date"].alias("date"),
        "latitude",
        "longitude",
        gaps_from_sorted(F.col("readings"), "date").alias("duration"),
        F.transform("readings", lambda r: r["value"] / F.lit(recipe.divisor)).alias("temperature"),
        "year",
    )
    return label_splits(with_arrays, recipe).drop("year")


def label_splits(df: DataFrame, recipe: ExampleRecipe = DEFAULT_RECIPE,
                 id_col: str = "id", year_col: str = "year") -> DataFrame:
    """Add ``mode`` from the year and the id's hash bucket."""
    bucket = hash_bucket(fingerprint64(F.col(id_col)), recipe.buckets)
    return df.withColumn("mode", split_mode(F.col(year_col) < F.lit(recipe.cutoff_year),
                                            bucket, recipe.validation_buckets))


def assign_splits(readings: DataFrame, recipe: ExampleRecipe = DEFAULT_RECIPE) -> DataFrame:
    """Split label of every station-year that has readings, ids as stored."""
    keys = readings.select("id", F.year("date").alias("year")).distinct()
    with_hash = keys.withColumn("fingerprint", fingerprint64(F.col("id")))
    bucket = hash_bucket(F.col("fingerprint"), recipe.buckets)
    return with_hash.select(
        "id", "year", "fingerprint", bucket.alias("bucket"),
        split_mode(F.col("year") < F.lit(recipe.cutoff_year), bucket,
                   recipe.validation_buckets).alias("mode"))


def station_buckets(stations: DataFrame, buckets: int = 100) -> DataFrame:
    """Stable hash bucket of every station id, exactly as stored."""
    with_hash = stations.select("id", fingerprint64(F.col("id")).alias("fingerprint"))
    return with_hash.select("id", "fingerprint",
                            hash_bucket(F.col("fingerprint"), buckets).alias("bucket"))


def gap_profile(examples: DataFrame) -> DataFrame:
    """Profile of the gaps between successive selected readings per station-year.

    Derived from the examples' ``duration`` arrays, where a repeated date has
    gap 0 and the first reading 0: the span is their sum, the largest gap their
    maximum, and repeats the zero gaps after the first.
    """
    d = F.col("duration")
    return examples.select(
        "id",
        F.year("date").alias("year"),
        F.size(d).cast("bigint").alias("readings"),
        F.aggregate(d, F.lit(0).cast("bigint"), lambda acc, x: acc + x).cast("int").alias("span_days"),
        F.array_max(d).cast("int").alias("max_gap"),
        F.size(F.filter(d, lambda x: x > 1)).cast("bigint").alias("gaps_over_1"),
        (F.size(F.filter(d, lambda x: x == 0)) - 1).cast("bigint").alias("repeats"),
    )


@dataclass(frozen=True)
class EventRecipe:
    """Example recipe for the event table: per user and day, split on a cutoff day."""

    cutoff_day: datetime.date = datetime.date(2024, 1, 25)
    buckets: int = 100
    validation_buckets: int = 50


def build_event_sequences(events: DataFrame, recipe: EventRecipe = EventRecipe()) -> DataFrame:
    """The example builder applied to user events: one row per user and day.

    Events sort by ts, ties by event_id; ``gaps`` are whole seconds since the
    previous event (0 first and on equal ts); null types and values stay as
    null elements.  The split hashes the decimal text of user_id.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    grouped = (rows.groupBy("user_id", F.to_date("ts").alias("day"))
               .agg(F.array_sort(F.collect_list(
                   F.struct("ts", "event_id", "event_type", "value"))).alias("seq")))
    seq = F.col("seq")
    gaps = F.transform(seq, lambda e, i: F.when(i == 0, F.lit(0).cast("bigint")).otherwise(
        F.timestamp_diff("SECOND", F.get(seq, i - 1)["ts"], e["ts"])))
    out = grouped.select(
        "user_id", "day",
        gaps.alias("gaps"),
        F.transform(seq, lambda e: e["event_type"]).alias("types"),
        F.transform(seq, lambda e: e["value"]).alias("values"),
    )
    bucket = hash_bucket(fingerprint64(F.col("user_id").cast("string")), recipe.buckets)
    return out.withColumn("mode", split_mode(F.col("day") < F.lit(recipe.cutoff_day), bucket,
                                             recipe.validation_buckets))


def window_lag(readings: DataFrame, stations: DataFrame,
               recipe: ExampleRecipe = DEFAULT_RECIPE) -> DataFrame:
    """Each selected reading with the previous selected date of its station-year.

    The per-reading form of the gaps: ``date_last`` is null on the first
    reading and ``gap`` counts days since it (0 first and on ties).  The
    window is partitioned by station and year, so no partition outgrows one
    station's summer.
    """
    selected = select_season_readings(readings, recipe)
    known = join_dimension(selected, stations.select("id"), "id", "left_semi")
    w = Window.partitionBy("id", F.year("date")).orderBy("date", "value")
    last = F.lag("date").over(w)
    return known.select("id", "date", "value", last.alias("date_last"),
                        F.datediff(F.col("date"), F.coalesce(last, F.col("date"))).cast("bigint").alias("gap"))
