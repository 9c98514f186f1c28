"""What changed between two training runs, read from the runs themselves.

Runs store scaled values, and every run has its own statistics, so the same
reading looks different in each.  The comparison takes the stored numbers back to their
original units first: days are whole and values are multiples of
``1 / divisor``, so rounding recovers both exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.operators.examples import DEFAULT_RECIPE, ExampleRecipe, label_splits
from seqforge.operators.scaling import undo_zscore
from seqforge.plans.batches import mode_info, read_run_mode
from seqforge.plans.preprocess import load_statistics, read_statistics
from seqforge.sources import runs, storage

SEQUENCES = ("duration", "temperature")


def _days(first: Column, gaps: Column) -> Column:
    """Day numbers of readings from the first one's date and the gaps between them."""
    start = F.struct(F.unix_date(first).alias("last"), F.array().cast("array<int>").alias("days"))

    def step(so_far: Column, gap: Column) -> Column:
        day = (so_far["last"] + gap).cast("int")
        return F.struct(day.alias("last"), F.concat(so_far["days"], F.array(day)).alias("days"))

    return F.aggregate(gaps, start, step, lambda done: done["days"])


def _unscaled(values: Column, fitted: tuple[float, float]) -> Column:
    return F.transform(values, lambda x: undo_zscore(x, *fitted))


def stored_readings(spark: SparkSession, run: str, recipe: ExampleRecipe = DEFAULT_RECIPE) -> DataFrame:
    """One row per example of a run: id, year, the days it holds and each day with its value.

    ``days`` are day numbers and ``readings`` texts of day and value, both arrays of
    simple values that Spark compares by hashing.
    """
    parts = []
    for mode in [m for m in storage.list_dirs(run) if storage.exists(f"{run}/{m}/mode.json")]:
        info = mode_info(run, mode)
        rows = read_run_mode(spark, run, mode)
        gaps, values = (F.col(name).cast("array<double>") for name in SEQUENCES)
        if info["scaled"]:
            table = read_statistics(spark, runs.mode_transform(run, info["transform"]))
            fitted = load_statistics(table, info["transform"], SEQUENCES)
            gaps, values = _unscaled(gaps, fitted["duration"]), _unscaled(values, fitted["temperature"])
        parts.append(rows.select(
            "id", F.year("date").alias("year"),
            _days(F.col("date"), F.transform(gaps, lambda g: F.round(g).cast("int"))).alias("days"),
            F.transform(values, lambda v: F.round(v * recipe.divisor).cast("bigint")).alias("values")))
    texts = F.zip_with("days", "values", lambda day, value: F.concat_ws(":", day.cast("string"), value.cast("string")))
    return reduce(DataFrame.unionByName, parts).select("id", "year", "days", texts.alias("readings"))


def compare_runs(spark: SparkSession, old: str, new: str, recipe: ExampleRecipe = DEFAULT_RECIPE) -> DataFrame:
    """One row per example of either run, with the days it gained, lost and changed.

    ``change`` is ``added`` or ``removed`` when only the new or only the old run
    has the example, ``changed`` when any of its days differ, else ``same``.
    Other scaling statistics alone are no change.
    """
    sides = [stored_readings(spark, run, recipe).select("id", "year", F.struct("days", "readings").alias(name))
             for run, name in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], ["id", "year"], "full_outer")

    def only(here: str, there: str, part: str, kind: str) -> Column:
        held = [F.coalesce(F.col(f"{side}.{part}"), F.array().cast(f"array<{kind}>")) for side in (here, there)]
        return F.size(F.array_except(*held)).cast("bigint")

    counted = both.select("id", "year", "old", "new", only("new", "old", "days", "int").alias("days_added"),
                          only("old", "new", "days", "int").alias("days_removed"),
                          only("new", "old", "readings", "string").alias("_unseen"))
    # A day with another value and a day that is new both give a reading the old run lacks.
    counted = counted.withColumn("days_changed", F.col("_unseen") - F.col("days_added"))
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
              .when(F.greatest("days_added", "days_removed", "days_changed") > 0, F.lit("changed"))
              .otherwise(F.lit("same")))
    return label_splits(counted.withColumn("change", change), recipe).select(
        "id", "year", "mode", "change", "days_added", "days_removed", "days_changed")


def compare_statistics(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Mean and variance of every fitted field in both runs, null where a run lacks it."""
    def fitted(run: str, prefix: str) -> DataFrame:
        found = [read_statistics(spark, runs.mode_transform(run, m)) for m in storage.list_dirs(run)
                 if storage.exists(runs.mode_transform(run, m))]
        return reduce(DataFrame.unionByName, found).select(
            "transform", "field", F.col("mean").alias(f"{prefix}_mean"), F.col("variance").alias(f"{prefix}_variance"))

    return fitted(old, "old").join(fitted(new, "new"), ["transform", "field"], "full_outer")
