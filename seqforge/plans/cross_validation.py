"""Cross-validation runs that judge a model on sites it has not seen, nor any near them.

Stations within reach of each other share weather, so a random split lets a
model look up a held-out site at its neighbour.  Whole groups of neighbouring
stations are therefore dealt to folds by a stable hash, and each fold is held out in a run of its own.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.context import join_dimension, materialize
from seqforge.functions.fingerprint import fingerprint64, hash_bucket
from seqforge.operators.examples import TRAINING_MODE
from seqforge.operators.schema import project_schema
from seqforge.operators.spatial import station_neighbor_components
from seqforge.plans.batches import read_run
from seqforge.plans.preprocess import Mode, RunConfig, mode_rows, preprocess_run

HELD_OUT = "validation"
MODES = (Mode("analysis"), Mode("training", transform="analysis", shuffle=True), Mode(HELD_OUT, transform="analysis"))


def station_folds(stations: DataFrame, folds: int = 5, max_km: float = 25.0, buckets: int = 100) -> DataFrame:
    """The fold (0 to ``folds - 1``) of every station, equal within a group of neighbours.

    Groups are chains of stations within ``max_km``; the smallest id in a group decides its fold.
    """
    bucket = hash_bucket(fingerprint64(F.col("component")), buckets)
    return station_neighbor_components(stations, max_km).select("id", (bucket % folds).cast("int").alias("fold"))


def write_folds(spark: SparkSession, examples: DataFrame, folds: DataFrame, config: RunConfig) -> dict[int, str]:
    """One committed run per fold below ``fold=<n>`` of the output root; returns their paths.

    Each run holds all training examples: those of its fold as validation, the
    others as training, both scaled by the latter's statistics.  A fold
    without examples, or with all of them, leaves nothing to judge or to learn from and gets no run.
    """
    dealt = materialize(join_dimension(mode_rows(examples, "training").drop("mode"), folds, "id"), "fold-examples")
    present = sorted(r["fold"] for r in dealt.select("fold").distinct().collect())
    written = {}
    for fold in present if len(present) > 1 else []:
        mode = F.when(F.col("fold") == fold, F.lit(HELD_OUT)).otherwise(F.lit(TRAINING_MODE))
        own = replace(config, output_root=f"{config.output_root.rstrip('/')}/fold={fold}", modes=MODES)
        written[fold] = preprocess_run(spark, dealt.withColumn("mode", mode).drop("fold"), own, stored=True)
    return written


def cross_validation_runs(spark: SparkSession, examples: DataFrame, stations: DataFrame, config: RunConfig,
                          folds: int = 5, max_km: float = 25.0) -> DataFrame:
    """Write the runs of all folds and read their rows back, each with its fold and mode."""
    written = write_folds(spark, examples, station_folds(stations, folds, max_km), config)
    if not written:
        rows = project_schema(examples, config.schema, config.keys).where(F.lit(False))
        return rows.select(F.lit(0).alias("fold"), F.lit(HELD_OUT).alias("mode"), "*")
    return reduce(DataFrame.unionByName, [read_run(spark, run).select(F.lit(fold).alias("fold"), "*")
                                          for fold, run in written.items()])
