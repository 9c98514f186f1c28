"""Analysis of a store listing of preprocessing runs.

A listing has one row per stored object (``path``, ``size_bytes``,
``modified_at``).  Runs sit right after the first path segment named
``training``; everything before it is the experiment root.  These jobs find
the newest finished run per root, summarise every run, list stale
unfinished runs and tell how much of today's data each finished run has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqforge.sources.runs import COMMIT_MARKER

TIMESTAMP_NAME = r"^\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2}\z"
SHARD_NAME = r"^part-(\d{5})-of-(\d{5})\z"
MODES = ("training", "validation", "testing")


def parse_listing(listing: DataFrame, root_segment: str = "training") -> DataFrame:
    """Split each object path into root, run name and the rest below the run."""
    parts = F.split(F.col("path"), "/")
    pos = F.array_position(parts, F.lit(root_segment))  # 1-based; 0 when absent
    root = F.array_join(F.slice(parts, 1, pos), "/")
    name = F.try_element_at(parts, (pos + 1).cast("int"))
    rest_parts = F.slice(parts, (pos + 2).cast("int"), F.greatest(F.size(parts) - pos - 1, F.lit(0)))
    parsed = listing.select(
        "path", "size_bytes", "modified_at",
        F.when(pos > 0, root).alias("root"),
        F.when(pos > 0, name).alias("name"),
        F.when(pos > 0, F.array_join(rest_parts, "/")).alias("rest"),
        F.when(pos > 0, rest_parts).alias("rest_parts"),
    )
    return parsed.where(F.col("root").isNotNull())


def run_inventory(listing: DataFrame) -> DataFrame:
    """One row per run directory: commit, naming, shards per mode, completeness, size, times."""
    return _run_stats(listing).drop("example_parts")


def _run_stats(listing: DataFrame) -> DataFrame:
    parsed = parse_listing(listing).where(F.col("name").isNotNull() & (F.col("rest") != ""))
    rest = F.col("rest_parts")
    mode = F.get(rest, 0)
    is_shard = (F.size(rest) == 3) & (F.get(rest, 1) == F.lit("examples")) \
        & F.get(rest, 2).rlike(SHARD_NAME)
    total = F.regexp_extract(F.get(rest, 2), SHARD_NAME, 2).cast("int")
    aggs = [
        F.max(F.col("rest") == F.lit(COMMIT_MARKER)).alias("committed"),
        F.max(F.col("rest").startswith("analysis/transform/")).alias("has_transform"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.count(F.when(F.col("path").contains("/examples/part-"), F.lit(1))).alias("example_parts"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
    ]
    for m in MODES:
        shard_of_mode = is_shard & (mode == F.lit(m))
        aggs.append(F.count(F.when(shard_of_mode, F.lit(1))).alias(f"{m}_shards"))
        aggs.append(F.max(F.when(shard_of_mode, total)).alias(f"_{m}_total"))
        aggs.append(F.min(F.when(shard_of_mode, total)).alias(f"_{m}_total_min"))
    per_run = parsed.groupBy("root", "name").agg(*aggs)
    complete = F.lit(True)
    for m in MODES:
        ok = (F.col(f"{m}_shards") == 0) | (
            (F.col(f"_{m}_total") == F.col(f"_{m}_total_min"))
            & (F.col(f"{m}_shards") == F.col(f"_{m}_total")))
        complete = complete & ok
    return per_run.select(
        "root", "name", "committed",
        F.when(F.col("name").rlike(TIMESTAMP_NAME), name_as_utc(F.col("name")).isNotNull())
        .otherwise(False).alias("timestamped"),
        "has_transform", *[f"{m}_shards" for m in MODES],
        complete.alias("complete"), "files", "bytes", "first_modified", "last_modified",
        "example_parts")


def resolve_latest_run(listing: DataFrame) -> DataFrame:
    """Per root, the newest committed run with a timestamp name, or nulls."""
    inv = _run_stats(listing)
    roots = parse_listing(listing).select("root").distinct()
    counting = inv.where(F.col("committed") & F.col("timestamped"))
    best = (counting.groupBy("root")
            .agg(F.max_by(F.struct(F.col("name"), F.col("example_parts").alias("shards"),
                                   F.col("bytes")), F.col("name")).alias("_b")))
    out = roots.join(best, "root", "left")
    run_time = name_as_utc(F.col("_b.name"))
    return out.select(
        "root",
        F.when(F.col("_b").isNotNull(), F.concat_ws("/", "root", "_b.name")).alias("run"),
        run_time.alias("run_time"),
        F.col("_b.shards").cast("bigint").alias("shards"),
        F.col("_b.bytes").alias("bytes"),
    )


def name_as_utc(name):
    """A ``YYYY-mm-dd-HH-MM-SS`` run name read as a UTC time, whatever the session zone; null if there is none."""
    parts = F.split(name, "-")
    return F.try_make_timestamp(*[F.get(parts, i).cast("int") for i in range(6)], F.lit("UTC"))


def stale_runs(listing: DataFrame) -> DataFrame:
    """Unfinished run folders last modified before their root's latest finished run."""
    inv = run_inventory(listing)
    latest = (inv.where(F.col("committed") & F.col("timestamped"))
              .groupBy("root")
              .agg(F.max_by(F.col("last_modified"), F.col("name")).alias("_latest_modified")))
    stale = inv.where(~F.col("committed")).join(latest, "root", "inner") \
        .where(F.col("last_modified") < F.col("_latest_modified"))
    return stale.select("root", "name", "files", "bytes", "last_modified")


def run_freshness(listing: DataFrame, selected: DataFrame) -> DataFrame:
    """How many of today's examples every finished run holds whole, in part or not at all.

    ``selected`` has the readings that feed the examples (``id``, ``date``,
    ``loaded_at``); a run has seen those loaded before its start.  A station-year
    is current once its last reading was seen and missing until its first was,
    so each run needs only three counts of moments before its start.  They come
    from prefix sums over days and over the seconds of a day, never from
    comparing runs with readings.
    """
    runs = (_run_stats(listing).where(F.col("committed") & F.col("timestamped"))
            .select(F.concat_ws("/", "root", "name").alias("run"), name_as_utc(F.col("name")).alias("run_time"))
            .withColumn("second", F.unix_seconds("run_time")))
    second = F.unix_seconds("loaded_at")
    years = (selected.groupBy("id", F.year("date").alias("year"))
             .agg(F.min(second).alias("first"), F.max(second).alias("last")))
    moments = (selected.select(F.lit("reading").alias("kind"), second.alias("second"))
               .unionByName(years.select(F.lit("first").alias("kind"), F.col("first").alias("second")))
               .unionByName(years.select(F.lit("last").alias("kind"), F.col("last").alias("second")))
               .groupBy("kind", "second").agg(F.count("*").alias("n")))
    kinds = F.explode(F.array(*map(F.lit, ("reading", "first", "last"))))
    starts = runs.select("second").distinct().select(kinds.alias("kind"), "second", F.lit(0).cast("long").alias("n"))
    points = (moments.unionByName(starts).groupBy("kind", "second").agg(F.sum("n").alias("n"))
              .withColumn("day", F.floor(F.col("second") / 86400)))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = (points.groupBy("kind", "day").agg(F.sum("n").alias("n"))
            .select("kind", "day", earlier(Window.partitionBy("kind").orderBy("day")).alias("days_before"),
                    F.sum("n").over(Window.partitionBy("kind")).alias("total")))
    seen = (points.withColumn("day_before", earlier(Window.partitionBy("kind", "day").orderBy("second")))
            .join(days, ["kind", "day"])
            .select("kind", "second", "total", (F.col("days_before") + F.col("day_before")).alias("seen")))
    of = lambda kind, value: F.max(F.when(F.col("kind") == kind, value))
    unseen = F.col("total") - F.col("seen")
    per_start = (seen.join(runs.select("second").distinct(), "second").groupBy("second")
                 .agg(of("last", F.col("seen")).alias("current"), of("first", unseen).alias("missing"),
                      of("first", F.col("total")).alias("examples"), of("reading", unseen).alias("late_readings")))
    return runs.join(per_start, "second").select(
        "run", "run_time", "current", (F.col("examples") - F.col("current") - F.col("missing")).alias("outdated"),
        "missing", "late_readings")
