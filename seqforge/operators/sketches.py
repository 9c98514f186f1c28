"""Approximate summaries with bounded memory per group.

Sketches (Greenwald-Khanna quantiles, HyperLogLog++) are merged from map-side
partial states, so no group's values are ever gathered in one task.  Small
groups, where an estimate could be visibly off, are answered exactly from a
bounded collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups up to this size get exact answers from a bounded value list.
EXACT_GROUP_ROWS = 100
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Estimates below this are replaced by exact counts (5 standard deviations of
# the sketch error keep larger estimates inside a 5% band).
EXACT_DISTINCT_BELOW = 200


def approx_station_percentiles(good_tmax: DataFrame,
                               quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """10th, 50th and 90th percentile estimates of TMAX per station and month.

    Group sizes are counted first; groups of at most ``EXACT_GROUP_ROWS`` rows
    collect their values (a bounded list) and pick the lower value at position
    ``q * (n - 1)``, larger groups use ``percentile_approx``.
    """
    t = (F.col("value") / F.lit(10)).alias("t")
    rows = good_tmax.select("id", F.month("date").alias("month"), t)
    # A station-month holds at most one good reading per day, so the window
    # that counts it is small; the aggregation below reuses its partitioning.
    tagged = rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("id", "month")))
    small = F.col("n") <= EXACT_GROUP_ROWS
    qs = F.array(*[F.lit(q) for q in quantiles])
    per = (tagged.groupBy("id", "month", "n")
           .agg(F.array_sort(F.collect_list(F.when(small, F.col("t")))).alias("_vals"),
                F.percentile_approx("t", qs, QUANTILE_ACCURACY).alias("_approx")))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    cols = []
    for i, (q, name) in enumerate(zip(quantiles, names)):
        pos = F.floor(F.lit(q) * (F.col("n") - 1)).cast("int")
        exact = F.get(F.col("_vals"), pos)
        cols.append(F.when(F.col("n") <= EXACT_GROUP_ROWS, exact)
                    .otherwise(F.col("_approx")[i]).alias(name))
    return per.select("id", "month", "n", *cols)


def approx_stations_per_day(readings: DataFrame) -> DataFrame:
    """Distinct stations and rows per reading date.

    A HyperLogLog++ sketch estimates each day's distinct ids; days whose
    estimate is small are recounted exactly from distinct (date, id) pairs of
    those days only.
    """
    per_day = (readings.groupBy("date")
               .agg(F.approx_count_distinct("id", DISTINCT_RSD).alias("_est"),
                    F.count(F.lit(1)).alias("rows")))
    small_days = per_day.where(F.col("_est") < EXACT_DISTINCT_BELOW).select("date")
    exact = (readings.select("date", "id").join(small_days, "date", "left_semi").distinct()
             .groupBy("date").agg(F.count(F.lit(1)).alias("_exact")))
    out = per_day.join(exact, "date", "left")
    return out.select("date", F.coalesce(F.col("_exact"), F.col("_est")).alias("stations"), "rows")


def heavy_hitter_stations(readings: DataFrame, share: float = 0.0075,
                          support: float = 0.005) -> DataFrame:
    """Station ids owning at least ``share`` of all feed rows, with their counts.

    A frequent-items sketch (Spark's ``freqItems``, at most ``1 / support``
    counters per task) proposes every id that may reach ``support`` of the
    rows.  A second pass counts only those candidates plus the total, so both
    passes hold a bounded number of counters whatever the number of ids.
    """
    found = readings.stat.freqItems(["id"], support).first()
    candidates = [c for c in (found[0] if found else []) if c is not None]
    bucket = F.when(F.col("id").isin(*candidates), F.col("id")) if candidates else F.lit(None)
    counts = readings.select(bucket.cast("string").alias("id")).groupBy("id") \
        .agg(F.count(F.lit(1)).alias("est_rows"))
    # The total is a scalar subquery over the same small count table.
    total = counts.agg(F.sum("est_rows")).scalar()
    hitters = counts.where(F.col("id").isNotNull() & (F.col("est_rows") >= total * F.lit(share)))
    return hitters.select("id", "est_rows", (F.col("est_rows") / total).alias("share"))
