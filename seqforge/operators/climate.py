"""Climate summaries and feed monitoring over readings.

Most summaries start from the good readings (one current row per exact key,
unflagged), where every group keyed by a station and a calendar unit is
bounded by the number of days in it, so windows and exact percentiles per
station-month stay small even for a station that owns a large share of the raw
feed.  Summaries over the raw feed aggregate partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.context import join_dimension, materialize
from seqforge.operators.cleaning import usable

MICROS_PER_DAY = 86_400_000_000


def epoch_day(date: Column) -> Column:
    """Days since 1970-01-01 of a date column (time-zone independent)."""
    return F.unix_date(date)


def delay_days(loaded_at: Column, date: Column) -> Column:
    """Days from midnight UTC at the start of ``date`` to ``loaded_at``, as a double.

    Computed on epoch microseconds, so the session time zone does not matter.
    """
    return (F.unix_micros(loaded_at) - epoch_day(date).cast("bigint") * F.lit(MICROS_PER_DAY)) \
        / F.lit(float(MICROS_PER_DAY))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def with_units(good: DataFrame, element_codes: DataFrame) -> DataFrame:
    """Attach ``divisor`` and ``unit`` of each exact element code (others drop)."""
    codes = element_codes.select("element", "divisor", "unit")
    return join_dimension(good, codes, "element", "inner")


def station_year_coverage(good: DataFrame) -> DataFrame:
    """Days with a good reading per station, year and element, and the share of the year."""
    year = F.year("date")
    # Good readings hold one row per (id, date, element), so rows are distinct days.
    per = (good.groupBy("id", year.alias("year"), "element")
           .agg(F.count(F.lit(1)).alias("days"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date")))
    days_in_year = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return per.select("id", "year", "element", "days",
                      days_in_year.alias("days_in_year"),
                      (F.col("days") / days_in_year).alias("coverage"),
                      "first_date", "last_date")


def pivot_station_days(good: DataFrame, element_codes: DataFrame) -> DataFrame:
    """One wide row per station and day with tmax, tmin (degC) and prcp (mm)."""
    wanted = ["TMAX", "TMIN", "PRCP"]
    rows = with_units(good.where(F.col("element").isin(*wanted)), element_codes)
    x = F.col("value") / F.col("divisor")
    return (rows.groupBy("id", "date")
            .agg(*[F.max(F.when(F.col("element") == e, x)).alias(e.lower()) for e in wanted]))


def monthly_summaries(good: DataFrame, element_codes: DataFrame) -> DataFrame:
    """Per station, month and element: days, mean, min, max and total in natural units."""
    rows = with_units(good, element_codes)
    x = F.col("value") / F.col("divisor")
    return (rows.groupBy("id", F.year("date").alias("year"), F.month("date").alias("month"),
                         "element")
            .agg(F.count(F.lit(1)).alias("days"), F.avg(x).alias("mean"), F.min(x).alias("min"),
                 F.max(x).alias("max"), F.sum(x).alias("total"), F.first("unit").alias("unit")))


def daily_climatology(good_tmax: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """Normal maximum temperature of every station and calendar day over a base period."""
    rows = good_tmax.where(F.year("date").between(first_year, last_year))
    t = F.col("value") / F.lit(10)
    return (rows.groupBy("id", F.month("date").alias("month"), F.dayofmonth("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("years"), F.avg(t).alias("mean_tmax"),
                 F.stddev_pop(t).alias("std_tmax"), F.min(t).alias("min_tmax"),
                 F.max(t).alias("max_tmax")))


def tmax_anomalies(good_tmax: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Each good TMAX reading against its station's calendar-month normal.

    The normal (mean, population standard deviation) is a window over the
    station-month, one shuffle and no join back.
    """
    t = F.col("value") / F.lit(10)
    w = Window.partitionBy("id", F.month("date"))
    scored = good_tmax.select("id", "date", t.alias("tmax"),
                              F.avg(t).over(w).alias("_mean"),
                              F.stddev_pop(t).over(w).alias("_std"))
    anomaly = F.col("tmax") - F.col("_mean")
    z = F.when(F.col("_std") != 0, anomaly / F.col("_std"))
    return scored.select("id", "date", "tmax", anomaly.alias("anomaly"), z.alias("z"),
                         F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("outlier"))


def consecutive_runs(days: DataFrame, key: str = "id") -> DataFrame:
    """Label maximal runs of consecutive dates per key (gaps and islands).

    Each input row is one (key, date); ``run`` is the epoch day minus the row
    number, constant inside a run of consecutive dates.
    """
    w = Window.partitionBy(key).orderBy("date")
    return days.withColumn("run", epoch_day(F.col("date")) - F.row_number().over(w))


def heat_spells(good_tmax: DataFrame, hot_value: int = 300, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with TMAX value >= ``hot_value``."""
    hot = good_tmax.where(F.col("value") >= hot_value).select("id", "date", "value")
    runs = consecutive_runs(hot)
    spells = (runs.groupBy("id", "run")
              .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                   F.count(F.lit(1)).cast("int").alias("days"),
                   (F.max("value") / F.lit(10)).alias("peak")))
    return spells.where(F.col("days") >= min_days).select("id", "start_date", "end_date", "days",
                                                          "peak")


def dry_spells(good_prcp: DataFrame) -> DataFrame:
    """Longest run of consecutive zero-precipitation days per station-year.

    Runs belong to the year they start in and may continue into the next.
    Station-years with readings but no dry run starting in them give 0.
    """
    dry = good_prcp.where(F.col("value") == 0).select("id", "date")
    runs = (consecutive_runs(dry).groupBy("id", "run")
            .agg(F.min("date").alias("start_date"), F.count(F.lit(1)).cast("int").alias("days")))
    best = (runs.groupBy("id", F.year("start_date").alias("year"))
            .agg(F.min(F.struct(F.negative("days").alias("neg_days"),
                                F.col("start_date").alias("start_date"))).alias("_best")))
    years = good_prcp.select("id", F.year("date").alias("year")).distinct()
    out = years.join(best, ["id", "year"], "left")
    return out.select("id", "year",
                      F.coalesce(F.negative(F.col("_best.neg_days")), F.lit(0)).alias("longest_days"),
                      F.col("_best.start_date").alias("start_date"))


def tmax_below_tmin(good: DataFrame) -> DataFrame:
    """Station-days whose good TMAX value is below the same day's good TMIN value."""
    pair = (good.where(F.col("element").isin("TMAX", "TMIN"))
            .groupBy("id", "date")
            .agg(F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("_tmax"),
                 F.max(F.when(F.col("element") == "TMIN", F.col("value"))).alias("_tmin")))
    bad = pair.where(F.col("_tmax") < F.col("_tmin"))
    return bad.select("id", "date", (F.col("_tmax") / 10).alias("tmax"),
                      (F.col("_tmin") / 10).alias("tmin"),
                      ((F.col("_tmin") - F.col("_tmax")) / 10).alias("difference"))


def summer_station_years(good_tmax: DataFrame, stations: DataFrame,
                         first_month: int = 6, last_month: int = 8) -> DataFrame:
    """Per station-year: number of summer readings and their mean (degC)."""
    summer = good_tmax.where(F.month("date").between(first_month, last_month))
    per = (summer.groupBy("id", F.year("date").alias("year"))
           .agg(F.count(F.lit(1)).alias("days"), F.avg(F.col("value") / 10).alias("mean_tmax")))
    return join_dimension(per, stations, "id", "inner")


def hottest_station_years(good_tmax: DataFrame, stations: DataFrame, top: int = 10,
                          min_days: int = 60) -> DataFrame:
    """Top station-years per year by mean summer TMAX (ties by id).

    A top-k report: the rank filter is the feature, and Spark evaluates it
    with a per-partition group limit before the final window.
    """
    per = summer_station_years(good_tmax, stations.select("id", "name"))
    qualified = per.where(F.col("days") >= min_days)
    w = Window.partitionBy("year").orderBy(F.col("mean_tmax").desc(), F.col("id").asc())
    ranked = qualified.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("year", "rank", "id", "name", "mean_tmax",
                                                     "days")


def grid_cell_means(good_tmax: DataFrame, stations: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Mean of station-year summer means on a latitude-longitude grid per year."""
    per = summer_station_years(good_tmax, stations.select("id", "latitude", "longitude"))
    cell_lat = (F.floor(F.col("latitude") / cell_degrees) * cell_degrees).cast("int")
    cell_lon = (F.floor(F.col("longitude") / cell_degrees) * cell_degrees).cast("int")
    return (per.groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"), "year")
            .agg(F.count(F.lit(1)).alias("stations"), F.avg("mean_tmax").alias("mean_tmax"),
                 F.min("mean_tmax").alias("min_tmax"), F.max("mean_tmax").alias("max_tmax")))


def element_inventory(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Years covered, distinct days and rows per station and element (usable values).

    Repeats are collapsed per day first, so distinct days need no
    ``count(distinct)`` over the raw feed.
    """
    rows = readings.where(usable())
    per_day = rows.groupBy("id", "element", "date").agg(F.count(F.lit(1)).alias("_n"))
    per = (per_day.groupBy("id", "element")
           .agg(F.year(F.min("date")).alias("first_year"), F.year(F.max("date")).alias("last_year"),
                F.count(F.lit(1)).alias("days"), F.sum("_n").alias("rows")))
    coords = stations.select("id", "latitude", "longitude")
    out = join_dimension(per, coords, "id", "left")
    return out.select("id", "element", "latitude", "longitude", "first_year", "last_year", "days",
                      "rows")


def station_percentiles(good_tmax: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentiles of TMAX per station and calendar month.

    Linear interpolation at position q * (n - 1), which is Spark's exact
    ``percentile``; a station-month holds at most one value per day.
    """
    t = F.col("value") / F.lit(10)
    p = F.percentile(t, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    per = (good_tmax.groupBy("id", F.month("date").alias("month"))
           .agg(F.count(F.lit(1)).alias("n"), p.alias("_p")))
    return per.select("id", "month", "n", F.col("_p")[0].alias("p10"),
                      F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90"))


def flag_summary(readings: DataFrame) -> DataFrame:
    """Rows, distinct stations and missing values per element, qflag and mflag as stored."""
    per = (readings.groupBy("element", "qflag", "mflag", "id")
           .agg(F.count(F.lit(1)).alias("_rows"),
                F.sum((~usable()).cast("bigint")).alias("_missing")))
    return (per.groupBy("element", "qflag", "mflag")
            .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("stations"),
                 F.sum("_missing").alias("missing")))


def yearly_rollup(readings: DataFrame) -> DataFrame:
    """Row counts at station-year, station, country and overall level in one rollup.

    The feed is first reduced to one row per (country, id, year) with map-side
    partial aggregation; the rollup then runs over that compact table, so the
    distinct-station counts never expand the raw feed.
    """
    country = F.substring("id", 1, 2)
    base = (readings.groupBy(country.alias("country"), "id", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(usable().cast("bigint")).alias("usable")))
    rolled = (base.rollup("country", "id", "year")
              .agg(F.sum("rows").alias("rows"), F.sum("usable").alias("usable"),
                   F.count_distinct("id").alias("stations"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("station_year"))
             .when(F.col("_gid") == 1, F.lit("station"))
             .when(F.col("_gid") == 3, F.lit("country"))
             .otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "country", "id", "year", "rows", "usable",
                         "stations")


def lower_median(rows: DataFrame, groups: list[str], value: str,
                 widths: tuple[int, ...] = (86_400_000_000, 1_000_000, 1)) -> DataFrame:
    """Exact lower median of an integer column per group, without ranking whole groups.

    Each level counts rows per bucket of the given width (a partial
    aggregation, so copies of a value collapse before any shuffle), finds the
    bucket holding the wanted rank with a window over the small per-group
    histogram, and keeps only that bucket's rows for the next, finer width.
    The last width is 1, so its chosen bucket is the median value itself.
    """
    sizes = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    state = sizes.select(*groups, F.floor((F.col("_n") - 1) / 2).alias("_k"))
    candidates = rows.select(*groups, value)
    for level, width in enumerate(widths):
        # Exact floor division on longs (no rounding through doubles).
        bucketed = candidates.withColumn(
            "_b", F.expr(f"(`{value}` - pmod(`{value}`, {width}L)) div {width}L"))
        hist = bucketed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
        cum = hist.withColumn("_cum", F.sum("_c").over(w)).join(state, groups)
        chosen = materialize(
            cum.where((F.col("_cum") - F.col("_c") <= F.col("_k")) & (F.col("_k") < F.col("_cum")))
            .select(*groups, "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k")),
            "median-buckets")
        if level == len(widths) - 1:
            return chosen.select(*groups, (F.col("_b") * F.lit(width)).alias(value))
        inside = join_dimension(bucketed, chosen.select(*groups, "_b"), [*groups, "_b"], "left_semi")
        state = chosen.select(*groups, "_k")
        candidates = materialize(inside.drop("_b"), "median-candidates")
    raise ValueError("widths must end with 1")


def late_readings_report(readings: DataFrame, late_days: float = 30.0) -> DataFrame:
    """Delivery delay per station-year: counts, late share, maximum and lower median.

    Counts and the maximum are one partial aggregation.  The median is exact
    and distributed: ``lower_median`` narrows each station-year to the day,
    then the second, then the microsecond holding its lower middle row.
    """
    micros = (F.unix_micros("loaded_at")
              - F.unix_date("date").cast("bigint") * F.lit(MICROS_PER_DAY)).alias("delay_us")
    rows = readings.select("id", F.year("date").alias("year"), micros)
    days = F.col("delay_us") / F.lit(float(MICROS_PER_DAY))
    summary = (rows.groupBy("id", "year")
               .agg(F.count(F.lit(1)).alias("readings"),
                    F.sum((days > late_days).cast("bigint")).alias("late"),
                    F.max("delay_us").alias("_max_us")))
    median = lower_median(rows, ["id", "year"], "delay_us")
    out = summary.join(median, ["id", "year"], "inner")
    return out.select("id", "year", "readings", "late",
                      (F.col("late") / F.col("readings")).alias("late_share"),
                      (F.col("_max_us") / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"),
                      (F.col("delay_us") / F.lit(float(MICROS_PER_DAY))).alias("median_delay_days"))


def season_close(year: Column, month: int = 10, day: int = 1) -> Column:
    """Midnight UTC of the given month and day in ``year``, as a timestamp."""
    return F.timestamp_micros(
        F.unix_date(F.make_date(year, F.lit(month), F.lit(day))).cast("bigint") * F.lit(MICROS_PER_DAY))
