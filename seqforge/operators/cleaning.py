"""Feed cleaning: validation, merging re-deliveries and applying corrections.

The reading feed repeats keys: sources re-deliver readings, sometimes with a
new value, and late corrections update, insert or withdraw them.  Every
reduction here is a single ``groupBy`` on the exact key with ``min`` over an
ordering struct, which Spark aggregates partially on the map side, so a
station whose history is re-delivered many times is collapsed before the
shuffle instead of piling up in one task.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.context import join_dimension

KEY = ["id", "date", "element"]
# The key in the order to group by: Spark sorts the rows for these reductions, and dates compare faster than ids.
SORTED_KEY = ["date", "id", "element"]
READING_COLUMNS = ["id", "date", "element", "value", "mflag", "qflag", "sflag",
                   "obs_time", "loaded_at"]
MISSING_VALUE = -9999

# Station ids: two upper-case letters (country), an upper-case letter or digit
# (network) and eight digits.
STATION_ID_PATTERN = r"^[A-Z]{2}[A-Z0-9][0-9]{8}\z"


def usable(value: Column | None = None) -> Column:
    """A reading is usable when its value is present and not the -9999 marker."""
    v = F.col("value") if value is None else value
    return v.isNotNull() & (v != F.lit(MISSING_VALUE))


def latest_delivery_order() -> Column:
    """Struct whose minimum is the current delivery of a key.

    Latest ``loaded_at`` first, then the smaller ``sflag`` with nulls last,
    then the smaller value, qflag, mflag and obs_time with nulls first (nulls
    compare lowest inside a struct).
    """
    return F.struct(
        F.negative(F.unix_micros("loaded_at")).alias("neg_loaded"),
        F.col("sflag").isNull().alias("sflag_missing"),
        F.col("sflag").alias("sflag"),
        F.col("value").alias("value"),
        F.col("qflag").alias("qflag"),
        F.col("mflag").alias("mflag"),
        F.col("obs_time").alias("obs_time"),
        F.col("loaded_at").alias("loaded_at"),
    )


def latest_delivery_first() -> list[Column]:
    """The order of ``latest_delivery_order`` as columns to sort by, the current delivery of a key first."""
    return [F.col("loaded_at").desc_nulls_first(), F.col("sflag").asc_nulls_last(),
            *(F.col(name).asc_nulls_first() for name in ("value", "qflag", "mflag", "obs_time"))]


def current_readings(rows: DataFrame, count_name: str = "copies") -> DataFrame:
    """One current row per exact key among the given (already usable) rows."""
    chosen = (rows.groupBy(*SORTED_KEY)
              .agg(F.min(latest_delivery_order()).alias("_pick"),
                   F.count(F.lit(1)).alias(count_name)))
    return chosen.select(*KEY, "_pick.value", "_pick.mflag", "_pick.qflag", "_pick.sflag",
                         "_pick.obs_time", "_pick.loaded_at", count_name)


def merge_sources(readings: DataFrame) -> DataFrame:
    """Reduce repeated and re-delivered readings to one current row per key.

    Keys are exact ``(id, date, element)`` as stored, so ids that differ only by
    case or padding stay separate.  ``copies`` counts the usable rows of the
    key, exact duplicates included.
    """
    return current_readings(readings.where(usable()))


def good_readings(readings: DataFrame, elements: list[str] | None = None) -> DataFrame:
    """Current readings that passed quality control (``qflag`` null).

    ``elements`` restricts the exact element codes before merging, so only the
    needed part of the feed is shuffled (the filter reaches the Parquet scan).
    """
    rows = readings.where(usable())
    if elements is not None:
        rows = rows.where(F.col("element").isin(*elements))
    return current_readings(rows).where(F.col("qflag").isNull())


def validate_readings(readings: DataFrame, stations: DataFrame,
                      element_codes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every reading with ``problem``: the first failing check, or null.

    Checks in order: ``bad_id`` (malformed id), ``unknown_element`` (not a
    catalogue code), ``missing_value`` (null or -9999), ``unknown_station``
    (id not in the station list).  Comparisons are exact.  Columns in ``keep`` stay.
    """
    known_elements = element_codes.select(F.col("element").alias("_code"),
                                          F.lit(True).alias("_known_element"))
    known_stations = stations.select(F.col("id").alias("_station"),
                                     F.lit(True).alias("_known_station"))
    joined = join_dimension(readings, known_elements,
                            readings["element"] == known_elements["_code"], "left")
    joined = join_dimension(joined, known_stations,
                            joined["id"] == known_stations["_station"], "left")
    problem = (F.when(~F.coalesce(F.col("id").rlike(STATION_ID_PATTERN), F.lit(False)),
                      F.lit("bad_id"))
               .when(F.col("_known_element").isNull(), F.lit("unknown_element"))
               .when(~usable(), F.lit("missing_value"))
               .when(F.col("_known_station").isNull(), F.lit("unknown_station")))
    return joined.select(*READING_COLUMNS, *keep, problem.alias("problem"))


def tidy_code(code: Column) -> Column:
    """A mistyped id or element code without white space around it and in capitals."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.btrim(code, F.lit(" \t\r\n")), letters, letters.upper())


def orphan_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Feed ids with no exactly equal station id, and whether tidying fixes them.

    The feed is first reduced to one row per stored id (partial aggregation),
    so the joins see only distinct ids.
    """
    per_id = (readings.groupBy("id")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.min("date").alias("first_date"),
                   F.max("date").alias("last_date")))
    station_ids = stations.select("id")
    orphans = join_dimension(per_id, station_ids, "id", "left_anti")
    tidy = F.upper(F.regexp_replace(F.col("id"), r"^\s+|\s+$", ""))
    fixable_ids = stations.select(F.col("id").alias("_tidy"), F.lit(True).alias("_match"))
    out = join_dimension(orphans.withColumn("_key", tidy), fixable_ids,
                         F.col("_key") == F.col("_tidy"), "left")
    return out.select("id", "rows", "first_date", "last_date",
                      F.coalesce(F.col("_match"), F.lit(False)).alias("fixable"))


def correction_order() -> Column:
    """Struct whose minimum is the winning correction of a key.

    Latest ``corrected_at`` first; ties go to a withdrawal (null value), then the
    larger value, then the smaller qflag (nulls first).
    """
    return F.struct(
        F.negative(F.unix_micros("corrected_at")).alias("neg_corrected"),
        F.col("value").isNotNull().alias("not_withdrawal"),
        F.negative(F.col("value")).alias("neg_value"),
        F.col("qflag").alias("qflag"),
        F.col("value").alias("value"),
        F.col("corrected_at").alias("corrected_at"),
    )


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """The winning correction per exact key, with the count of distinct rows.

    Exact repeated rows count once.
    """
    distinct_rows = corrections.dropDuplicates()
    return (distinct_rows.groupBy(*KEY)
            .agg(F.min(correction_order()).alias("_win"), F.count(F.lit(1)).alias("corrections"))
            .select(*KEY, F.col("_win.value").alias("c_value"),
                    F.col("_win.qflag").alias("c_qflag"),
                    F.col("_win.corrected_at").alias("corrected_at"),
                    F.col("_win.value").isNull().alias("withdrawn"),
                    "corrections"))


def apply_corrections(merged: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert winning corrections into merged readings, without the keys they withdraw.

    The rules are those of ``upsert_corrections``.
    """
    return upsert_corrections(merged, corrections).where(~F.col("withdrawn")).drop("withdrawn")


def correct_again(curated: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert more corrections into a result of ``upsert_corrections``.

    Corrections applied earlier compete with the new ones, so batches give the
    same rows in any order and as all at once.
    """
    fields = [*KEY, "value", "qflag", "corrected_at"]
    applied = curated.where("corrected").withColumnRenamed("updated_at", "corrected_at").select(*fields)
    base = curated.withColumnRenamed("updated_at", "loaded_at").drop("corrected", "withdrawn")
    return upsert_corrections(base, corrections.select(*fields).unionByName(applied))


def upsert_corrections(merged: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merged readings with the winning correction of each key, withdrawn keys marked.

    A withdrawn key stays with a null value and ``withdrawn`` true, so that later
    corrections can be weighed against it.  Value and qflag come from the correction (``corrected`` true, ``updated_at`` its time) and the other
    columns from the base row, null for an inserted key.  Untouched keys keep
    their base row with ``updated_at = loaded_at``.
    """
    wins = winning_corrections(corrections)
    joined = merged.join(wins, KEY, "full_outer")
    has_win = F.col("withdrawn").isNotNull()
    return joined.select(
        *KEY,
        F.when(has_win, F.col("c_value")).otherwise(F.col("value")).alias("value"),
        F.col("mflag"),
        F.when(has_win, F.col("c_qflag")).otherwise(F.col("qflag")).alias("qflag"),
        F.col("sflag"),
        F.col("obs_time"),
        F.when(has_win, F.col("corrected_at")).otherwise(F.col("loaded_at")).alias("updated_at"),
        has_win.alias("corrected"),
        F.coalesce(F.col("withdrawn"), F.lit(False)).alias("withdrawn"),
    )


def correction_audit(merged: DataFrame, corrections: DataFrame) -> DataFrame:
    """What the corrections did to every corrected key.

    ``action`` is ``withdraw`` when the winning correction withdraws, ``insert``
    when the key was absent from the merged readings, else ``update``.
    """
    wins = winning_corrections(corrections)
    base = merged.select(*KEY, F.col("value").alias("base_value"))
    joined = wins.join(base, KEY, "left")
    final_value = F.when(F.col("withdrawn"), F.lit(None).cast("bigint")).otherwise(F.col("c_value"))
    action = (F.when(F.col("withdrawn"), F.lit("withdraw"))
              .when(F.col("base_value").isNull(), F.lit("insert"))
              .otherwise(F.lit("update")))
    return joined.select(
        *KEY, "corrections", "base_value", final_value.alias("final_value"),
        action.alias("action"),
        (final_value - F.col("base_value")).alias("delta"),
    )


def reading_history(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Periods in which each key had one value and qflag, as known at the time.

    ``valid_from`` is when the state became known and ``valid_to`` when it
    stopped holding, null while it still does; rows with a null ``valid_to`` are
    the corrected readings of today.  The first correction of a key settles it
    for good, so deliveries from then on change nothing.  Deliveries and
    corrections are reduced to one row per key and moment before the windows.
    """
    delivered = (readings.where(usable()).groupBy(*KEY, F.col("loaded_at").alias("at"))
                 .agg(F.min(latest_delivery_order()).alias("_win"))
                 .select(*KEY, "at", F.lit(False).alias("correction"), F.lit(True).alias("present"),
                         "_win.value", "_win.qflag"))
    corrected = (corrections.groupBy(*KEY, F.col("corrected_at").alias("at"))
                 .agg(F.min(correction_order()).alias("_win"))
                 .select(*KEY, "at", F.lit(True).alias("correction"),
                         F.col("_win.value").isNotNull().alias("present"),
                         "_win.value", F.when(F.col("_win.value").isNotNull(), F.col("_win.qflag")).alias("qflag")))
    key = Window.partitionBy(*KEY)
    in_time = key.orderBy("at")
    settled = F.min(F.when(F.col("correction"), F.col("at"))).over(key)
    moments = (delivered.unionByName(corrected).withColumn("_settled", settled)
               .where(F.col("correction") | F.col("_settled").isNull() | (F.col("at") < F.col("_settled"))))
    state = F.struct("present", "value", "qflag")
    changes = moments.withColumn("_before", F.lag(state).over(in_time)).where(~state.eqNullSafe(F.col("_before")))
    return (changes.withColumn("valid_to", F.lead("at").over(in_time)).where("present")
            .select(*KEY, "value", "qflag", F.col("at").alias("valid_from"), "valid_to"))


def known_at(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The readings of a ``reading_history`` as they were known at one moment."""
    at = F.lit(moment)
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
            .drop("valid_from", "valid_to"))
