"""Structured Streaming jobs over the reading feed.

The feed arrives as files in delivery (``loaded_at``) order.  Every job keeps
a checkpoint folder, so a restarted query resumes after the last committed
micro-batch.  Micro-batches write with ``foreachBatch`` into a folder named by
the batch id, overwriting it, so a batch replayed after a failure replaces its
own output instead of adding to it: nothing is lost or counted twice.

* ``ingest_feed``: validation splits each batch into quarantined rows and
  accepted rows, which are appended to a change log without a shuffle.  The
  curated table is a base snapshot and the change log reduced per key
  (``read_curated``), and ``compact`` folds the log into a new base.  The reduction (latest delivery wins, copies add up) is associative, so the
  result depends neither on batch boundaries nor on when the log was folded.
  ``replay_quarantine`` takes back rows whose codes were only mistyped.
* ``load_counts``: per-batch partial counts per delivery day, element and
  station; the totals are their sums.  Nothing is dropped for lateness.
* ``season_examples``: a stateful operator keyed by station-year collects a
  summer's readings and emits the example once, when the event-time watermark
  (on ``loaded_at``) passes 1 October of that year.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from seqforge.context import PLAIN_TIMESTAMPS, join_dimension, materialize
from seqforge.operators import cleaning
from seqforge.operators.climate import delay_days, season_close, utc_day
from seqforge.functions.sequences import gaps_from_sorted
from seqforge.operators.examples import DEFAULT_RECIPE, ExampleRecipe, label_splits
from seqforge.sources import storage

LOG, BASES, STATE = "changes", "bases", "_state"
REPAIRS, REPLAYS, LEFT = "repairs", "_replays", "_left"


def read_feed(spark: SparkSession, source: str, schema: StructType,
              files_per_batch: int = 1) -> DataFrame:
    """The feed folder as a stream of Parquet files, a few files per micro-batch.

    The files of a micro-batch are read side by side, so a large feed wants as many as there are cores.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    query.awaitTermination()
    return query


def _batch_writer(target: str, prepare):
    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id:010d}")
    return write


# ---------------------------------------------------------------- ingest

def ingest_feed(spark: SparkSession, feed: DataFrame, stations: DataFrame,
                element_codes: DataFrame, curated: str, quarantine: str, checkpoint: str,
                compact_after: int = 100) -> None:
    """Validate and upsert the feed until it is drained (restartable).

    Once the change log holds more than ``compact_after`` batches it is folded
    into the base, so that reads stay fast.
    """
    checked = cleaning.validate_readings(feed, stations, element_codes)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The session belongs to the stream alone.
        batch.sparkSession.conf.set(*PLAIN_TIMESTAMPS)
        # Checking a row again costs less than keeping the whole batch in memory.
        batch.where(F.col("problem").isNotNull()).write.mode("overwrite") \
            .parquet(f"{quarantine}/batch={batch_id:010d}")
        accepted = batch.where(F.col("problem").isNull()).drop("problem")
        accepted.withColumn("copies", F.lit(1).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{curated}/{LOG}/batch={batch_id:010d}")

    _run(checked.writeStream.foreachBatch(write), checkpoint)
    if len(_unfolded(curated)) > compact_after:
        compact(spark, curated)


def _finished(folder: str) -> list[int]:
    """Batches in a folder whose write has finished."""
    found = [int(name.removeprefix("batch=")) for name in storage.list_dirs(folder) if name.startswith("batch=")]
    return [b for b in found if storage.exists(f"{folder}/batch={b:010d}/_SUCCESS")]


def _batches(curated: str) -> list[int]:
    """Finished batches in the change log."""
    return _finished(f"{curated}/{LOG}")


def _state(curated: str) -> tuple[int, dict]:
    """Number and content of the record that names the base and the last batch folded into it."""
    number, record = storage.latest_record(f"{curated}/{STATE}")
    return number, record or {"base": None, "through_batch": -1}


def _unfolded(curated: str) -> list[int]:
    through = _state(curated)[1]["through_batch"]
    return [b for b in _batches(curated) if b > through]


def _read_log(spark: SparkSession, curated: str, batches: list[int]) -> DataFrame:
    return spark.read.parquet(*(f"{curated}/{LOG}/batch={b:010d}" for b in batches))


def read_base(spark: SparkSession, curated: str) -> DataFrame:
    """The base snapshot in force, without the change log."""
    base = _state(curated)[1]["base"]
    if base is None:
        raise FileNotFoundError(f"no base snapshot under {curated}")
    return spark.read.parquet(f"{curated}/{BASES}/{base}")


def read_curated(spark: SparkSession, curated: str, count_repaired: bool = False) -> DataFrame:
    """Current row per key: base snapshot, later changes and repaired rows reduced together.

    ``copies`` counts the rows of a key; ``count_repaired`` adds ``repaired``, how
    many of them were taken back from the quarantine.
    """
    log, repairs = _unfolded(curated), _replays(curated)[1]["repairs"]
    accepted = [_read_log(spark, curated, log)] if log else []
    if _state(curated)[1]["base"] is not None or not log:
        accepted.append(read_base(spark, curated))
    parts = [rows.withColumn("repaired", F.lit(0).cast("bigint")) for rows in accepted]
    if repairs:
        parts.append(spark.read.parquet(*(f"{curated}/{REPAIRS}/{name}" for name in repairs))
                     .withColumn("repaired", F.col("copies")))
    rows = reduce(DataFrame.unionByName, parts)
    if log or repairs:
        rows = merge_changes(rows, ("copies", "repaired"))
    return rows if count_repaired else rows.drop("repaired")


def compact(spark: SparkSession, curated: str) -> None:
    """Fold the change log into a new base snapshot, without changing what readers get.

    The new base is written to a folder of its own, then one record switches readers
    to it and drops the folded batches from the log at the same moment.  A
    compaction that stops before leaves the old base and the whole log in force, and one that
    is overtaken by another fails.  Batches that arrive meanwhile stay in the
    log.  Files no longer read stay until they are cleaned up; ``superseded`` lists them.
    """
    number, state = _state(curated)
    log = [b for b in _batches(curated) if b > state["through_batch"]]
    if not log:
        return
    changes = _read_log(spark, curated, log)
    if state["base"] is not None:
        changes = spark.read.parquet(f"{curated}/{BASES}/{state['base']}").unionByName(changes)
    base = f"base-{number + 1:010d}-{uuid.uuid4().hex[:8]}"
    merge_changes(changes).write.parquet(f"{curated}/{BASES}/{base}")
    storage.publish_record(f"{curated}/{STATE}", number + 1, {"base": base, "through_batch": max(log)})


def superseded(curated: str) -> list[str]:
    """Folders that readers starting now do not need: folded batches and earlier bases."""
    _, state = _state(curated)
    old = [b for b in storage.list_dirs(f"{curated}/{BASES}") if state["base"] and b < state["base"]]
    folded = [b for b in _batches(curated) if b <= state["through_batch"]]
    return [f"{curated}/{BASES}/{b}" for b in old] + [f"{curated}/{LOG}/batch={b:010d}" for b in folded]


def merge_changes(log: DataFrame, counts: Sequence[str] = ("copies",)) -> DataFrame:
    """Reduce per-key partial results: latest delivery wins, counts add up.

    Most keys have a single row, so reducing before the shuffle would sort every row in vain.  Rows are shuffled
    first and sorted once, by one number that follows the date and nearly always tells two keys apart.  A window then
    passes each current row on, where an aggregate would build it anew, twice.
    """
    order = F.shiftleft(F.unix_date("date").cast("bigint"), 32) + F.hash("id", "element")
    latest_first = Window.partitionBy("_order", *cleaning.SORTED_KEY).orderBy(*cleaning.latest_delivery_first())
    whole_key = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = log.withColumn("_order", order).repartition("_order").withColumns(
        {"_rank": F.row_number().over(latest_first)} | {name: F.sum(name).over(whole_key) for name in counts})
    return ranked.where(F.col("_rank") == 1).select(*cleaning.READING_COLUMNS, *counts)


# ---------------------------------------------------------------- quarantine

def _replays(curated: str) -> tuple[int, dict]:
    """Number and content of the record that names repaired rows and what is left of the quarantine."""
    number, record = storage.latest_record(f"{curated}/{REPLAYS}")
    return number, record or {"repairs": [], "left": None, "through_batch": -1}


def _quarantined(curated: str, quarantine: str) -> list[str]:
    """Folders that hold the rows in quarantine now."""
    _, state = _replays(curated)
    left = [f"{quarantine}/{LEFT}/{state['left']}"] if state["left"] else []
    return left + [f"{quarantine}/batch={b:010d}" for b in _finished(quarantine) if b > state["through_batch"]]


def read_quarantine(spark: SparkSession, curated: str, quarantine: str) -> DataFrame:
    """The quarantined rows as delivered, each with its ``problem``, without those repaired since."""
    return spark.read.parquet(*_quarantined(curated, quarantine))


def replay_quarantine(spark: SparkSession, curated: str, quarantine: str, stations: DataFrame,
                      element_codes: DataFrame) -> None:
    """Repair quarantined rows with a mistyped id or element and merge them into the curated table.

    Repaired are white space around both codes and small letters in them.  Rows that then pass all
    checks become part of the curated table; the others stay in quarantine as
    delivered.  Both tables are written beside those in force, then one record
    switches both at the same moment, so a replay that stops changes neither
    and one that is overtaken by another fails.  Without a row to repair nothing changes.
    """
    number, state = _replays(curated)
    folders = _quarantined(curated, quarantine)
    if not folders:
        return
    delivered = ["id", "element", "problem"]
    tidied = (spark.read.parquet(*folders).withColumn("delivered", F.struct(*delivered)).drop("problem")
              .withColumns({name: cleaning.tidy_code(F.col(name)) for name in ("id", "element")}))
    # Written once, so that both tables see the same outcome of the checks.
    checked = materialize(cleaning.validate_readings(tidied, stations, element_codes, keep=["delivered"]), "replayed")
    repaired = checked.where(F.col("problem").isNull()).drop("problem", "delivered")
    if repaired.isEmpty():
        return
    name = f"replay-{number + 1:010d}-{uuid.uuid4().hex[:8]}"
    cleaning.current_readings(repaired).write.parquet(f"{curated}/{REPAIRS}/{name}")
    (checked.where(F.col("problem").isNotNull()).withColumns({c: F.col("delivered")[c] for c in delivered})
     .select(*cleaning.READING_COLUMNS, "problem").write.parquet(f"{quarantine}/{LEFT}/{name}"))
    storage.publish_record(f"{curated}/{REPLAYS}", number + 1, {
        "repairs": [*state["repairs"], name], "left": name,
        "through_batch": max([state["through_batch"], *(int(p.rpartition("=")[2]) for p in folders if "/batch=" in p)])})


# ---------------------------------------------------------------- load counts

def load_counts(spark: SparkSession, feed: DataFrame, partials: str, checkpoint: str,
                late_days: float = 30.0) -> None:
    """Per micro-batch partial counts per delivery day, element and station."""
    def prepare(batch: DataFrame) -> DataFrame:
        return (batch.select(utc_day(F.col("loaded_at")).alias("load_day"), "element", "id",
                             (delay_days(F.col("loaded_at"), F.col("date")) > late_days)
                             .cast("bigint").alias("_late"))
                .groupBy("load_day", "element", "id")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("_late").alias("late")))
    _run(feed.writeStream.foreachBatch(_batch_writer(partials, prepare)), checkpoint)


def read_load_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Totals per delivery day and element from the per-batch partial counts.

    Only a day delivered in several batches can hold a station twice, so only such days are first reduced per station.
    """
    counts = spark.read.parquet(partials)
    shared = (counts.groupBy("load_day").agg(F.min("batch").alias("first"), F.max("batch").alias("last"))
              .where(F.col("first") < F.col("last")).select(F.col("load_day").alias("_day")))
    same_day = F.col("load_day").eqNullSafe(F.col("_day"))
    per_station = (join_dimension(counts, shared, same_day, "left_semi").groupBy("load_day", "element", "id")
                   .agg(F.sum("rows").alias("rows"), F.sum("late").alias("late")))
    fields = ["load_day", "element", "rows", "late"]
    once = join_dimension(counts, shared, same_day, "left_anti")
    return (once.select(*fields).unionByName(per_station.select(*fields)).groupBy("load_day", "element")
            .agg(F.sum("rows").alias("readings"), F.count(F.lit(1)).alias("stations"),
                 F.sum("late").alias("late")))


# ---------------------------------------------------------------- season examples

_SEASON_STATE = StructType([
    StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
    StructField("days", ArrayType(IntegerType())), StructField("values", ArrayType(LongType())),
])
_SEASON_OUT = StructType([
    StructField("id", StringType()), StructField("year", IntegerType()),
    StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
    StructField("days", ArrayType(IntegerType())), StructField("values", ArrayType(LongType())),
])


def _close_millis(year: int, month: int = 10, day: int = 1) -> int:
    close = datetime.datetime(year, month, day, tzinfo=datetime.timezone.utc)
    return int(close.timestamp() * 1000)


def _collect_season(key, frames, state):
    """Accumulate a station-year's readings; emit them once the season closes."""
    station, year = key
    if state.hasTimedOut:
        lat, lon, days, values = state.get
        state.remove()
        yield pd.DataFrame({"id": [station], "year": [int(year)], "latitude": [lat],
                            "longitude": [lon], "days": [list(days)], "values": [list(values)]})
        return
    close = _close_millis(int(year))
    if close <= state.getCurrentWatermarkMs():
        # The season already closed in event time: these readings are too late.
        return
    if state.exists:
        lat, lon, days, values = state.get
        days, values = list(days), list(values)
    else:
        lat = lon = None
        days, values = [], []
    for frame in frames:
        if lat is None and len(frame):
            lat, lon = float(frame["latitude"].iloc[0]), float(frame["longitude"].iloc[0])
        days.extend(int(d) for d in frame["day"])
        values.extend(int(v) for v in frame["value"])
    state.update((lat, lon, days, values))
    state.setTimeoutTimestamp(close)


def season_examples(spark: SparkSession, feed: DataFrame, stations: DataFrame, output: str,
                    checkpoint: str, recipe: ExampleRecipe = DEFAULT_RECIPE) -> None:
    """Emit each station-year example once, after its season closes.

    A reading counts only when delivered before 1 October (UTC) of its year.
    The watermark is taken on ``loaded_at`` before any filter, so every
    delivery moves event time forward, and the file sink's commit log makes
    each example appear exactly once across restarts.
    """
    timed = feed.withWatermark("loaded_at", "0 seconds")
    rows = timed.where((F.col("element") == F.lit(recipe.element)) & F.col("qflag").isNull()
                       & cleaning.usable()
                       & F.year("date").between(recipe.first_year, recipe.last_year)
                       & F.month("date").between(recipe.first_month, recipe.last_month)
                       & (F.col("loaded_at") < season_close(F.year("date"))))
    coords = stations.select("id", "latitude", "longitude")
    joined = rows.join(coords, "id", "inner").select(
        "id", F.year("date").alias("year"), F.unix_date("date").alias("day"), "value",
        "latitude", "longitude", "loaded_at")
    closed = joined.groupBy("id", "year").applyInPandasWithState(
        _collect_season, _SEASON_OUT, _SEASON_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    _run(closed.writeStream.format("parquet").option("path", output).outputMode("append"),
         checkpoint)


def read_season_examples(spark: SparkSession, output: str,
                         recipe: ExampleRecipe = DEFAULT_RECIPE) -> DataFrame:
    """Examples from the emitted seasons, built exactly like the batch builder."""
    seasons = spark.read.schema(_SEASON_OUT).parquet(output)
    pairs = F.transform("days", lambda d, i: F.struct(F.date_from_unix_date(d).alias("date"),
                                                      F.get(F.col("values"), i).alias("value")))
    readings = seasons.select("id", "year", "latitude", "longitude",
                              F.array_sort(pairs).alias("readings"))
    out = readings.select(
        "id", F.col("readings")[0]["date"].alias("date"), "latitude", "longitude",
        gaps_from_sorted(F.col("readings"), "date").alias("duration"),
        F.transform("readings", lambda r: r["value"] / F.lit(recipe.divisor)).alias("temperature"),
        "year")
    return label_splits(out, recipe).drop("year")
