"""Reading runs back: modes as tables, scaling on read, and padded batches.

The reader resolves the newest committed run, reads one mode's shards by the
schema saved with the run (keeping shard name and row position), scales
unscaled modes with the run's statistics, replays a finite number of epochs
in a seeded order and cuts padded batches.  The whole batch stream is one
lazy DataFrame whose order is carried by ``(epoch, batch_id, slot)``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqforge.functions.seeded import seeded_hash
from seqforge.functions.sequences import sparse_by_length, sparse_by_sentinel
from seqforge.operators.ordering import (buffered_shuffle, cut_batches, epochs, global_positions,
                                         pad_sequences, shard_read_order)
from seqforge.operators.scaling import IDENTITY, apply_zscore
from seqforge.operators.schema import Schema
from seqforge.plans.preprocess import load_statistics, read_statistics
from seqforge.sources import runs, storage

def mode_info(run: str, mode: str) -> dict:
    """Transform, scaling flag and stored schema of one mode of a run."""
    return json.loads(storage.read_text(f"{run}/{mode}/mode.json"))


def read_run_mode(spark: SparkSession, run: str, mode: str) -> DataFrame:
    """All stored rows of one mode, typed by the saved schema, with shard and position.

    Parquet shards give the file name and row index from the file metadata;
    TFRecord shards are decoded by the saved schema (strings as bytes, dates
    as day numbers, numbers as float or int64 lists) and cast back.
    """
    info = mode_info(run, mode)
    schema = StructType.fromJson(info["schema"])
    path = runs.mode_examples(run, mode)
    if info.get("format") == "tfrecord":
        from seqforge.sources import tfrecord
        raw = tfrecord.read_records(spark, path, tfrecord.features_for(schema))
        return raw.select("shard", "position", *tfrecord.restore_types(schema))
    df = spark.read.schema(schema).parquet(path)
    return df.select(F.col("_metadata.file_name").alias("shard"),
                     F.col("_metadata.row_index").alias("position"),
                     *schema.fieldNames())


def read_run(spark: SparkSession, run: str) -> DataFrame:
    """The rows of all output modes of a run, each with its ``mode``."""
    modes = [m for m in storage.list_dirs(run) if storage.exists(f"{run}/{m}/mode.json")]
    parts = [read_run_mode(spark, run, m).drop("shard", "position").select(F.lit(m).alias("mode"), "*") for m in modes]
    return reduce(DataFrame.unionByName, parts)


def scaled_on_read(spark: SparkSession, run: str, mode: str, transform: str,
                   schema: Schema, rows: DataFrame, transform_run: str | None = None) -> DataFrame:
    """Rows of a mode scaled like the training data.

    A mode stored already scaled is returned as stored; a mode stored raw is
    scaled now with the named transform's statistics, from ``transform_run``
    when given (another run's fit) or else from the same run.
    """
    info = mode_info(run, mode)
    if info["scaled"] or transform == IDENTITY:
        return rows
    scalars = [f.name for f in schema.scalars() if f.transform == "z"]
    sequences = [f.name for f in schema.sequences() if f.transform == "z"]
    source = runs.mode_transform(transform_run or run, transform)
    stats = load_statistics(read_statistics(spark, source), transform, scalars + sequences)
    return apply_zscore(rows, stats, scalars, sequences, store_float=True)


def load_batches(spark: SparkSession, root: str, mode: str, epoch_count: int, seed: int,
                 schema: Schema, batch_size: int = 128, transform: str = "analysis",
                 start: int = 0, pad: float = 0.0, keys: Sequence[str] = ("id", "date"),
                 transform_root: str | None = None, order: str = "hash",
                 cycle_length: int = 100, block_length: int = 1,
                 buffer_size: int = 512, drop_remainder: bool = False) -> DataFrame:
    """Seeded, zero-padded batches of one mode of the newest committed run.

    With ``order="hash"`` each epoch is ordered by a seeded hash of the epoch
    and the example key, so batches do not depend on files or tasks.  With
    ``order="shards"`` the stored shards are ranked per epoch, read
    interleaved from ``cycle_length`` open shards and shuffled within blocks
    of ``buffer_size`` rows.  ``order="stored"`` reads the shards interleaved in
    name order without shuffling, alike in every epoch, as held-out modes are
    read.  With ``drop_remainder`` an epoch's short last batch is left out.
    ``transform_root`` resolves the statistics for raw modes from the newest
    committed run under another root.
    """
    run = runs.latest_committed_run(root)
    transform_run = runs.latest_committed_run(transform_root) if transform_root else None
    stored = read_run_mode(spark, run, mode)
    place = ["shard", "position"]
    seq_fields = [f.name for f in schema.sequences()]
    # Only places and lengths are replayed and ordered; the features join them at the end.
    lengths = stored.select(*place, *keys, *[F.size(n).alias(f"{n}_length") for n in seq_fields])
    if order == "hash":
        replay = epochs(lengths, start, epoch_count)
        replay = replay.withColumn("_h", seeded_hash(F.lit(seed), F.col("epoch"),
                                                     *[F.col(k) for k in keys]))
        placed = global_positions(replay, ["_h", *keys, *place], groups=["epoch"], name="_pos",
                                  group_count=epoch_count).drop("_h", *keys)
    elif order in ("shards", "stored"):
        read = shard_read_order(stored, epoch_count, seed, cycle_length, block_length,
                                shuffle=order == "shards", start=start).withColumnRenamed("order", "_pos")
        if order == "shards":
            read = buffered_shuffle(read, buffer_size, seed, "_pos").withColumnRenamed("new_order", "_pos")
        placed = read.join(lengths.drop(*keys), place)
    else:
        raise ValueError(f"unknown order {order!r}; use 'hash', 'shards' or 'stored'")
    slots = cut_batches(placed, batch_size, "_pos", seq_fields, ["epoch"], drop_remainder)
    rows = scaled_on_read(spark, run, mode, transform, schema, stored, transform_run)
    return pad_sequences(slots.join(rows, place), seq_fields, pad).select(
        "epoch", "batch_id", "slot", *keys, *schema.names, *[f"{n}_length" for n in seq_fields])


def read_in_stored_order(spark: SparkSession, root: str, mode: str, schema: Schema, batch_size: int = 128,
                         transform: str = "analysis", keys: Sequence[str] = ("id", "date"),
                         drop_remainder: bool = False) -> DataFrame:
    """One pass over a mode of the newest committed run, unshuffled, unpadded and scaled while reading.

    ``order`` counts the rows as the shards are read interleaved in name order;
    ``batch_id`` and ``slot`` cut that order into batches.  With
    ``drop_remainder`` a short last batch is left out.
    """
    run = runs.latest_committed_run(root)
    stored = read_run_mode(spark, run, mode)
    read = shard_read_order(stored, 1, 0, shuffle=False).drop("epoch")
    if drop_remainder:
        read = read.where(F.col("order") < stored.count() // batch_size * batch_size)
    rows = read.join(scaled_on_read(spark, run, mode, transform, schema, stored), ["shard", "position"])
    return rows.select(F.floor(F.col("order") / batch_size).alias("batch_id"),
                       (F.col("order") % batch_size).cast("int").alias("slot"),
                       "order", "shard", "position", *keys, *schema.names)


def count_examples(batches: DataFrame, mode: str, epoch_ids: Sequence[int],
                   batch_size: int = 128) -> DataFrame:
    """Examples, batches and whether the last batch is short, for every epoch.

    Every requested epoch gets a row; an empty mode reports 0 examples and 0
    batches.
    """
    per = (batches.groupBy("epoch", "batch_id").agg(F.count(F.lit(1)).alias("_rows"))
           .groupBy("epoch")
           .agg(F.sum("_rows").alias("examples"), F.count(F.lit(1)).alias("batches"),
                F.min("_rows").alias("_smallest")))
    wanted = batches.sparkSession.createDataFrame([(int(e),) for e in epoch_ids], "epoch bigint")
    out = wanted.join(per, "epoch", "left")
    return out.select(F.lit(mode).alias("mode"), "epoch",
                      F.coalesce(F.col("examples"), F.lit(0)).cast("bigint").alias("examples"),
                      F.coalesce(F.col("batches"), F.lit(0)).cast("bigint").alias("batches"),
                      F.coalesce(F.col("_smallest") < batch_size, F.lit(False)).alias("short_batch"))


def padding_waste(batches: DataFrame, field: str = "temperature") -> DataFrame:
    """Share of each padded batch that is padding, from true and padded lengths."""
    per = (batches.groupBy("batch_id")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.max(f"{field}_length").cast("int").alias("max_length"),
                F.sum(f"{field}_length").cast("bigint").alias("real")))
    cells = F.col("rows") * F.col("max_length")
    return per.select("batch_id", "rows", "max_length", "real",
                      (cells - F.col("real")).alias("padded"),
                      F.when(F.col("max_length") != 0, (cells - F.col("real")) / cells).alias("waste"))


def sparsify_sequences(batches: DataFrame, fields: Sequence[str] = ("duration", "temperature"),
                       keys: Sequence[str] = ("epoch", "id", "date"),
                       sentinel: bool = False) -> DataFrame:
    """Sparse form of each padded sequence: indices, values and padded size.

    By default the first ``<field>_length`` entries are kept, real -1 and 0
    values included, and padding is dropped.  ``sentinel=True`` instead drops
    entries equal to -1, which keeps zero padding as data.
    """
    parts = []
    for f in fields:
        sparse = (sparse_by_sentinel(F.col(f)) if sentinel
                  else sparse_by_length(F.col(f), F.col(f"{f}_length")))
        parts.append(F.struct(F.lit(f).alias("field"), sparse.alias("s")))
    exploded = batches.select(*keys, F.explode(F.array(*parts)).alias("_f"))
    return exploded.select(*keys, F.col("_f.field").alias("field"),
                           F.col("_f.s.indices").alias("indices"),
                           F.col("_f.s.values").alias("values"),
                           F.col("_f.s.size").alias("size"))
