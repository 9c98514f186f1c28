"""Reproducible ordering: shuffles, shard read order, epochs and padded batches.

A reader on one machine shuffles and batches through iterators.  Here the
order is written down as columns (epoch, position, batch and slot), so it can
be computed by a distributed job, reproduced from the seed alone and checked.

Global positions never use a window without a partition key, which would move
every row into one task.  ``global_positions`` range-partitions by the order
key once, numbers rows inside each sorted partition, writes the result to the
shared workspace and adds the counts of all earlier partitions, taken from a
small per-partition count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.context import BROADCAST_MAX_ROWS, join_dimension, materialize
from seqforge.functions.seeded import seeded_hash, seeded_uniform
from seqforge.functions.sequences import pad_to

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(names: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def global_positions(df: DataFrame, order: Sequence, groups: Sequence[str] = (),
                     name: str = "position", partitions: int | None = None,
                     group_count: int | None = None) -> DataFrame:
    """Add a 0-based position of each row within its group, in ``order``.

    ``order`` must be a total order within a group (end it with a unique key),
    so the positions are a deterministic function of the data.  Rows are
    range-partitioned by ``(groups, order)``; a large group spreads over many
    partitions, and each partition's offset is the sum of the earlier
    partitions' counts of the same group.

    Groups are contiguous in range order, so the offset table has at most
    ``partitions + groups`` rows.  With no groups, or a known ``group_count``,
    that bound is proven up front and the table is broadcast directly;
    otherwise its size is checked before broadcasting.
    """
    keys = [F.col(g) for g in groups] + _cols(order)
    ranged = (df.repartitionByRange(partitions, *keys) if partitions
              else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    mono = F.monotonically_increasing_id()
    numbered = ranged.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_local", mono.bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)))
    # Written once, so the range shuffle runs once and both reads below see
    # the same partition numbers and local row numbers.
    local = materialize(numbered, "positions")
    counts = (local.groupBy("_pid", *groups)
              .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")))
    # A prefix sum over the count table, which has one row per partition (and
    # group), so even without groups this window sees a handful of rows.
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    offsets = offsets.select("_pid", *groups, "_offset", "_first")
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = 1 if not groups else group_count
    if known is not None and n_parts + known <= BROADCAST_MAX_ROWS:
        joined = local.join(F.broadcast(offsets), ["_pid", *groups], "inner")
    else:
        joined = join_dimension(local, offsets, ["_pid", *groups], "inner")
    return joined.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first")) \
        .drop("_pid", "_local", "_offset", "_first")


def shuffle_rows(examples: DataFrame, shards: int, seed: int,
                 key: Sequence[str] = ("id", "date")) -> DataFrame:
    """Spread rows over ``shards`` output shards by a seeded hash of their key.

    ``shard`` is the hash modulo the shard count and ``position`` the row's
    place inside its shard in hash order, both independent of partitioning.
    """
    h = seeded_hash(F.lit(seed), *[F.col(k) for k in key])
    tagged = examples.withColumn("_h", h).withColumn("shard", F.pmod(F.col("_h"), F.lit(shards)).cast("int"))
    placed = global_positions(tagged, ["_h", *key], groups=["shard"], group_count=shards)
    return placed.drop("_h")


def shuffled_shards(examples: DataFrame, shards: int, seed: int,
                    key: Sequence[str] = ("id", "date")) -> DataFrame:
    """The rows in ``shards`` partitions, placed and ordered as ``shuffle_rows`` numbers them.

    Written out, each partition is one shard.  The rows move once.
    """
    h = seeded_hash(F.lit(seed), *[F.col(k) for k in key])
    return (examples.withColumn("_h", h)
            .repartitionById(shards, F.pmod(F.col("_h"), F.lit(shards)).cast("int"))
            .sortWithinPartitions("_h", *key).drop("_h"))


def epochs(df: DataFrame, start: int, count: int | None) -> DataFrame:
    """Replay the rows for epochs ``start .. start+count-1`` (``epoch`` column).

    A finite count is required: an endless replay is a reader loop, not a table.
    """
    if count is None or count < 0:
        raise ValueError("repeat needs a finite, non-negative epoch count")
    if start < 0:
        raise ValueError("the starting epoch must be non-negative")
    seq = F.sequence(F.lit(start).cast("bigint"), F.lit(start + count - 1).cast("bigint"))
    if count == 0:
        return df.withColumn("epoch", F.lit(None).cast("bigint")).where(F.lit(False))
    return df.withColumn("epoch", F.explode(seq))


def repeat_epochs(examples: DataFrame, start: int, count: int | None, seed: int,
                  key: Sequence[str] = ("id", "date")) -> DataFrame:
    """Each example once per epoch with ``rank``, a seeded permutation per epoch.

    The permutation depends on the seed, the epoch number and the key only, so
    epoch ``e`` has the same order whatever ``start`` and ``count`` are.
    """
    rows = epochs(examples.select(*key), start, count)
    rows = rows.withColumn("_h", seeded_hash(F.lit(seed), F.col("epoch"), *[F.col(k) for k in key]))
    ranked = global_positions(rows, ["_h", *key], groups=["epoch"], name="rank",
                              group_count=count)
    return ranked.select("epoch", *key, "rank")


def cut_batches(placed: DataFrame, batch_size: int, position: str = "position",
                sequence_fields: Sequence[str] = ("duration", "temperature"),
                groups: Sequence[str] = (), drop_remainder: bool = False) -> DataFrame:
    """Batch, slot and padded lengths of positioned rows, from the lengths of their sequences.

    ``batch_id = position div batch_size`` and ``slot = position mod
    batch_size``.  ``<field>_longest`` is the greatest ``<field>_length`` of the
    batch.  With ``drop_remainder`` a short last batch is left out.
    """
    pos = F.col(position)
    df = placed.withColumn("batch_id", F.floor(pos / batch_size).cast("bigint")) \
        .withColumn("slot", (pos % batch_size).cast("int"))
    # One row per batch, joined back, so the rows themselves are not reshuffled.
    per_batch = df.groupBy(*groups, "batch_id").agg(
        *[F.max(f"{field}_length").alias(f"{field}_longest") for field in sequence_fields],
        F.count(F.lit(1)).alias("_batch_rows"))
    df = join_dimension(df, per_batch, [*groups, "batch_id"], "inner")
    if drop_remainder:
        df = df.where(F.col("_batch_rows") == batch_size)
    return df.drop("_batch_rows")


def pad_sequences(batched: DataFrame, sequence_fields: Sequence[str], pad: float = 0.0) -> DataFrame:
    """Right-pad each sequence with ``pad`` to its batch's longest, as ``cut_batches`` found it."""
    df = batched
    for field in sequence_fields:
        df = df.withColumn(field, pad_to(F.col(field), F.col(f"{field}_longest"), pad)
                           .cast(batched.schema[field].dataType))
    return df.drop(*[f"{field}_longest" for field in sequence_fields])


def padded_batches(ordered: DataFrame, batch_size: int, position: str = "position",
                   sequence_fields: Sequence[str] = ("duration", "temperature"),
                   groups: Sequence[str] = (), pad: float = 0.0,
                   drop_remainder: bool = False) -> DataFrame:
    """Cut positioned rows into batches and right-pad sequences per batch.

    Each sequence field is padded to its longest length in the batch;
    ``<field>_length`` keeps the true length.
    """
    df = ordered.withColumns({f"{field}_length": F.size(field) for field in sequence_fields})
    return pad_sequences(cut_batches(df, batch_size, position, sequence_fields, groups, drop_remainder),
                         sequence_fields, pad)


def batch_examples(examples: DataFrame, batch_size: int = 128,
                   order: Sequence[str] = ("id", "date"), drop_remainder: bool = False) -> DataFrame:
    """Batches of examples in key order (``id`` compared as bytes, then date)."""
    positioned = global_positions(examples, list(order), name="_r")
    batched = padded_batches(positioned, batch_size, position="_r", drop_remainder=drop_remainder)
    return batched.drop("_r")


def shard_read_order(rows: DataFrame, epoch_count: int, seed: int, cycle_length: int = 100,
                     block_length: int = 1, shuffle: bool = True, start: int = 0) -> DataFrame:
    """Global read order of stored rows ``(shard, position)`` per epoch.

    Shards are ranked per epoch (seeded when shuffled, by name otherwise),
    opened in rank order in groups of ``cycle_length``, and within a group read
    ``block_length`` rows at a time from each open shard in rank order,
    skipping exhausted shards.  That is the sort key
    ``(rank div cycle, position div block, rank, position)``.
    """
    shard_names = rows.select("shard").distinct()
    per_epoch = epochs(shard_names, start, epoch_count)
    if shuffle:
        key = seeded_hash(F.lit(seed), F.col("epoch"), F.col("shard"))
    else:
        key = F.lit(0)
    w = Window.partitionBy("epoch").orderBy(key, F.col("shard"))
    ranks = per_epoch.withColumn("_rank", F.row_number().over(w) - 1)
    replayed = epochs(rows.select("shard", "position"), start, epoch_count)
    joined = join_dimension(replayed, ranks, ["epoch", "shard"], "inner")
    sort_key = [F.floor(F.col("_rank") / cycle_length), F.floor(F.col("position") / block_length),
                F.col("_rank"), F.col("position")]
    keyed = joined.withColumn("_k1", sort_key[0]).withColumn("_k2", sort_key[1])
    ordered = global_positions(keyed, ["_k1", "_k2", "_rank", "position", "shard"],
                               groups=["epoch"], name="order", group_count=epoch_count)
    return ordered.select("epoch", "shard", "position", "order")


def buffered_shuffle(read_order: DataFrame, buffer_size: int, seed: int,
                     order: str = "order") -> DataFrame:
    """Shuffle rows within consecutive blocks of ``buffer_size`` of the read order.

    A row with read order ``k`` stays in block ``k div buffer_size``; inside a
    block rows are permuted by a seeded hash of (epoch, shard, position).  Each
    window partition is one block, so no task holds more than one buffer.
    """
    block = F.floor(F.col(order) / buffer_size)
    h = seeded_hash(F.lit(seed), F.col("epoch"), F.col("shard"), F.col("position"))
    keyed = read_order.withColumn("_block", block).withColumn("_h", h)
    w = Window.partitionBy("epoch", "_block").orderBy("_h", "shard", "position")
    out = keyed.withColumn("new_order", F.col("_block") * buffer_size + F.row_number().over(w) - 1)
    return out.select("epoch", "shard", "position", F.col("new_order").cast("bigint"))


def sample_examples(examples: DataFrame, fraction: float, seed: int,
                    key: Sequence[str] = ("id", "date")) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a seeded hash of the key, so a seed gives the same sample
    under any partitioning and every stratum (mode) is sampled at the same rate.
    """
    keep = seeded_uniform(F.lit(seed), *[F.col(k) for k in key]) < F.lit(fraction)
    return examples.where(keep)
