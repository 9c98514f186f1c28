"""Exact deduplication with keyed streaming state.

A stream of fingerprints (digest, document id, where the text lies) runs through
a stateful aggregation whose state is kept on disk by RocksDB and never expires:
for each digest it retains the row that stays and the number of rows.  Running it again
with the same state folder adds new documents to what earlier ones left.  The
texts themselves never enter the state; rows that hit a digest seen before are
compared in full afterwards, and texts of earlier batches are fetched from where
they lie.  All of it is DataFrame operations.

A state folder holds ``fingerprints`` (one folder per batch), ``state`` (the stream's
checkpoint and keyed state) and ``differing`` (digests shared by different texts).
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.context import join_dimension, materialize, workspace
from seqforge.llm.places import located
from seqforge.sources import storage

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "80",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def sha256_hex(text: Column) -> Column:
    """Digest of the UTF-8 bytes; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _add(table: DataFrame, folder: str, batch: str) -> None:
    """Writes a batch of a table, which appears as a whole or not at all; a batch already there stays."""
    target = f"{folder}/batch={batch}"
    if not storage.exists(target):
        staged = f"{folder}-staged/{uuid.uuid4().hex}"
        table.write.parquet(staged)
        storage.make_dirs(folder)
        storage.move(staged, target)


def _read(spark: SparkSession, folder: str) -> DataFrame:
    schema = spark.read.parquet(folder).drop("batch").schema.add("batch", "string")
    return spark.read.schema(schema).parquet(folder)


def retain(spark: SparkSession, state_dir: str) -> DataFrame:
    """Feed the batches of fingerprints (digest, doc_id, place) that are new to the state; return all of it.

    Returns one row per digest ever seen: ``digest``, ``keeper`` (doc_id and
    place of the row with the largest id, ties to the largest place) and ``group_size``.
    """
    folder, checkpoint = f"{state_dir}/fingerprints", f"{state_dir}/state"
    with _settings(spark, STATE_SETTINGS):
        stream = (spark.readStream.schema(_read(spark, folder).schema).parquet(folder).groupBy("digest")
                  .agg(F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("group_size")))
        query = (stream.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
        value = [F.col("value")[f.name] for f in state.schema["value"].dataType.fields]
        return materialize(state.select(F.col("key.digest").alias("digest"), value[0].alias("keeper"),
                                        value[1].alias("group_size")), "dedup-retained")


def _earlier_texts(spark: SparkSession, rows: DataFrame, batch: str, repeated: DataFrame, text: str) -> DataFrame | None:
    """Digest and text of rows of other batches that this batch repeats, or None without any."""
    hit = join_dimension(rows.where(F.col("batch") == batch).select("digest"), repeated, "digest", "left_semi").distinct()
    earlier = materialize(join_dimension(rows.where(F.col("batch") != batch), hit, "digest", "left_semi")
                          .select("digest", "place"), "dedup-earlier")
    files = [unquote(r["file"]) for r in earlier.select("place.file").distinct().collect()]
    if not files:
        return None
    stored, place = located(spark.read.parquet(*files))
    return stored.select(place.alias("place"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(
        earlier, "place").select("digest", "text")


def decisions(spark: SparkSession, state_dir: str, state: DataFrame | None = None) -> DataFrame:
    """One row per document of all batches in a state folder: which row of equal text stays.

    Columns as ``deduplicate`` returns them, and ``batch``.
    """
    state = retain(spark, state_dir) if state is None else state
    differing = _read(spark, f"{state_dir}/differing").select("digest", F.lit(True).alias("differs")).distinct()
    # Rows of a digest seen once stay; only the others are looked up.
    groups = state.where("group_size > 1").join(differing, "digest", "left")
    rows = join_dimension(_read(spark, f"{state_dir}/fingerprints"), groups, "digest", "left", max_rows=500_000)
    alone = F.col("keeper").isNull() | F.coalesce(F.col("differs"), F.lit(False))
    return rows.select("doc_id", "place", "digest",
                       F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
                       F.when(alone, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
                       (alone | (F.col("place") == F.col("keeper.place"))).alias("kept"), "batch")


def deduplicate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest=sha256_hex,
                state_dir: str | None = None, batch: str | None = None) -> DataFrame:
    """One row per row of ``docs``: which row of equal text stays, and whether this one does.

    Columns: ``doc_id``, ``place`` (file and row), ``digest``, ``keep_id``,
    ``group_size``, ``kept``.  Null text counts as empty.  The largest id stays; a null id loses
    to any other, and among rows that share the largest id the last place stays.
    Should texts of one digest differ, each of those rows stays on its own: no text goes
    that was not compared in full.  An empty table gives no rows.

    With a ``state_dir`` the documents join those of earlier calls.  A later document may take
    the place of an earlier one; ``decisions`` gives the rows of all batches as they stand.
    ``batch`` names the documents of this call: a call that was stopped can be
    repeated under the same name, and counts once.  Files that documents came from must stay.
    """
    spark = docs.sparkSession
    state_dir, batch = state_dir or workspace(spark, "dedup-state"), batch or uuid.uuid4().hex
    docs, place = located(docs, f"{state_dir}/texts/{batch}-{uuid.uuid4().hex[:8]}")
    texts = docs.select(F.col(doc_id).alias("doc_id"), place.alias("place"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    _add(texts.select("doc_id", "place", digest(F.col("text")).alias("digest")), f"{state_dir}/fingerprints", batch)
    state = retain(spark, state_dir)
    # Equal smallest and largest text prove that all texts of a digest are equal.
    repeated = state.where("group_size > 1").select("digest")
    hits = join_dimension(texts.select(digest(F.col("text")).alias("digest"), "text"), repeated, "digest", "left_semi",
                          max_rows=500_000)
    if len(storage.list_dirs(f"{state_dir}/fingerprints")) > 1:
        earlier = _earlier_texts(spark, _read(spark, f"{state_dir}/fingerprints"), batch, repeated, text)
        hits = hits if earlier is None else hits.unionByName(earlier)
    _add(hits.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
         .where("low != high").select("digest"), f"{state_dir}/differing", batch)
    return decisions(spark, state_dir, state).where(F.col("batch") == batch).drop("batch")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns."""
    docs, place = located(docs)
    gone = deduplicate(docs, doc_id, text).where(~F.col("kept")).select("place")
    rows = docs.select(F.struct("*").alias("doc"), place.alias("place"))
    return join_dimension(rows, gone, "place", "left_anti", max_rows=500_000).select("doc.*")
