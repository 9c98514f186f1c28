"""Tables stored as shards that share a name prefix, read as one table.

A store may keep one table per period (``obs_1999``, ``obs_2000``, ...).
``scan_sharded`` reads every shard matching ``<prefix>*`` in one scan and
exposes the rest of each shard's name as ``suffix``; ``filter_shard_range``
keeps shards whose suffix reads as an integer in a range, so a stray shard
such as ``obs_201x_old`` drops out.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_sharded(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """All rows of the shards ``<folder>/<prefix>*`` with their name ``suffix``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{prefix}*")
    pattern = "/" + re.escape(prefix) + r"([^/]*)/[^/]*$"
    return df.withColumn("suffix", F.regexp_extract(F.col("_metadata.file_path"), pattern, 1))


def filter_shard_range(df: DataFrame, low: int, high: int) -> DataFrame:
    """Keep shards whose suffix is an integer in ``low..high`` (inclusive)."""
    number = F.col("suffix").try_cast("long")
    return df.where(number.isNotNull() & number.between(low, high))


def scan_sharded_tables(spark: SparkSession, prefix: str, database: str | None = None) -> DataFrame:
    """Catalog tables named ``<prefix>*`` as one table, with the name ``suffix``.

    Tables are combined with ``unionByName`` in name order; columns missing
    from some shards are filled with nulls.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database)
                   if t.name.startswith(prefix))
    if not names:
        raise ValueError(f"no table starts with {prefix!r}")
    parts = [spark.table(f"{database}.{n}" if database else n)
             .withColumn("suffix", F.lit(n[len(prefix):])) for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
