"""Publish a table partitioned by year, rewriting only the years that changed.

Layout under the table root::

    data/<version>/_year=YYYY/part-*.parquet   one folder per published year version
    _manifest/version-NNNNNNNNNN.json          which version each year currently uses

A publish writes the new content once, partitioned by year, into a fresh version
folder, computes a checksum per year from there and compares it with the current
manifest.  Changed years stay where they were written; the others keep their old
files and their new copies are removed.  The new manifest is then
written under a temporary name and renamed into place, which makes every
changed year visible at once.  A run stopped before that rename leaves an
unreferenced version folder behind and the old manifest in force, so rerunning
gives the same table with no year lost or doubled; rerunning with the same
input leaves everything as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.context import join_dimension
from seqforge.sources import storage

MANIFEST_DIR = "_manifest"

# Most corrected keys that are sent to every task; they travel as 8-byte hashes.
BROADCAST_MAX_KEYS = 6_000_000


def current_manifest(root: str) -> dict:
    """The manifest in force: ``{"sequence": n, "years": {year: {...}}}``."""
    _, record = storage.latest_record(f"{root}/{MANIFEST_DIR}")
    return record or {"sequence": 0, "years": {}}


def year_checksums(df: DataFrame, year_col: str = "year") -> dict[int, dict]:
    """Row count and order-independent content hashes per year (one row per year)."""
    # The hash skips nulls; their places are hashed too, so a value that moves to another column shows.
    h = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    rows = (df.groupBy(year_col)
            .agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(h).alias("xor"),
                 F.sum(F.pmod(h, F.lit(2147483647))).alias("mod_sum"))
            .collect())
    return {int(r[year_col]): {"rows": r["rows"], "checksum": f"{r['xor']}:{r['mod_sum']}"}
            for r in rows}


def publish_by_year(spark: SparkSession, df: DataFrame, root: str, year_col: str = "year",
                    only: list[int] | None = None) -> dict:
    """Publish ``df`` (which holds ``year_col``) under ``root``; returns the manifest.

    ``only`` names the years that ``df`` covers; the others stay as published.
    """
    manifest = current_manifest(root)
    version = f"v-{manifest['sequence'] + 1:010d}-{uuid.uuid4().hex[:8]}"
    target = f"{root}/data/{version}"
    (df.withColumn("_year", F.col(year_col))
     .hint("rebalance", "_year")  # few files a year, and several tasks for a large one
     .write.partitionBy("_year").parquet(target))
    sums = year_checksums(spark.read.schema(df.schema).parquet(target).select(df.columns), year_col)
    old = {int(y): v for y, v in manifest["years"].items()}
    changed = sorted(y for y, v in sums.items() if old.get(y, {}).get("checksum") != v["checksum"])
    kept = set() if only is None else set(old) - set(only)
    dropped = sorted(set(old) - set(sums) - kept)
    for unused in [f"{target}/_year={y}" for y in sums if y not in changed] if changed else [target]:
        storage.remove(unused)
    if not changed and not dropped:
        return manifest
    years = {y: v for y, v in old.items() if (y in sums or y in kept) and y not in changed}
    for y in changed:
        years[y] = {**sums[y], "path": f"{target}/_year={y}"}
    new_manifest = {"sequence": manifest["sequence"] + 1,
                    "years": {str(y): years[y] for y in sorted(years)}}
    storage.publish_record(f"{root}/{MANIFEST_DIR}", new_manifest["sequence"], new_manifest)
    return new_manifest


def read_published(spark: SparkSession, root: str, schema=None, only: list[int] | None = None) -> DataFrame:
    """The published table, or ``only`` some of its years, as the current manifest defines it."""
    manifest = current_manifest(root)
    paths = [v["path"] for y, v in sorted(manifest["years"].items()) if only is None or int(y) in only]
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"nothing published under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def split_by_problem(checked: DataFrame, root: str, problem: str = "problem") -> tuple[str, str]:
    """Write validated rows as ``<root>/curated`` and ``<root>/quarantine`` in one pass.

    Rows are written once, partitioned by whether ``problem`` is set; the two
    partition folders are then published under the table names.  Returns the
    two table paths.
    """
    staged = f"{root}/_staged"
    status = F.when(F.col(problem).isNull(), F.lit("curated")).otherwise(F.lit("quarantine"))
    checked.withColumn("_status", status).write.partitionBy("_status").parquet(staged)
    for name in ("curated", "quarantine"):
        src = f"{staged}/_status={name}"
        dst = f"{root}/{name}"
        if storage.exists(src):
            storage.move(src, dst)
        else:
            checked.where(F.lit(False)).write.parquet(dst)
    return f"{root}/curated", f"{root}/quarantine"


def merge_corrections(spark: SparkSession, root: str, merged: DataFrame,
                      corrections: DataFrame) -> dict:
    """Merge corrections into the curated table under ``root``, year by year.

    When the table does not exist yet it is first published from the merged
    readings as they are (nothing corrected); later calls do not read them.
    The years that the corrections touch are read from the table, corrected and
    published again; every other year keeps its files.  Within those years only readings
    that may have a correction are joined to them, the rest is copied.  Corrections of earlier
    calls stay in force unless a new one wins over them.  Returns the manifest
    in force afterwards; ``read_curated`` reads the table.
    """
    from seqforge.operators.cleaning import KEY, correct_again, upsert_corrections

    with_year = lambda df: df.withColumn("year", F.year("date"))
    untouched = with_year(upsert_corrections(merged, corrections.where(F.lit(False))))
    if not current_manifest(root)["years"]:
        publish_by_year(spark, untouched, root)
    years = [r[0] for r in corrections.select(F.year("date")).distinct().collect()]
    if not years:
        return current_manifest(root)
    # Readings that only share a hash with a corrected key pass through the correction unchanged.
    key = F.xxhash64(*KEY).alias("_key")
    curated = read_published(spark, root, untouched.schema, years).drop("year").select("*", key)
    part = lambda how: join_dimension(curated, corrections.select(key).distinct(), "_key", how, BROADCAST_MAX_KEYS).drop("_key")
    content = correct_again(part("left_semi"), corrections).unionByName(part("left_anti"))
    return publish_by_year(spark, with_year(content), root, only=years)


def read_curated(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The curated table under ``root`` without withdrawn readings.

    With its ``schema`` a table that holds no year yet reads as empty.
    """
    return read_published(spark, root, schema).where(~F.col("withdrawn")).drop("withdrawn", "year")
