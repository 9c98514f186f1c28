"""Readers for the input tables: one Parquet file or folder per table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS = "readings"
STATIONS = "stations"
CORRECTIONS = "corrections"
ELEMENT_CODES = "element_codes"
RUN_OBJECTS = "run_objects"
EVENTS = "events"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` lazily; Catalyst prunes its columns."""
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READINGS)


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATIONS)


def corrections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CORRECTIONS)


def element_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ELEMENT_CODES)


def run_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUN_OBJECTS)


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EVENTS)


def select_years(df: DataFrame, first_year: int, last_year: int,
                 date_col: str = "date") -> DataFrame:
    """Keep rows dated in ``first_year..last_year``.

    A table published partitioned by ``year`` is pruned to those partitions;
    otherwise a date range is used, which Parquet can push down to skip row
    groups (``year(date)`` would not push down).
    """
    if "year" in df.columns:
        return df.where(F.col("year").between(first_year, last_year))
    return df.where((F.col(date_col) >= F.lit(datetime.date(first_year, 1, 1)))
                    & (F.col(date_col) <= F.lit(datetime.date(last_year, 12, 31))))
