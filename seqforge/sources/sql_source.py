"""A user's SQL file as the input of a job.

The SQL runs in Spark's dialect over temporary views registered under the
names it uses; the FarmHash fingerprint is available as ``farm_fingerprint``.
CTEs, windows and joins are planned by Catalyst like any DataFrame job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seqforge.functions.fingerprint import _fingerprint_udf

RECIPES = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "recipes")


def recipe_text(name: str) -> str:
    """Text of a bundled SQL recipe (``recipes/<name>.spark.sql``)."""
    with open(os.path.join(RECIPES, f"{name}.spark.sql"), encoding="utf-8") as fh:
        return fh.read()


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame]) -> DataFrame:
    """Register ``views`` and the fingerprint function, then plan ``text``."""
    spark.udf.register("farm_fingerprint", _fingerprint_udf)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
