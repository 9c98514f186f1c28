"""Where rows and intermediate tables of the corpus operators lie."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.context import hadoop_path, materialize, workspace


def located(rows: DataFrame, folder: str | None = None) -> tuple[DataFrame, Column]:
    """The rows, and a column with the file and the position in it of each.

    Rows that do not come straight from Parquet files are written first, to ``folder`` or,
    for the life of the session, to the shared workspace.
    """
    try:
        place = rows.metadataColumn("_metadata")
        rows.select(place["row_index"])
    except AnalysisException:
        if folder is None:
            rows = materialize(rows, "located-rows")
        else:
            rows.write.parquet(folder)
            rows = rows.sparkSession.read.parquet(folder)
        place = rows.metadataColumn("_metadata")
    return rows, F.struct(place["file_path"].alias("file"), place["row_index"].alias("row"))


class Intermediate:
    """Tables that one operator writes for itself, and removes once its result is written."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def keep(self, rows: DataFrame, purpose: str) -> DataFrame:
        """``rows``, written to the shared workspace and read back."""
        self.paths.append(workspace(self.spark, purpose))
        rows.write.parquet(self.paths[-1])
        return self.spark.read.parquet(self.paths[-1])

    def remove(self) -> None:
        while self.paths:
            files, path = hadoop_path(self.spark, self.paths.pop())
            files.delete(path, True)
