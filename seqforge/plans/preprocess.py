"""Preprocessing run: fit scaling statistics and write every output mode.

From one configuration: validate it, build the examples once (written to the
shared checkpoint folder so every mode reads the same rows and a lost
executor never recomputes the source query), fit all analysis modes in one
aggregation, then per output mode filter, scale, cast to the declared schema,
optionally shuffle into seeded shards and write.  The run folder is reserved
before the first write and the commit marker is written last.

``read_config`` takes the configuration from a JSON file, so that other examples,
fields or modes need another file and no code::

    {"data": {"path": "examples.sql",
              "schema": [{"name": "latitude", "kind": "float32"},
                         {"name": "temperature", "kind": ["float32"], "transform": "z"}]},
     "modes": [{"name": "analysis"},
               {"name": "training", "transform": "analysis", "shuffle": true},
               {"name": "testing", "transform": "identity"}],
     "output": {"path": "hdfs:///runs/%Y-%m-%d-%H-%M-%S"}}
"""

from __future__ import annotations

import datetime
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.context import materialize
from seqforge.operators.ordering import shuffled_shards
from seqforge.operators.scaling import (IDENTITY, apply_zscore, fit_zscore, has_label,
                                        require_fitted)
from seqforge.operators.schema import WEATHER_SCHEMA, Schema, project_schema
from seqforge.sources import runs, sql_source, storage

KEYS = ("id", "date")


@dataclass(frozen=True)
class Mode:
    """A named subset of the examples.

    Without ``transform`` it is an analysis mode: statistics are fitted on it
    and no examples are written.  With one it is an output mode: its rows are
    written, scaled by the named analysis mode, or unchanged for ``identity``.
    """

    name: str
    transform: str | None = None
    shuffle: bool = False


@dataclass(frozen=True)
class RunConfig:
    """One preprocessing run: output root, field schema, modes, shard count and seed.

    Runs get a folder below ``output_root`` that ``run_name`` names, with the
    start time in place of its ``strftime`` fields.
    """
    output_root: str
    schema: Schema = WEATHER_SCHEMA
    modes: tuple[Mode, ...] = (
        Mode("analysis"),
        Mode("training", transform="analysis", shuffle=True),
        Mode("validation", transform="analysis"),
        Mode("testing", transform=IDENTITY),
    )
    shards: int = 16
    seed: int = 0
    keys: tuple[str, ...] = KEYS
    substring_match: bool = False
    format: str = "parquet"
    run_name: str = runs.RUN_NAME_FORMAT

    @property
    def analysis_modes(self) -> list[str]:
        return [m.name for m in self.modes if m.transform is None]

    @property
    def output_modes(self) -> list[Mode]:
        return [m for m in self.modes if m.transform is not None]

    def validate(self) -> None:
        """Fail before any job on unknown transforms, analysis names or duplicates."""
        names = [m.name for m in self.modes]
        if len(set(names)) != len(names):
            raise ValueError("mode names must be unique")
        if bad := [n for n in names if not n or "/" in n or "," in n or n.startswith(("_", "."))]:
            raise ValueError(f"mode names cannot name folders: {bad}")
        analysis = set(self.analysis_modes)
        for m in self.output_modes:
            if m.transform != IDENTITY and m.transform not in analysis:
                raise ValueError(f"mode {m.name!r} names unknown transform {m.transform!r}")
        for f in self.schema.fields:
            if f.transform not in (None, "z"):
                raise ValueError(f"field {f.name!r} has unknown transform {f.transform!r}")
        if self.shards < 1:
            raise ValueError("shard count must be positive")
        if self.format not in ("parquet", "tfrecord"):
            raise ValueError(f"unknown storage format {self.format!r}")


def _z_fields(schema: Schema) -> tuple[list[str], list[str]]:
    scalars = [f.name for f in schema.scalars() if f.transform == "z"]
    sequences = [f.name for f in schema.sequences() if f.transform == "z"]
    return scalars, sequences


def mode_rows(examples: DataFrame, name: str, substring: bool = False) -> DataFrame:
    """Rows of one mode: whole comma-separated labels, or substring matching."""
    if substring:
        return examples.where(F.col("mode").contains(name))
    return examples.where(has_label(F.col("mode"), name))


def fit_transforms(examples: DataFrame, config: RunConfig) -> DataFrame:
    """Statistics table ``(transform, field, count, mean, variance)`` of all analysis modes."""
    scalars, sequences = _z_fields(config.schema)
    return fit_zscore(examples, config.analysis_modes, scalars, sequences)


def load_statistics(stats: DataFrame, mode: str, fields: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Collect one transform's statistics: one row per field, bounded by the schema."""
    rows = stats.where(F.col("transform") == mode).collect()
    return require_fitted(rows, [mode], fields)[mode]


def write_statistics(stats: DataFrame, path: str, scaled_schema: dict) -> None:
    """Write a statistics table and the scaled example schema as JSON beside it."""
    stats.coalesce(1).write.mode("errorifexists").parquet(f"{path}/statistics")
    storage.write_text(f"{path}/schema.json", json.dumps(scaled_schema))


def write_statistics_rows(rows: list, path: str, scaled_schema: dict) -> None:
    """Write collected statistics rows (one per mode and field) as a Parquet table.

    The rows are bounded by the configuration, so they are written directly
    instead of through a Spark job.
    """
    table = pa.table({
        "transform": pa.array([r["transform"] for r in rows], pa.string()),
        "field": pa.array([r["field"] for r in rows], pa.string()),
        "count": pa.array([r["count"] for r in rows], pa.int64()),
        "mean": pa.array([r["mean"] for r in rows], pa.float64()),
        "variance": pa.array([r["variance"] for r in rows], pa.float64()),
    })
    file = pa.BufferOutputStream()
    pq.write_table(table, file)
    storage.write_bytes(f"{path}/statistics/part-00000.parquet", file.getvalue().to_pybytes())
    storage.write_text(f"{path}/schema.json", json.dumps(scaled_schema))


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """The statistics table saved under a transform folder."""
    return spark.read.parquet(f"{path}/statistics")


def scale_mode(rows: DataFrame, config: RunConfig, transform: str,
               statistics: dict[str, dict[str, tuple[float, float]]]) -> DataFrame:
    """Scale one mode's rows (or leave them for ``identity``) and cast to the schema."""
    scalars, sequences = _z_fields(config.schema)
    if transform != IDENTITY:
        rows = apply_zscore(rows, statistics[transform], scalars, sequences, store_float=False)
    return project_schema(rows, config.schema, config.keys)


def preprocess_run(spark: SparkSession, examples: DataFrame, config: RunConfig,
                   clock: Callable[[], datetime.datetime] | None = None, stored: bool = False) -> str:
    """Fit, transform and write one new run; returns the committed run path.

    ``stored`` says that the examples are read from a table, so they are not written once more.
    """
    config.validate()
    run = runs.run_path(f"{config.output_root.rstrip('/')}/{config.run_name}", clock)
    runs.refuse_existing(run)
    source = examples if stored else materialize(examples, "run-source")

    fitted_table = fit_transforms(source, config).collect()
    scalars, sequences = _z_fields(config.schema)
    statistics = require_fitted(fitted_table, config.analysis_modes, scalars + sequences)

    runs.reserve(run)
    scaled_schema = config.schema.struct().jsonValue()
    for mode in config.analysis_modes:
        write_statistics_rows([r for r in fitted_table if r["transform"] == mode],
                              runs.mode_transform(run, mode), scaled_schema)

    for mode in config.output_modes:
        rows = mode_rows(source, mode.name, config.substring_match)
        out = scale_mode(rows, config, mode.transform, statistics)
        if mode.shuffle:
            out = shuffled_shards(out, config.shards, config.seed, config.keys)
        target = runs.mode_examples(run, mode.name)
        if config.format == "tfrecord":
            from seqforge.sources import tfrecord
            tfrecord.write_records(out, target)
        else:
            out.write.mode("errorifexists").parquet(target)
        storage.write_text(f"{run}/{mode.name}/mode.json", json.dumps({
            "transform": mode.transform,
            "scaled": mode.transform != IDENTITY,
            "format": config.format,
            "schema": out.schema.jsonValue(),
        }))
    runs.commit(run)
    return run


def _known(section: dict, name: str, required: set[str], optional: set[str] = frozenset()) -> dict:
    """A section of a configuration; missing and unknown entries are errors."""
    if missing := required - section.keys():
        raise ValueError(f"{name} lacks {', '.join(sorted(missing))}")
    if unknown := section.keys() - required - optional:
        raise ValueError(f"{name} has unknown entries {', '.join(sorted(unknown))}")
    return section


def read_config(path: str) -> tuple[str, RunConfig]:
    """SQL text and validated configuration from a JSON file.

    ``data`` names the SQL file (from the configuration's own folder unless the path is absolute)
    and the fields, with ``transform`` "z", "none" or left out.  ``modes`` lists
    analysis modes (without transform) and output modes.  ``output.path`` ends with the folder
    of the run and may hold ``strftime`` fields; ``shards``, ``seed``, ``keys``, ``format`` and
    ``substring_match`` stand beside it.  A ``pipeline`` section for other runners is left unread.
    """
    described = _known(json.loads(storage.read_text(path)), "the configuration", {"data", "modes", "output"}, {"pipeline"})
    data = _known(described["data"], "data", {"path", "schema"})
    output = dict(_known(described["output"], "output", {"path"},
                         {"shards", "seed", "keys", "format", "substring_match"}))
    fields = []
    for spec in data["schema"]:
        _known(spec, "a field", {"name", "kind"}, {"transform"})
        fields.append({**spec, "transform": None if spec.get("transform") == "none" else spec.get("transform")})
    modes = tuple(Mode(**_known(m, "a mode", {"name"}, {"transform", "shuffle"})) for m in described["modes"])
    root, _, name = output.pop("path").rstrip("/").rpartition("/")
    config = RunConfig(root, Schema.parse(fields), modes, run_name=name,
                       **{k: tuple(v) if k == "keys" else v for k, v in output.items()})
    config.validate()
    sql = data["path"]
    if "://" not in sql and not os.path.isabs(sql):
        sql = f"{path.rpartition('/')[0] or '.'}/{sql}"
    return storage.read_text(sql), config


def configured_run(spark: SparkSession, path: str, views: dict[str, DataFrame] | None = None,
                   clock: Callable[[], datetime.datetime] | None = None) -> str:
    """Write the run that a configuration file describes; returns its path.

    The SQL reads ``views`` and whatever the session's catalog holds.  A wrong
    configuration fails before any of it is read.
    """
    text, config = read_config(path)
    return preprocess_run(spark, sql_source.run_sql(spark, text, views or {}), config, clock)
