"""Declared feature schemas: projection, casting and model-input assembly.

A field has a name, a kind and an optional transform.  A scalar kind
(``float32``, ``int64``, ``string``) is a contextual field with exactly one
value per example; a kind given as a one-element list is a sequential field,
an array of that type.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, FloatType, LongType, StringType,
                               StructField, StructType)

KINDS: dict[str, DataType] = {"float32": FloatType(), "int64": LongType(), "string": StringType()}


@dataclass(frozen=True)
class Field:
    """A declared field: name, kind, whether it is a sequence, optional transform."""
    name: str
    kind: str
    sequential: bool = False
    transform: str | None = None

    @staticmethod
    def parse(spec: dict) -> "Field":
        kind = spec["kind"]
        sequential = isinstance(kind, list)
        base = kind[0] if sequential else kind
        if base not in KINDS:
            raise ValueError(f"field {spec['name']!r} has unsupported kind {base!r}")
        transform = spec.get("transform")
        if transform not in (None, "z"):
            raise ValueError(f"field {spec['name']!r} has unknown transform {transform!r}")
        return Field(spec["name"], base, sequential, transform)

    @property
    def spark_type(self) -> DataType:
        base = KINDS[self.kind]
        return ArrayType(base) if self.sequential else base


@dataclass(frozen=True)
class Schema:
    """An ordered set of declared fields."""
    fields: tuple[Field, ...]

    @staticmethod
    def parse(specs: Sequence[dict]) -> "Schema":
        fields = tuple(Field.parse(s) for s in specs)
        names = [f.name for f in fields]
        if len(set(names)) != len(names):
            raise ValueError("field names must be unique")
        return Schema(fields)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def scalars(self) -> list[Field]:
        return [f for f in self.fields if not f.sequential]

    def sequences(self) -> list[Field]:
        return [f for f in self.fields if f.sequential]

    def struct(self, keys: Sequence[StructField] = ()) -> StructType:
        return StructType(list(keys) + [StructField(f.name, f.spark_type, True) for f in self.fields])


# The summer temperature recipe's stored fields.
WEATHER_SCHEMA = Schema.parse([
    {"name": "latitude", "kind": "float32", "transform": "z"},
    {"name": "longitude", "kind": "float32", "transform": "z"},
    {"name": "duration", "kind": ["float32"], "transform": "z"},
    {"name": "temperature", "kind": ["float32"], "transform": "z"},
])


def _required(col: Column, message: str) -> Column:
    return F.when(col.isNull(), F.raise_error(F.lit(message))).otherwise(col)


def _element_check(message: str):
    def check(v: Column) -> Column:
        return _required(v, message)
    return check


def project_schema(df: DataFrame, schema: Schema, keys: Sequence[str] = ("id", "date")) -> DataFrame:
    """Keep the key columns and the declared fields, cast to their kinds.

    A null declared field or a null sequence element fails the job rather than
    producing a row.
    """
    cols = [F.col(k) for k in keys]
    for f in schema.fields:
        src = F.col(f.name)
        if f.sequential:
            checked = F.transform(_required(src, f"null sequence {f.name}"),
                                  _element_check(f"null element in {f.name}"))
            cols.append(checked.cast(f.spark_type).alias(f.name))
        else:
            cols.append(_required(src, f"null field {f.name}").cast(f.spark_type).alias(f.name))
    return df.select(*cols)


def split_scope(df: DataFrame, schema: Schema, keys: Sequence[str] = ("id", "date")) -> DataFrame:
    """Keys plus two structs: ``context`` (scalar fields) and ``sequence`` (sequence fields).

    Fields keep schema order inside each struct.
    """
    context = F.struct(*[F.col(f.name) for f in schema.scalars()]) if schema.scalars() else F.lit(None)
    sequence = F.struct(*[F.col(f.name) for f in schema.sequences()]) if schema.sequences() else F.lit(None)
    return df.select(*keys, context.alias("context"), sequence.alias("sequence"))


def merge_scope(df: DataFrame, schema: Schema, keys: Sequence[str] = ("id", "date")) -> DataFrame:
    """Inverse of ``split_scope``: the fields back as columns in schema order."""
    cols = [F.col(f"context.{f.name}" if not f.sequential else f"sequence.{f.name}").alias(f.name)
            for f in schema.fields]
    return df.select(*keys, *cols)


def assemble_context(df: DataFrame, schema: Schema, keys: Sequence[str] = ("id", "date")) -> DataFrame:
    """Vector of the numeric scalar fields in field-name order, as doubles."""
    names = sorted(f.name for f in schema.scalars() if f.kind != "string")
    vals = [_required(F.col(n), f"null field {n}").cast("double") for n in names]
    return df.select(*keys, F.array(*vals).alias("context"),
                     F.lit(len(names)).cast("int").alias("size"))


def assemble_sequence(df: DataFrame, schema: Schema, keys: Sequence[str] = ("id", "date")) -> DataFrame:
    """Time-by-feature matrix of the numeric sequence fields (sorted by name).

    ``steps[t]`` holds every field's element ``t``; fields of unequal length
    in one row fail the job.
    """
    names = sorted(f.name for f in schema.sequences() if f.kind != "string")
    first = F.size(F.col(names[0]))
    unequal = F.lit(False)
    for n in names[1:]:
        unequal = unequal | (F.size(F.col(n)) != first)
    length = F.when(unequal, F.raise_error(F.lit("sequence fields differ in length"))).otherwise(first)
    zipped = F.arrays_zip(*[F.col(n).alias(n) for n in names])
    steps = F.transform(zipped, lambda s: F.array(*[s[n].cast("double") for n in names]))
    return df.select(*keys, length.alias("length"), steps.alias("steps")) \
        .select(*keys, "steps", F.col("length").cast("int"))
