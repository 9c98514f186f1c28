"""TFRecord files of serialised Examples as a Spark data source.

A record file is a sequence of records: 8-byte little-endian length, masked
CRC32C of those 8 bytes, the payload, masked CRC32C of the payload.

Reading: one input partition per file (record files cannot be split), rows
``(shard, position, <features>)`` decoded by a declared feature list and handed to
Spark as Arrow batches, with both checksums of every record verified.  A
truncated or corrupt file fails the job with the file's name; an empty file
gives no rows.

Writing: each task writes its rows to a file under ``_temporary/<job>/``
named by partition and attempt.  Only the application's ``commit``, which receives
one message per partition from the attempt that succeeded, renames those files
to ``part-NNNNN-of-MMMMM``; a retried or speculative attempt therefore never
leaves a duplicate shard.  The list of shards is written last and the reader goes
by it, so a write that stops at any point leaves all shards or none.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import (ArrayType, BinaryType, DataType, DateType, DoubleType, FloatType,
                               IntegerType, LongType, StringType, StructField, StructType)

from seqforge.context import qualified
from seqforge.functions.example_blocks import decode_block, encode_block, frame_records, read_blocks
from seqforge.functions.example_codec import BYTES, FLOAT, INT64, Feature
from seqforge.sources import storage

FORMAT = "seqforge_tfrecord"
SHARD_LIST = "_SHARDS.json"
_SPARK_TYPES = {FLOAT: FloatType(), INT64: LongType(), BYTES: BinaryType()}


def _locate(address: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a full address, for tasks, which cannot reach Spark's own."""
    if address.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + address[len("file:"):].lstrip("/")
    if "://" not in address:
        return pafs.LocalFileSystem(), address
    scheme, rest = address.split("://", 1)
    return pafs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")


def features_option(features: list[Feature]) -> str:
    return json.dumps([{"name": f.name, "kind": f.kind, "sequence": f.sequence} for f in features])


def _parse_features(text: str | None) -> list[Feature]:
    if not text:
        return []
    return [Feature(d["name"], d["kind"], bool(d.get("sequence", False))) for d in json.loads(text)]


@dataclass
class _FilePartition(InputPartition):
    path: str


class _Reader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"].rstrip("/")
        self.features = _parse_features(options.get("features"))
        self.listed = options.get("listed", "true") == "true"

    def partitions(self):
        fs, path = _locate(self.path)
        if self.listed:
            if fs.get_file_info(f"{path}/{SHARD_LIST}").type == pafs.FileType.NotFound:
                raise FileNotFoundError(f"no finished record files in {self.path}")
            with fs.open_input_stream(f"{path}/{SHARD_LIST}") as file:
                names = [s["name"] for s in json.load(file)["shards"]]
        else:
            names = sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(path))
                           if i.type == pafs.FileType.File and i.base_name[0] not in "_.")
        return [_FilePartition(f"{self.path}/{name}") for name in names]

    def read(self, partition: _FilePartition):
        fs, path = _locate(partition.path)
        shard = partition.path.rsplit("/", 1)[-1]
        position = 0
        with fs.open_input_stream(path) as stream:
            for block in read_blocks(stream, partition.path):
                columns = (decode_block(block, self.features, partition.path, position) if self.features
                           else [pa.array(block.payloads(), pa.binary())])
                names = [f.name for f in self.features] or ["record"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(block)), pa.array(np.arange(position, position + len(block))), *columns],
                    names=["shard", "position", *names])
                position += len(block)


@dataclass
class _Written(WriterCommitMessage):
    partition: int
    temp_path: str
    records: int


def _encoding(dtype: DataType) -> tuple[str, bool]:
    if isinstance(dtype, ArrayType):
        kind, _ = _encoding(dtype.elementType)
        return kind, True
    if isinstance(dtype, (FloatType, DoubleType)):
        return FLOAT, False
    if isinstance(dtype, (LongType, IntegerType, DateType)):
        return INT64, False
    if isinstance(dtype, (StringType, BinaryType)):
        return BYTES, False
    raise ValueError(f"type {dtype.simpleString()} cannot be stored in an Example")


def _storable(column: pa.Array, dtype: DataType) -> pa.Array:
    """Dates as day numbers, as Examples know only numbers and bytes."""
    inner = dtype.elementType if isinstance(dtype, ArrayType) else dtype
    if isinstance(inner, DateType):
        column = column.cast(pa.list_(pa.int32()) if isinstance(dtype, ArrayType) else pa.int32())
    return column


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"].rstrip("/")
        self.job = options.get("job_id") or uuid.uuid4().hex
        self.schema = schema
        self.features = features_for(schema)

    def _temp_dir(self) -> str:
        return f"{self.path}/_temporary/{self.job}"

    def write(self, iterator):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        pid, attempt = ctx.partitionId(), ctx.attemptNumber()
        temp_path = f"{self._temp_dir()}/{pid:05d}-{attempt}-{uuid.uuid4().hex[:8]}"
        fs, local = _locate(temp_path)
        fs.create_dir(local.rsplit("/", 1)[0], recursive=True)
        count = 0
        with fs.open_output_stream(local) as out:
            for batch in iterator:
                columns = [_storable(c, f.dataType) for c, f in zip(batch.columns, self.schema.fields, strict=True)]
                out.write(frame_records(encode_block(self.features, columns)))
                count += batch.num_rows
        return _Written(pid, temp_path, count)

    def commit(self, messages):
        fs, folder = _locate(self.path)
        shards = []
        for m in sorted(messages, key=lambda m: m.partition):
            name = f"part-{m.partition:05d}-of-{len(messages):05d}"
            fs.move(_locate(m.temp_path)[1], f"{folder}/{name}")
            shards.append({"name": name, "records": m.records})
        fs.create_dir(_locate(self._temp_dir())[1], recursive=True)
        written = f"{_locate(self._temp_dir())[1]}/{SHARD_LIST}"
        with fs.open_output_stream(written) as file:
            file.write(json.dumps({"shards": shards}).encode())
        fs.move(written, f"{folder}/{SHARD_LIST}")
        self._cleanup()

    def abort(self, messages):
        self._cleanup()

    def _cleanup(self) -> None:
        fs, temp = _locate(self._temp_dir())
        if fs.get_file_info(temp).type != pafs.FileType.NotFound:
            fs.delete_dir(temp)
        parent = temp.rsplit("/", 1)[0]
        info = fs.get_file_info(parent)
        if info.type == pafs.FileType.Directory and not fs.get_file_info(
                pafs.FileSelector(parent, recursive=False)):
            fs.delete_dir(parent)


class TFRecordSource(DataSource):
    """``spark.read.format(FORMAT)`` / ``df.write.format(FORMAT)`` for TFRecord files.

    Options: ``path``; for reading, ``features`` (JSON list of name, kind
    and sequence flag) to decode Examples, else raw ``record`` bytes, and
    ``listed``, "false" for files that came without a list of shards.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        features = _parse_features(self.options.get("features"))
        fields = [StructField("shard", StringType()), StructField("position", LongType())]
        if not features:
            return StructType(fields + [StructField("record", BinaryType())])
        for f in features:
            base = _SPARK_TYPES[f.kind]
            fields.append(StructField(f.name, ArrayType(base) if f.sequence else base))
        return StructType(fields)

    def reader(self, schema: StructType):
        return _Reader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool):
        return _Writer(self.options, schema)


def register(spark: SparkSession) -> None:
    """Make the TFRecord format available to ``spark.read`` and ``df.write``."""
    spark.dataSource.register(TFRecordSource)


def write_records(df: DataFrame, path: str) -> None:
    """Write each partition of ``df`` as one TFRecord shard under a new folder ``path``."""
    if storage.list_files(path):
        raise FileExistsError(f"{path} already holds files")
    register(df.sparkSession)
    df.write.format(FORMAT).mode("append").option("path", qualified(df.sparkSession, path)) \
        .option("job_id", uuid.uuid4().hex).save()


def read_records(spark: SparkSession, path: str, features: list[Feature] | None = None,
                 listed: bool = True) -> DataFrame:
    """Rows of every record file in ``path``, decoded by ``features`` when given.

    Only a finished ``write_records`` can be read.  ``listed=False`` takes all
    files there instead, for folders that other programs wrote.
    """
    register(spark)
    reader = spark.read.format(FORMAT).option("path", qualified(spark, path)).option("listed", str(listed).lower())
    if features:
        reader = reader.option("features", features_option(features))
    return reader.load()


def features_for(schema: StructType) -> list[Feature]:
    """Declared Example features for the columns of a Spark schema."""
    out = []
    for f in schema.fields:
        kind, sequence = _encoding(f.dataType)
        out.append(Feature(f.name, kind, sequence))
    return out


def restore_types(schema: StructType) -> list:
    """Columns that turn decoded features back into the schema's types."""
    from pyspark.sql import functions as F

    cols = []
    for f in schema.fields:
        col = F.col(f.name)
        inner = f.dataType.elementType if isinstance(f.dataType, ArrayType) else f.dataType
        if isinstance(inner, DateType):
            col = (F.transform(col, lambda d: F.date_from_unix_date(d.cast("int")))
                   if isinstance(f.dataType, ArrayType) else F.date_from_unix_date(col.cast("int")))
        elif isinstance(inner, StringType):
            col = (F.transform(col, lambda b: b.cast("string"))
                   if isinstance(f.dataType, ArrayType) else col.cast("string"))
        cols.append(col.cast(f.dataType).alias(f.name))
    return cols
