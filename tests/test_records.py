"""TFRecord framing and Example encoding: known bytes, round trips and corrupt files."""

from __future__ import annotations

import io
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqforge import jobs
from seqforge.functions.crc32c import crc32c, mask
from seqforge.functions.example_blocks import Block, decode_block, encode_block, frame_records, read_blocks
from seqforge.functions.example_codec import BYTES, FLOAT, INT64, Feature, RecordError, decode_example, encode_example
from seqforge.sources import tfrecord

KNOWN_RECORD = bytes.fromhex("1100000000000000" "9d6db52e" "0a0f0a0d0a0178120812060a040000803f"
                             "fce1bb1b")


def test_crc32c_known_value():
    assert crc32c(b"123456789") == 0xE3069283


def test_known_record_bytes():
    payload = encode_example([("x", FLOAT, [1.0])])
    assert frame_records([payload]) == KNOWN_RECORD
    assert mask(crc32c(struct.pack("<Q", len(payload)))) == 0x2EB56D9D


def test_example_round_trip():
    payload = encode_example([("id", BYTES, [b"ST1"]), ("date", INT64, [-3, 0, 2 ** 40]),
                              ("t", FLOAT, [1.5, -2.25]), ("empty", FLOAT, [])])
    parsed = decode_example(payload)
    assert parsed["id"] == ("bytes", [b"ST1"])
    assert parsed["date"] == ("int64", [-3, 0, 2 ** 40])
    assert parsed["t"] == ("float", [1.5, -2.25])
    assert parsed["empty"][1] == []


def test_stream_reader_rejects_corruption():
    # Made-up records, then deliberately corrupted and truncated copies.
    good = frame_records([encode_example([("x", FLOAT, [float(i)])]) for i in range(5)])
    for size in (1, 20, 60, 10_000):
        assert sum(len(b) for b in read_blocks(io.BytesIO(good), "f", size)) == 5
    flipped = bytearray(good)
    flipped[20] ^= 0xFF
    with pytest.raises(ValueError, match="checksum"):
        list(read_blocks(io.BytesIO(bytes(flipped)), "bad-file"))
    with pytest.raises(ValueError, match="truncated"):
        list(read_blocks(io.BytesIO(good[:-3]), "short-file"))
    assert list(read_blocks(io.BytesIO(b""), "empty")) == []
    flipped = bytearray(good)
    flipped[7] = 0x7F  # an absurd length is noticed before that much is read
    with pytest.raises(ValueError, match="length checksum"):
        list(read_blocks(io.BytesIO(bytes(flipped)), "bad-length"))


FEATURES = [Feature("id", BYTES), Feature("date", INT64), Feature("latitude", FLOAT),
            Feature("longitude", FLOAT), Feature("duration", FLOAT, True),
            Feature("temperature", FLOAT, True)]


def test_export_round_trips_training_examples(spark, sf01):
    exported = jobs.export_tfrecord(spark, sf01)
    expected = jobs.project_schema(spark, sf01).join(
        jobs.build_examples(spark, sf01).where(F.col("mode").contains("training")).select("id", "date"),
        ["id", "date"], "left_semi")
    assert sorted(map(tuple, exported.collect())) == sorted(map(tuple, expected.collect()))


def test_written_shards_and_failures(spark, scratch):
    # Made-up examples; one shard is later truncated on purpose.
    rows = spark.createDataFrame([("a", 1, 1.0, 2.0, [0.0], [1.0]), ("b", 2, 3.0, 4.0, [], [])],
                                 "id string, date int, latitude float, longitude float, "
                                 "duration array<float>, temperature array<float>")
    path = os.path.join(scratch, "records")
    tfrecord.write_records(rows.repartition(3), path)
    names = sorted(os.listdir(path))
    assert names == [tfrecord.SHARD_LIST, "part-00000-of-00003", "part-00001-of-00003", "part-00002-of-00003"]
    back = tfrecord.read_records(spark, path, FEATURES).orderBy("id").collect()
    assert [(r["id"], r["date"], list(r["temperature"])) for r in back] == [(b"a", 1, [1.0]), (b"b", 2, [])]
    with pytest.raises(FileExistsError):
        tfrecord.write_records(rows, path)
    # An empty file gives no rows; a truncated one fails naming the file.
    open(os.path.join(path, "part-00009-of-00010"), "wb").close()
    assert tfrecord.read_records(spark, path, FEATURES, listed=False).count() == 2
    victim = next(p for n in names[1:] if os.path.getsize(p := os.path.join(path, n)))
    data = open(victim, "rb").read()
    with open(victim, "wb") as fh:
        fh.write(data[:-2])
    with pytest.raises(Exception, match=os.path.basename(victim)):
        tfrecord.read_records(spark, path, FEATURES).collect()


def test_unfinished_writes_cannot_be_read(spark, scratch):
    path = os.path.join(scratch, "stopped")
    tfrecord.write_records(spark.range(4).repartition(2), path)
    features = [Feature("id", INT64)]
    assert sorted(r["id"] for r in tfrecord.read_records(spark, path, features).collect()) == [0, 1, 2, 3]
    # What a stop while the shards were renamed would leave: some shards and no list.
    os.rename(os.path.join(path, tfrecord.SHARD_LIST), os.path.join(scratch, "list"))
    with pytest.raises(Exception, match="no finished record files"):
        tfrecord.read_records(spark, path, features).collect()


def block_of(payloads: list[bytes]) -> Block:
    (block,) = read_blocks(io.BytesIO(frame_records(payloads)), "f", 10 ** 9)
    return block


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(
    st.binary(max_size=200), st.integers(-2 ** 63, 2 ** 63 - 1), st.floats(width=32, allow_nan=False),
    st.lists(st.floats(width=32, allow_nan=False), max_size=40), st.lists(st.integers(-2 ** 63, 2 ** 63 - 1), max_size=5),
    st.lists(st.binary(max_size=3), max_size=3)), min_size=1, max_size=8), st.booleans())
def test_blocks_equal_single_records(rows, with_strings):
    features = [Feature("b", BYTES), Feature("i", INT64), Feature("f", FLOAT), Feature("fs", FLOAT, True),
                Feature("is", INT64, True), Feature("bs", BYTES, True)][:6 if with_strings else 5]
    types = [pa.binary(), pa.int64(), pa.float32(), pa.list_(pa.float32()), pa.list_(pa.int64()), pa.list_(pa.binary())]
    columns = [pa.array(c, t) for c, t in zip(list(zip(*rows))[:len(features)], types)]
    payloads = encode_block(features, columns)
    assert payloads == [encode_example([(f.name, f.kind, v if f.sequence else [v]) for f, v in zip(features, row)])
                        for row in rows]
    assert [c.to_pylist() for c in decode_block(block_of(payloads), features, "f")] == [c.to_pylist() for c in columns]
    assert [c.to_pylist() for c in decode_block(block_of(payloads), features[2:0:-1], "f")] == [
        columns[2].to_pylist(), columns[1].to_pylist()]


def test_other_layouts_and_wrong_features():
    """Records laid out by hand: unpacked floats, features in another order, missing and extra ones."""
    unpacked = bytes.fromhex("0a13" "0a11" "0a0178" "120c" "120a" "0d0000803f" "0d00000040")
    plain = encode_example([("y", INT64, [5]), ("x", FLOAT, [3.0])])
    xs = [Feature("x", FLOAT, True)]
    assert decode_block(block_of([unpacked, plain]), xs, "f")[0].to_pylist() == [[1.0, 2.0], [3.0]]
    assert decode_block(block_of([plain]), [Feature("z", FLOAT, True)], "f")[0].to_pylist() == [[]]
    for wrong, message in ((Feature("x", INT64), "declared int64"), (Feature("z", BYTES), "0 values"),
                           (Feature("z", FLOAT), "record 7: scalar feature z")):
        with pytest.raises(RecordError, match=message):
            decode_block(block_of([plain]), [wrong], "f", 7)
    with pytest.raises(RecordError):
        decode_block(block_of([plain[:-2]]), xs, "f")


def test_missing_scalar_is_an_error(spark, scratch):
    path = os.path.join(scratch, "partial")
    os.makedirs(path)
    with open(os.path.join(path, "part-00000-of-00001"), "wb") as fh:
        fh.write(frame_records([encode_example([("id", BYTES, [b"x"])])]))
    with pytest.raises(Exception, match="scalar feature date"):
        tfrecord.read_records(spark, path, FEATURES, listed=False).collect()
