"""FarmHash Fingerprint64 against known values and Guava's independent implementation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from seqforge.functions.fingerprint import fingerprint64, fingerprint64_bytes, hash_bucket

KNOWN = [
    (b"", -7286425919675154353, 53),
    (b"3true", -4880158226897771312, 12),
    (b"1footrue", -1541654101129638711, 11),
    (b"ST000000001", 1347748559564552356, 56),
    (b"ST000000002", 5004093757329179808, 8),
    (b"ST000000003", -6042180400538948187, 87),
    (b"a" * 17, -854933946488279485, 85),
    (b"a" * 33, -1135628072015325867, 67),
    (b"a" * 65, 7778058094944459892, 92),
]


@pytest.mark.parametrize("data,expected,bucket", KNOWN)
def test_known_values(data, expected, bucket):
    got = int(fingerprint64_bytes([data])[0])
    assert got == expected
    assert abs(got) % 100 == bucket


def test_matches_guava_on_every_length_branch(spark):
    hashing = spark.sparkContext._jvm.com.google.common.hash.Hashing
    fp = hashing.farmHashFingerprint64()
    rng = random.Random(7)
    samples = [bytes(rng.randrange(256) for _ in range(n)) for n in range(0, 300)]
    samples += ["éß漢字 ".encode("utf-8") * k for k in (1, 3, 9)]
    ours = fingerprint64_bytes(samples)
    for data, got in zip(samples, ours):
        assert int(got) == fp.hashBytes(bytearray(data)).asLong(), len(data)


def test_column_function_and_buckets(spark):
    df = spark.createDataFrame([("ST000000001",), ("ST000000003",), (None,), ("",)], "id string")
    rows = df.select("id", fingerprint64(F.col("id")).alias("h")) \
        .select("id", "h", hash_bucket(F.col("h")).alias("b")).collect()
    got = {r["id"]: (r["h"], r["b"]) for r in rows}
    assert got["ST000000001"] == (1347748559564552356, 56)
    assert got["ST000000003"] == (-6042180400538948187, 87)
    assert got[""] == (-7286425919675154353, 53)
    assert got[None] == (None, None)


def test_bucket_of_minimum_long(spark):
    df = spark.createDataFrame([(-(2 ** 63),)], "h long")
    assert df.select(hash_bucket(F.col("h")).alias("b")).first()["b"] == 8
