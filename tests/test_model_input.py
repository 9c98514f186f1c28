"""Model input assembled from fields, with values worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from seqforge import jobs
from seqforge.operators.schema import Schema, assemble_context, assemble_sequence

SCHEMA = Schema.parse([{"name": "wind", "kind": "float32"}, {"name": "name", "kind": "string"},
                       {"name": "age", "kind": "int64"}, {"name": "rain", "kind": ["float32"]},
                       {"name": "heat", "kind": ["float32"]}])
DAY = datetime.date(2020, 1, 1)


def rows(spark, *found):
    return spark.createDataFrame([("a", DAY, *r) for r in found],
                                 "id string, date date, wind float, name string, age long, rain array<float>, heat array<float>")


def test_context_holds_numbers_in_order_of_names(spark):
    (found,) = assemble_context(rows(spark, (1.5, "x", 7, [], [])), SCHEMA).collect()
    assert tuple(found) == ("a", DAY, [7.0, 1.5], 2)
    with pytest.raises(Exception, match="null field wind"):
        assemble_context(rows(spark, (None, "x", 7, [], [])), SCHEMA).collect()


def test_sequence_is_a_matrix_of_time_by_feature(spark):
    found = assemble_sequence(rows(spark, (0.0, "", 0, [1.0, 2.0], [3.0, 4.5]), (0.0, "", 0, [], [])), SCHEMA).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [("a", DAY, [[3.0, 1.0], [4.5, 2.0]], 2), ("a", DAY, [], 0)], key=repr)
    with pytest.raises(Exception, match="differ in length"):
        assemble_sequence(rows(spark, (0.0, "", 0, [1.0], [])), SCHEMA).collect()


def test_saved_statistics_scale_like_the_reader(spark, sf01):
    saved = {(r["id"], r["date"]): r for r in jobs.apply_saved_transform(spark, sf01).collect()}
    read = jobs.transform_on_read(spark, sf01).collect()
    assert saved and saved.keys() == {(r["id"], r["date"]) for r in read}
    for r in read:
        for field in ("latitude", "longitude", "duration", "temperature"):
            assert r[field] == pytest.approx(saved[r["id"], r["date"]][field], rel=1e-4, abs=1e-4)
