"""Laws of shuffles, epochs, read order and batches: permutations that ignore partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from seqforge import jobs
from seqforge.operators import ordering
from seqforge.plans import batches


@pytest.fixture(scope="module")
def examples(spark, sf01):
    cached = jobs.build_examples(spark, sf01).cache()
    yield cached
    cached.unpersist()


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_global_positions_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    a = ordering.global_positions(df.repartition(7), ["k"], groups=["g"], partitions=5)
    b = ordering.global_positions(df.repartition(2), ["k"], groups=["g"], partitions=11)
    assert _rows(a, ["g", "k", "position"]) == _rows(b, ["g", "k", "position"])
    for g in range(3):
        pos = sorted(r["position"] for r in a.where(F.col("g") == g).collect())
        assert pos == list(range(len(pos)))


def test_shuffle_rows_laws(spark, examples):
    training = examples.where(F.col("mode").contains("training"))
    a = ordering.shuffle_rows(training.repartition(3), 4, seed=5)
    b = ordering.shuffle_rows(training.repartition(1), 4, seed=5)
    cols = ["id", "date", "shard", "position"]
    assert _rows(a, cols) == _rows(b, cols)
    n = training.count()
    assert a.count() == n
    for shard, grp in a.groupBy("shard").agg(F.collect_list("position").alias("p")).collect():
        assert sorted(grp) == list(range(len(grp)))
        assert abs(len(grp) - n / 4) <= 5 * math.sqrt(n * 0.25 * 0.75)


def test_repeat_epochs_depend_only_on_seed_and_epoch(spark, examples):
    training = examples.where(F.col("mode").contains("training"))
    a = ordering.repeat_epochs(training, start=0, count=3, seed=9)
    b = ordering.repeat_epochs(training, start=2, count=2, seed=9)
    ep2a = _rows(a.where("epoch = 2"), ["id", "date", "rank"])
    ep2b = _rows(b.where("epoch = 2"), ["id", "date", "rank"])
    assert ep2a == ep2b
    n = training.count()
    for e in range(3):
        assert sorted(r["rank"] for r in a.where(F.col("epoch") == e).collect()) == list(range(n))
    order0 = [r["id"] for r in a.where("epoch = 0").orderBy("rank").collect()]
    order1 = [r["id"] for r in a.where("epoch = 1").orderBy("rank").collect()]
    assert order0 != order1
    with pytest.raises(ValueError):
        ordering.repeat_epochs(training, start=0, count=None, seed=1)


def test_padded_batches(spark, examples):
    training = examples.where(F.col("mode").contains("training")).drop("mode")
    out = ordering.batch_examples(training, batch_size=8).collect()
    by_batch = {}
    for r in out:
        by_batch.setdefault(r["batch_id"], []).append(r)
    sizes = [len(v) for _, v in sorted(by_batch.items())]
    assert all(s == 8 for s in sizes[:-1]) and 0 < sizes[-1] <= 8
    for rows in by_batch.values():
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        longest = max(r["temperature_length"] for r in rows)
        for r in rows:
            assert len(r["temperature"]) == longest
            assert all(v == 0.0 for v in r["temperature"][r["temperature_length"]:])
    keys = [(r["id"], r["date"]) for r in sorted(out, key=lambda r: (r["batch_id"], r["slot"]))]
    assert keys == sorted(keys)
    dropped = ordering.batch_examples(training, batch_size=8, drop_remainder=True)
    assert dropped.count() == (len(out) // 8) * 8


def test_run_reader_laws(spark, sf01):
    for name in ("load_batches", "count_examples", "shard_read_order", "buffered_shuffle",
                 "read_run_mode", "preprocess_run"):
        assert getattr(jobs, name)(spark, sf01).count() > 0
    counts = jobs.count_examples(spark, sf01).collect()
    for r in counts:
        assert r["batches"] == math.ceil(r["examples"] / 128)
    order = jobs.shard_read_order(spark, sf01)
    per_epoch = order.groupBy("epoch").agg(F.count(F.lit(1)).alias("n"),
                                          F.collect_list("order").alias("o")).collect()
    for r in per_epoch:
        assert sorted(r["o"]) == list(range(r["n"]))
    # Rows of one shard are read in ascending position.
    for r in order.groupBy("epoch", "shard").agg(
            F.array_sort(F.collect_list(F.struct("order", "position"))).alias("s")).collect():
        positions = [x["position"] for x in r["s"]]
        assert positions == sorted(positions)
    shuffled = jobs.buffered_shuffle(spark, sf01).join(order, ["epoch", "shard", "position"])
    assert shuffled.where(F.floor(F.col("new_order") / 512) != F.floor(F.col("order") / 512)).count() == 0


def test_batches_do_not_depend_on_partitioning(spark, sf01, scratch):
    from seqforge.operators.schema import WEATHER_SCHEMA
    from seqforge.plans import preprocess
    exs = jobs.build_examples(spark, sf01)
    config = preprocess.RunConfig(output_root=scratch, shards=3, seed=2)
    preprocess.preprocess_run(spark, exs, config)
    cols = ["epoch", "batch_id", "slot", "id", "date", "temperature_length"]
    a = batches.load_batches(spark, scratch, "training", 2, 11, WEATHER_SCHEMA, batch_size=8)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = batches.load_batches(spark, scratch, "training", 2, 11, WEATHER_SCHEMA, batch_size=8)
        assert _rows(a, cols) == _rows(b, cols)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_sample_is_reproducible_and_stratified(spark, examples):
    a = ordering.sample_examples(examples.repartition(4), 0.5, seed=3)
    b = ordering.sample_examples(examples.repartition(1), 0.5, seed=3)
    assert _rows(a, ["id", "date"]) == _rows(b, ["id", "date"])
    n = examples.count()
    assert abs(a.count() - n * 0.5) <= 4 * math.sqrt(n * 0.25)


def test_sparse_and_dense_round_trip(spark):
    from seqforge.functions.sequences import dense_from_sparse
    df = spark.createDataFrame([([1, 3], [5.0, 7.0], 5), ([], [], 0), ([0], [2.0], 1)],
                               "indices array<int>, values array<double>, size int")
    got = [list(r[0]) for r in df.select(dense_from_sparse(F.col("indices"), F.col("values"),
                                                           F.col("size"))).collect()]
    assert got == [[-1.0, 5.0, -1.0, 7.0, -1.0], [], [2.0]]
    bad = spark.createDataFrame([([1, 1], [5.0, 7.0], 3)], "indices array<int>, values array<double>, size int")
    with pytest.raises(Exception, match="repeated"):
        bad.select(dense_from_sparse(F.col("indices"), F.col("values"), F.col("size"))).collect()
    out = spark.createDataFrame([([4], [5.0], 3)], "indices array<int>, values array<double>, size int")
    with pytest.raises(Exception, match="outside"):
        out.select(dense_from_sparse(F.col("indices"), F.col("values"), F.col("size"))).collect()


def test_shard_ordered_batches(spark, sf01, scratch):
    from seqforge.operators.schema import WEATHER_SCHEMA
    from seqforge.plans import preprocess
    exs = jobs.build_examples(spark, sf01)
    preprocess.preprocess_run(spark, exs, preprocess.RunConfig(output_root=scratch, shards=4, seed=2))
    out = batches.load_batches(spark, scratch, "training", 2, 5, WEATHER_SCHEMA, batch_size=8,
                               order="shards", buffer_size=4)
    n = exs.where(F.col("mode").contains("training")).count()
    for e in (0, 1):
        rows = out.where(F.col("epoch") == e).collect()
        assert len(rows) == n
        assert len({(r["id"], r["date"]) for r in rows}) == n
        assert sorted(r["batch_id"] * 8 + r["slot"] for r in rows) == list(range(n))
    again = batches.load_batches(spark, scratch, "training", 2, 5, WEATHER_SCHEMA, batch_size=8,
                                 order="shards", buffer_size=4)
    cols = ["epoch", "batch_id", "slot", "id", "date"]
    assert _rows(out, cols) == _rows(again, cols)
