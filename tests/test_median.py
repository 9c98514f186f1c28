"""The distributed lower median equals a sorted-list median, with heavy groups of copies."""

from __future__ import annotations

import random

from seqforge.operators.climate import lower_median


def test_lower_median_matches_sorting(spark):
    rng = random.Random(3)
    # Made-up delays in microseconds.
    rows = []
    # A heavy group: mostly copies of a few values, spread over days and seconds.
    rows += [("hot", 7 * 86_400_000_000 + 5_000_123) for _ in range(3000)]
    rows += [("hot", rng.randrange(0, 30 * 86_400_000_000)) for _ in range(2001)]
    rows += [("even", v) for v in (5, 1, 9, 3)]
    rows += [("one", -42)]
    rows += [("neg", rng.randrange(-10 ** 12, 10 ** 12)) for _ in range(101)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: r["v"] for r in lower_median(df.repartition(7), ["g"], "v").collect()}
    for g in {"hot", "even", "one", "neg"}:
        vals = sorted(v for k, v in rows if k == g)
        assert got[g] == vals[(len(vals) - 1) // 2], g


def test_lower_median_takes_one_path_for_all_sizes(spark, monkeypatch):
    from seqforge.operators import climate
    rng = random.Random(5)
    # Made-up values in a small and a larger group.
    rows = [("g", rng.randrange(0, 5 * 86_400_000_000)) for _ in range(999)]
    rows += [("h", 3), ("h", 3), ("h", 1)]
    steps, write = [], climate.materialize
    monkeypatch.setattr(climate, "materialize", lambda df, purpose: steps.append(purpose) or write(df, purpose))
    for part in (rows, rows[-3:]):
        steps.clear()
        got = {r["g"]: r["v"] for r in lower_median(spark.createDataFrame(part, "g string, v long"), ["g"], "v").collect()}
        assert steps.count("median-buckets") == 3
        for g in got:
            vals = sorted(v for k, v in part if k == g)
            assert got[g] == vals[(len(vals) - 1) // 2]
