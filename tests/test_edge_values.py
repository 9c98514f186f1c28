"""Hand-worked results for values at the edge of a rule; all rows are made up."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from seqforge.operators import cleaning, run_listing, scaling
from seqforge.plans import publish


def test_station_id_with_a_trailing_newline_is_no_id(spark):
    ids = spark.createDataFrame([("USW00012345",), ("USW00012345\n",)], "id string")
    assert [r[0] for r in ids.select(F.col("id").rlike(cleaning.STATION_ID_PATTERN)).collect()] == [True, False]


def test_run_named_with_month_13_is_no_timestamped_run(spark):
    at = datetime.datetime(2020, 1, 1)
    paths = [f"x/training/{name}/{rest}" for name in ("2020-12-01-00-00-00", "2020-13-01-00-00-00", "notes")
             for rest in ("_SUCCESS", "training/examples/part-00000-of-00001")]
    listing = spark.createDataFrame([(p, 1, at) for p in paths], "path string, size_bytes long, modified_at timestamp")
    named = {r["name"]: r["timestamped"] for r in run_listing.run_inventory(listing).collect()}
    assert named == {"2020-12-01-00-00-00": True, "2020-13-01-00-00-00": False, "notes": False}
    latest = run_listing.resolve_latest_run(listing).collect()
    assert [r["run"] for r in latest] == ["x/training/2020-12-01-00-00-00"]


def test_constant_field_has_no_shift(spark):
    rows = [(datetime.date(2010 + i % 3, 6, 1), "analysis", 47.3) for i in range(50)]
    examples = spark.createDataFrame(rows, "date date, mode string, latitude double")
    drift = scaling.stats_drift(examples, ["latitude"], []).collect()
    assert len(drift) == 3 and all(r["shift"] is None for r in drift)


def test_value_moved_to_another_column_changes_the_checksum(spark):
    schema = "year int, mflag string, qflag string"
    before = publish.year_checksums(spark.createDataFrame([(2020, "T", None)], schema))
    after = publish.year_checksums(spark.createDataFrame([(2020, None, "T")], schema))
    assert before[2020]["checksum"] != after[2020]["checksum"]
