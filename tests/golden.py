"""A small made-up set of stations and readings with hand-checked examples and statistics."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from seqforge.operators.examples import ExampleRecipe

RECIPE = ExampleRecipe(first_year=2010, last_year=2019, cutoff_year=2019)

STATIONS = [("ST000000001", 10.0, 30.0), ("ST000000002", 20.0, 30.0), ("ST000000003", -5.0, 40.0)]

D = datetime.date
# (id, date, element, value, qflag); each row exercises one rule.
OBSERVATIONS = [
    ("ST000000001", D(2009, 6, 1), "TMAX", 100, None),   # outside the year range
    ("ST000000001", D(2018, 5, 31), "TMAX", 150, None),  # before the season
    ("ST000000001", D(2018, 6, 5), "TMAX", 240, None),   # out of order; gap spans a flagged day
    ("ST000000001", D(2018, 6, 1), "TMAX", 200, None),   # first day of the season
    ("ST000000001", D(2018, 6, 2), "TMAX", 220, None),
    ("ST000000001", D(2018, 6, 2), "TMIN", 90, None),    # other element
    ("ST000000001", D(2018, 6, 3), "TMAX", 999, "X"),    # flagged
    ("ST000000002", D(2018, 8, 31), "TMAX", 300, None),  # last day of the season
    ("ST000000002", D(2018, 9, 1), "TMAX", 310, None),   # after the season
    ("ST000000002", D(2019, 6, 1), "TMAX", -10, None),   # gap restarts; equals the sentinel
    ("ST000000002", D(2019, 6, 3), "TMAX", 0, None),     # equals the pad value
    ("ST000000003", D(2019, 7, 4), "TMAX", 250, None),   # pmod would pick the wrong split
    ("ST000000004", D(2018, 6, 1), "TMAX", 100, None),   # no such station
]

EXPECTED_EXAMPLES = {
    ("ST000000001", D(2018, 6, 1)): ([0, 1, 3], [20.0, 22.0, 24.0], "analysis,training"),
    ("ST000000002", D(2018, 8, 31)): ([0], [30.0], "analysis,training"),
    ("ST000000002", D(2019, 6, 1)): ([0, 2], [-1.0, 0.0], "validation"),
    ("ST000000003", D(2019, 7, 4)): ([0], [25.0], "testing"),
}

EXPECTED_STATS = {
    "latitude": (2, 15.0, 25.0),
    "longitude": (2, 30.0, 0.0),
    "duration": (4, 1.0, 1.5),
    "temperature": (4, 24.0, 14.0),
}

EXPECTED_SCALED = {
    ("ST000000001", D(2018, 6, 1)): (-1.0, 0.0, [-0.816497, 0.0, 1.632993], [-1.069045, -0.534522, 0.0]),
    ("ST000000002", D(2018, 8, 31)): (1.0, 0.0, [-0.816497], [1.603567]),
    ("ST000000002", D(2019, 6, 1)): (1.0, 0.0, [-0.816497, 0.816497], [-6.681531, -6.414270]),
    ("ST000000003", D(2019, 7, 4)): (-4.0, 10.0, [-0.816497], [0.267261]),
}


def stations(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STATIONS, "id string, latitude double, longitude double")


def readings(spark: SparkSession) -> DataFrame:
    loaded = datetime.datetime(2020, 1, 1)
    rows = [(i, d, e, v, None, q, "S", None, loaded) for i, d, e, v, q in OBSERVATIONS]
    return spark.createDataFrame(rows, "id string, date date, element string, value bigint, "
                                       "mflag string, qflag string, sflag string, obs_time string, "
                                       "loaded_at timestamp")
