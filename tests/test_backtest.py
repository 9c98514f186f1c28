"""Weekly forecasts of past summers, on readings made up for the test."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from seqforge.plans import backtest

UTC = datetime.timezone.utc
DAY = datetime.timedelta(days=1)
SCHEMA = ("id string, date date, element string, value int, mflag string, qflag string, sflag string, "
          "obs_time string, loaded_at timestamp")
START = datetime.date(2015, 1, 1)


def _midnight(day):
    return datetime.datetime(day.year, day.month, day.day, tzinfo=UTC)


def _reading(name, day, value, loaded, element="TMAX", qflag=None):
    return name, day, element, value, None, qflag, "a", None, loaded


def _feed():
    """Two stations with gaps, late deliveries, corrected values, flags, and rows that never count."""
    chance = random.Random(5)
    rows = []
    for name, mean in (("A", 150), ("B", 220)):
        for n in range(620):
            day = START + n * DAY
            value = round(mean - 100 * math.cos(2 * math.pi * n / 365) + chance.gauss(0, 40))
            if chance.random() < 0.1 or (name == "B" and datetime.date(2016, 6, 10) < day < datetime.date(2016, 7, 25)):
                continue
            loaded = _midnight(day) + datetime.timedelta(hours=chance.choice([20, 30, 24 * 9]))
            rows.append(_reading(name, day, value, loaded, qflag="X" if chance.random() < 0.05 else None))
            if chance.random() < 0.1:
                rows.append(_reading(name, day, value + 30, loaded + 12 * DAY))
    day = datetime.date(2016, 7, 1)
    return rows + [_reading("A", day, -9999, _midnight(day + 9 * DAY)), _reading("A", day, None, _midnight(day + 9 * DAY)),
                   _reading("a", day, 100, _midnight(day)), _reading(None, day, 100, _midnight(day)),
                   _reading("A", day, 100, _midnight(day), element="TMIN"), rows[0]]


def _values(rows, before=None):
    """Good values by station and day, among the rows delivered before a moment."""
    latest = {}
    for name, day, element, value, _, qflag, _, _, loaded in rows:
        if name in ("A", "B") and element == "TMAX" and value not in (None, -9999) and (before is None or loaded < before):
            if (name, day) not in latest or loaded > latest[name, day][0]:
                latest[name, day] = loaded, value, qflag
    return {key: value / 10 for key, (_, value, qflag) in latest.items() if qflag is None}


def _expected(rows):
    found = {}
    monday = datetime.date(2016, 6, 6)
    while monday.month < 9:
        known = _values(rows, _midnight(monday))
        for (name, day), actual in _values(rows).items():
            before = [monday - n * DAY for n in range(1, 31) if (name, monday - n * DAY) in known]
            if 0 <= (day - monday).days < 7 and before:
                found[name, monday, day] = actual, known[name, before[0]]
        monday += 7 * DAY
    return found


def _run(spark, rows):
    stations = spark.createDataFrame([("A",), ("B",), ("B",)], "id string")
    found = backtest.backtest_forecasts(spark.createDataFrame(rows, SCHEMA), stations, 2016, 2016)
    return found, {(r["id"], r["issue_date"], r["date"]): (r["actual"], r["last_known"], r["predicted"])
                   for r in found.collect()}


def test_forecasts_use_only_what_was_known(spark):
    rows = _feed()
    table, found = _run(spark, rows)
    assert {key: row[:2] for key, row in found.items()} == _expected(rows)
    errors = backtest.forecast_errors(table).collect()
    assert [r["days_ahead"] for r in errors] == list(range(7))
    assert sum(r["forecasts"] for r in errors) == len(found)
    assert sum(r["predicted_rmse"] for r in errors) < 0.85 * sum(r["last_known_rmse"] for r in errors)

    # Whatever arrives from an issue day on leaves its forecasts as they are.
    issue = datetime.date(2016, 7, 4)
    late = [_reading(r[0], r[1], 500, _midnight(issue)) for r in rows if r[2] == "TMAX" and r[0] in ("A", "B")]
    _, again = _run(spark, [r for r in rows if r[-1] < _midnight(issue)] + late)
    same = [key for key in found if key[1] <= issue and key in again]
    assert len(same) > 20
    for key in same:
        assert again[key][1:] == pytest.approx(found[key][1:], abs=0.002)


def test_no_readings_give_no_forecasts(spark):
    assert _run(spark, [])[1] == {}
