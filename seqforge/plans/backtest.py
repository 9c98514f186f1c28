"""Replay of past summers: weekly forecasts from what had been delivered by then.

On every Monday of a summer each station's next seven maximum temperatures are
forecast.  The inputs are readings of the 30 days before, as they were known on
that Monday; later deliveries and corrections stay out.  A linear model is
trained anew for every summer, on the weeks of the year before its first Monday
and on values known by then.
"""

from __future__ import annotations

import datetime
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.context import join_dimension, materialize
from seqforge.operators import cleaning

INPUTS = ["last_known", "week_mean", "month_mean", "age", "days_ahead", "season_sin", "season_cos"]
WINDOW_DAYS = 30

log = logging.getLogger(__name__)


def first_monday(year: int) -> datetime.date:
    """The first Monday in June."""
    june = datetime.date(year, 6, 1)
    return june + datetime.timedelta(days=-june.weekday() % 7)


def _known_before(day: Column) -> Column:
    """Whether a reading was delivered before a day began, in UTC."""
    return F.unix_micros("loaded_at") < F.unix_date(day).cast("long") * 86_400_000_000


def _values(readings: DataFrame, *moment: str) -> DataFrame:
    """The good value in degC of each station and day, for each moment at which it is looked at."""
    current = readings.groupBy(*moment, "id", "date").agg(F.min(cleaning.latest_delivery_order()).alias("pick"))
    return current.where("pick.qflag is null").select(*moment, "id", "date", (F.col("pick.value") / 10).alias("actual"))


def known_weather(tmax: DataFrame) -> DataFrame:
    """What was known of each station on each Monday: one row per ``id`` and ``issue_date``.

    A reading counts on the four or five Mondays in the 30 days after its date,
    so one shuffle by Monday and station serves all of them.
    """
    monday = F.date_add(F.trunc("date", "week"), 7)
    mondays = F.sequence(monday, F.date_add("date", WINDOW_DAYS), F.expr("interval 7 days"))
    seen = tmax.withColumn("issue_date", F.explode(mondays)).where(_known_before(F.col("issue_date")))
    recent = F.col("date") >= F.date_sub("issue_date", 7)
    return (_values(seen, "issue_date").groupBy("id", "issue_date")
            .agg(F.max_by("actual", "date").alias("last_known"), F.avg("actual").alias("month_mean"),
                 F.avg(F.when(recent, F.col("actual"))).alias("week_mean"),
                 F.datediff("issue_date", F.max("date")).cast("double").alias("age"))
            .withColumn("week_mean", F.coalesce("week_mean", "last_known")))


def _with_inputs(targets: DataFrame, weather: DataFrame) -> DataFrame:
    angle = F.dayofyear("date") * (2 * 3.141592653589793 / 365.25)
    week = targets.withColumn("issue_date", F.trunc("date", "week"))
    return week.join(weather, ["id", "issue_date"]).withColumns({
        "days_ahead": F.datediff("date", "issue_date").cast("double"),
        "season_sin": F.sin(angle), "season_cos": F.cos(angle)})


def _fit(rows: DataFrame) -> Column | None:
    """The forecast of a linear model as an expression over the inputs; None without rows."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    if rows.isEmpty():
        return None
    train = VectorAssembler(inputCols=INPUTS, outputCol="features").transform(rows)
    model = LinearRegression(labelCol="actual", regParam=1e-3, solver="normal").fit(train)
    terms = [F.col(name) * float(weight) for name, weight in zip(INPUTS, model.coefficients, strict=True)]
    return reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept)))


def backtest_forecasts(readings: DataFrame, stations: DataFrame, first_year: int = 2010,
                       last_year: int = 2019) -> DataFrame:
    """One row per station, Monday and day of the week from it that has a value in the end.

    Stations without a known value in the 30 days before a Monday have no
    forecast then.  ``last_known`` is the latest-dated known value, the forecast
    to beat.  A summer with nothing to learn from takes the mean of the 30 days.
    Forecasts are rounded to thousandths of a degree.
    """
    years = range(first_year, last_year + 1)
    since, until = datetime.date(first_year - 1, 4, 1), datetime.date(last_year, 9, 6)
    tmax = readings.where(cleaning.usable() & (F.col("element") == "TMAX") & F.col("date").between(since, until))
    tmax = join_dimension(tmax, stations.select("id").distinct(), "id", "left_semi")
    weather = materialize(known_weather(tmax), "known-weather")

    # Each reading is in the year before one summer, so these rows are not multiplied.
    summer = reduce(lambda other, y: F.when(F.col("date") < first_monday(y), F.lit(first_monday(y))).otherwise(other),
                    reversed(years), F.lit(None).cast("date"))
    past = tmax.withColumn("summer", summer).where(_known_before(F.col("summer")))
    training = materialize(_with_inputs(_values(past, "summer"), weather), "backtest-training")
    predicted = F.col("month_mean")
    for year in years:
        forecast = _fit(training.where(F.col("summer") == first_monday(year)))
        if forecast is not None:
            predicted = F.when(F.year("issue_date") == year, forecast).otherwise(predicted)

    in_summer = F.month("issue_date").between(6, 8) & F.year("issue_date").between(first_year, last_year)
    return _with_inputs(_values(tmax), weather).where(in_summer).select(
        "id", "issue_date", "date", "actual", "last_known", F.round(predicted, 3).alias("predicted"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared error of both forecasts per number of days ahead."""
    error = lambda name: F.sqrt(F.avg(F.pow(F.col(name) - F.col("actual"), 2)))
    return (forecasts.groupBy(F.datediff("date", "issue_date").alias("days_ahead"))
            .agg(F.count("*").alias("forecasts"), error("last_known").alias("last_known_rmse"),
                 error("predicted").alias("predicted_rmse")).orderBy("days_ahead"))


def report_errors(forecasts: DataFrame) -> None:
    """Log the errors, one line for each of the seven days."""
    for row in forecast_errors(forecasts).collect():
        log.info("%d days ahead: %d forecasts, error %.2f degC, %.2f with the last known value",
                 row["days_ahead"], row["forecasts"], row["predicted_rmse"], row["last_known_rmse"])
