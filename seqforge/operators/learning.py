"""Models and baselines over the examples and readings.

Training data is built with DataFrame expressions (positions exploded from the
sequence arrays, station norms from aggregations) and fitted with Spark MLlib
estimators, so fitting is distributed and nothing is gathered on the driver
except model coefficients and cluster centres, which are bounded by the
number of features and clusters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.context import join_dimension, materialize


def persistence_baseline(examples: DataFrame) -> DataFrame:
    """Error of predicting each reading by the previous one, per mode string.

    Every example position ``i >= 1`` gives one pair; repeated dates count.
    """
    t = F.col("temperature")
    errors = F.transform(F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))),
                         lambda v, i: v - F.get(t, i))
    per_example = examples.select(
        "mode",
        F.size(errors).alias("_n"),
        F.aggregate(errors, F.lit(0.0), lambda acc, e: acc + e * e).alias("_sq"),
        F.aggregate(errors, F.lit(0.0), lambda acc, e: acc + F.abs(e)).alias("_abs"),
    )
    per_mode = (per_example.groupBy("mode")
                .agg(F.sum("_n").cast("bigint").alias("pairs"), F.sum("_sq").alias("_sq"),
                     F.sum("_abs").alias("_abs")))
    has = F.col("pairs") > 0
    return per_mode.select("mode", "pairs",
                           F.when(has, F.sqrt(F.col("_sq") / F.col("pairs"))).alias("rmse"),
                           F.when(has, F.col("_abs") / F.col("pairs")).alias("mae"))


# ---------------------------------------------------------------- k-means

def monthly_profiles(good_tmax: DataFrame) -> DataFrame:
    """Per station, the 12 monthly means of TMAX (degC); stations missing a month drop."""
    per = (good_tmax.groupBy("id", F.month("date").alias("month"))
           .agg(F.avg(F.col("value") / F.lit(10)).alias("_m")))
    profile = (per.groupBy("id")
               .agg(F.count(F.lit(1)).alias("_months"),
                    F.array_sort(F.collect_list(F.struct("month", "_m"))).alias("_s")))
    return profile.where(F.col("_months") == 12).select(
        "id", F.transform("_s", lambda s: s["_m"]).alias("vector"))


def _distance(vector: Column, centre: list[float]) -> Column:
    """Euclidean distance from ``vector`` to a centre."""
    squares = F.zip_with(vector, F.array(*[F.lit(float(v)) for v in centre]), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(vector: Column, centres: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    return F.array_min(F.array(*[F.struct(_distance(vector, c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centres)]))["cluster"]


def kmeans(vectors: DataFrame, k: int = 8, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means seeded with the vectors of the ``k`` smallest ids.

    Centres are kept as literals in the plan (``k`` rows, bounded by the
    parameter), so assigning points is a projection, not a join.  Each round
    is one aggregation that also takes a fingerprint of the whole assignment;
    when it stays the same, no point has moved.
    """
    points = materialize(vectors, "kmeans-points")
    seeds = points.orderBy("id").limit(k).collect()
    centres = [list(r["vector"]) for r in seeds]
    if not centres:
        return points.select("id", F.lit(None).cast("int").alias("cluster"),
                             F.lit(None).cast("double").alias("distance"))
    before = None
    for _ in range(max_rounds):
        assigned = points.select("id", "vector", _nearest(F.col("vector"), centres).alias("cluster"))
        found = (assigned.groupBy("cluster")
                 .agg(*[F.avg(F.col("vector")[j]).alias(f"m{j}") for j in range(len(centres[0]))],
                      F.bit_xor(F.xxhash64("id", "cluster")).alias("members")).collect())
        members = {r["cluster"]: r["members"] for r in found}
        if members == before:
            break
        before = members
        for r in found:
            centres[r["cluster"]] = [r[f"m{j}"] for j in range(len(centres[0]))]
    # The last assignment, with distances to the centres that came of it.
    distances = F.array(*[_distance(F.col("vector"), c) for c in centres])
    return assigned.select("id", "cluster", F.element_at(distances, F.col("cluster") + 1).alias("distance"))


# ---------------------------------------------------------------- next reading model

def next_reading_rows(examples: DataFrame, lags: int = 3) -> DataFrame:
    """One row per example position ``i >= lags``: previous readings, gap, place, target."""
    t, d = F.col("temperature"), F.col("duration")
    positions = F.sequence(F.lit(lags), F.size(t) - 1)
    rows = examples.where(F.size(t) > lags).select(
        "id", "date", "latitude", "longitude", "temperature", "duration",
        F.explode(positions).alias("position"))
    lagged = [F.get(t, F.col("position") - j).alias(f"lag{j}") for j in range(1, lags + 1)]
    return rows.select("id", "date", "position", "latitude", "longitude", *lagged,
                       F.get(d, F.col("position")).cast("double").alias("gap"),
                       F.get(t, F.col("position")).alias("actual"))


def predict_next_tmax(examples: DataFrame, train_label: str = "training",
                      predict_label: str = "validation") -> DataFrame:
    """Linear model of the next summer TMAX from the last three readings, gap and place.

    Fitted with MLlib on training examples only; predictions for every
    position ``i >= 3`` of the validation examples.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from seqforge.operators.scaling import has_label

    inputs = ["lag1", "lag2", "lag3", "gap", "latitude", "longitude"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    train = assembler.transform(next_reading_rows(
        examples.where(has_label(F.col("mode"), train_label))))
    model = LinearRegression(featuresCol="features", labelCol="actual", regParam=1e-3,
                             elasticNetParam=0.0).fit(train)
    target = assembler.transform(next_reading_rows(
        examples.where(has_label(F.col("mode"), predict_label))))
    return model.transform(target).select("id", "date", F.col("position").cast("int"),
                                          "actual", F.col("prediction").alias("predicted"))


# ---------------------------------------------------------------- quality flags

def qflag_classifier(merged: DataFrame, split_year: int = 2019) -> DataFrame:
    """Score how likely quality control flags each TMAX/TMIN reading.

    Station-month norms (mean and spread of unflagged readings) come from the
    training years only; the features are the reading's distance from its
    norm in standard deviations, the raw value and the element.  A logistic
    regression fitted on readings before ``split_year`` scores the later ones.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    # Written once: norms, training and scoring all read it.
    rows = materialize(merged.where(F.col("element").isin("TMAX", "TMIN")).select(
        "id", "date", "element", "value", F.col("qflag").isNotNull().alias("label"),
        F.month("date").alias("month")), "flagged-temperatures")
    train_rows = rows.where(F.year("date") < split_year)
    norms = (train_rows.where(~F.col("label"))
             .groupBy("id", "month", "element")
             .agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std")))
    feats = join_dimension(rows, materialize(norms, "station-norms"), ["id", "month", "element"], "left")
    z = F.when(F.col("_std") > 0, F.abs(F.col("value") - F.col("_mean")) / F.col("_std"))
    feats = feats.select(
        "id", "date", "element", "label",
        F.coalesce(z, F.lit(0.0)).alias("z"),
        F.col("_mean").isNull().cast("double").alias("no_norm"),
        (F.col("value") / F.lit(10.0)).alias("x"),
        (F.col("element") == "TMIN").cast("double").alias("is_tmin"))
    assembler = VectorAssembler(inputCols=["z", "no_norm", "x", "is_tmin"], outputCol="features")
    data = assembler.transform(feats).withColumn("y", F.col("label").cast("double"))
    train = data.where(F.year("date") < split_year)
    model = LogisticRegression(featuresCol="features", labelCol="y", maxIter=50,
                               regParam=1e-3).fit(train)
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(data.where(F.year("date") >= split_year))
    return scored.select("id", "date", "element", "label",
                         vector_to_array("probability")[1].alias("score"))
