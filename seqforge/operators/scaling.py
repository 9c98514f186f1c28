"""Z-score statistics: fit on an analysis subset, apply to any subset.

Scalar fields weight every example once; sequence fields pool every element
of every example.  Variance is the population variance, and a field with zero
variance is only centred.  Fitting is one aggregation for all analysis modes
and fields together: examples are exploded to ``(transform, field, value)``
rows and aggregated with map-side partial sums, so held-out rows never reach
the statistics and no mode needs its own pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

IDENTITY = "identity"


def has_label(mode: Column, label: str) -> Column:
    """True when the comma-separated ``mode`` holds ``label`` as a whole label."""
    return F.array_contains(F.split(mode, ","), F.lit(label))


def _tag_with(name: str):
    def tag(v: Column) -> Column:
        return F.struct(F.lit(name).alias("field"), v.cast("double").alias("value"))
    return tag


def field_value_pairs(scalar_fields: Sequence[str], sequence_fields: Sequence[str]) -> list[Column]:
    """Arrays of ``struct(field, value)``: one per scalar, one per sequence element."""
    pairs = [F.array(_tag_with(f)(F.col(f))) for f in scalar_fields]
    pairs += [F.transform(F.col(f), _tag_with(f)) for f in sequence_fields]
    return pairs


def fit_zscore(examples: DataFrame, analysis_modes: Sequence[str], scalar_fields: Sequence[str],
               sequence_fields: Sequence[str], mode_col: str = "mode") -> DataFrame:
    """Count, mean and population variance per analysis mode and field, in double.

    Null scalars and null sequence elements are skipped.  Fitting an empty
    analysis set is the caller's error to detect (see ``require_fitted``).
    """
    modes = F.filter(F.array(*[F.lit(m) for m in analysis_modes]),
                     lambda m: F.array_contains(F.split(F.col(mode_col), ","), m))
    per_mode = examples.select(F.explode(modes).alias("transform"), *scalar_fields, *sequence_fields)
    pairs = field_value_pairs(scalar_fields, sequence_fields)
    values = per_mode.select("transform", F.explode(F.concat(*pairs)).alias("p")) \
        .select("transform", "p.field", "p.value").where(F.col("value").isNotNull())
    return (values.groupBy("transform", "field")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
                 F.var_pop("value").alias("variance")))


def require_fitted(stats_rows: Iterable, analysis_modes: Sequence[str],
                   fields: Sequence[str]) -> dict[str, dict[str, tuple[float, float]]]:
    """Turn collected statistics rows into ``{mode: {field: (mean, variance)}}``.

    Raises when an analysis mode has no rows (an empty analysis set).  The
    collected table has one row per mode and field, so it is bounded by the
    configuration, not by the data.
    """
    fitted: dict[str, dict[str, tuple[float, float]]] = {m: {} for m in analysis_modes}
    for row in stats_rows:
        fitted[row["transform"]][row["field"]] = (row["mean"], row["variance"])
    for mode in analysis_modes:
        missing = [f for f in fields if f not in fitted[mode]]
        if missing:
            raise ValueError(f"analysis mode {mode!r} has no rows to fit {', '.join(missing)}")
    return fitted


def zscore(x: Column, mean: float, variance: float) -> Column:
    """``(x - mean) / sqrt(variance)``, or ``x - mean`` when the variance is 0."""
    centred = x.cast("double") - F.lit(float(mean))
    if variance == 0:
        return centred
    return centred / F.lit(float(variance) ** 0.5)


def undo_zscore(z: Column, mean: float, variance: float) -> Column:
    """The value that ``zscore`` turned into ``z``."""
    return z * F.lit(float(variance) ** 0.5 if variance else 1.0) + F.lit(float(mean))


def _scaler(mean: float, variance: float):
    def scale(v: Column) -> Column:
        return zscore(v, mean, variance)
    return scale


def apply_zscore(df: DataFrame, stats: dict[str, tuple[float, float]],
                 scalar_fields: Sequence[str], sequence_fields: Sequence[str],
                 store_float: bool = True) -> DataFrame:
    """Scale scalar fields and every element of sequence fields with fitted statistics.

    The statistics are constants in the plan, so scaling is a projection inside
    whole-stage code generation with no join.  Results are computed in double
    and stored as float when ``store_float``.
    """
    out = df
    for f in scalar_fields:
        mean, var = stats[f]
        col = zscore(F.col(f), mean, var)
        out = out.withColumn(f, col.cast("float") if store_float else col)
    for f in sequence_fields:
        mean, var = stats[f]
        col = F.transform(F.col(f), _scaler(mean, var))
        out = out.withColumn(f, col.cast(ArrayType(FloatType())) if store_float else col)
    return out


def stats_drift(examples: DataFrame, scalar_fields: Sequence[str], sequence_fields: Sequence[str],
                analysis_label: str = "analysis") -> DataFrame:
    """Per field and year of the analysis rows: statistics and shift from all years.

    ``shift = (year mean - all-years mean) / sqrt(all-years variance)``, null
    when that variance is 0.  Values are aggregated once per field and year;
    the all-years statistics are combined from those rows with the pairwise
    formula ``M2 = sum(M2_y + n_y * (mean_y - mean)^2)``, exactly and without
    a second pass over the values.
    """
    rows = examples.where(has_label(F.col("mode"), analysis_label))
    pairs = field_value_pairs(scalar_fields, sequence_fields)
    values = rows.select(F.year("date").alias("year"), F.explode(F.concat(*pairs)).alias("p")) \
        .select("year", "p.field", "p.value").where(F.col("value").isNotNull())
    yearly = (values.groupBy("field", "year")
              .agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
                   F.var_pop("value").alias("variance"), F.min("value").alias("_low"),
                   F.max("value").alias("_high")))
    # One row per field and year: small enough to combine with a window per field.
    w = Window.partitionBy("field")
    n_all = F.sum("count").over(w)
    mean_all = F.sum(F.col("count") * F.col("mean")).over(w) / n_all
    combined = yearly.withColumn("_all_mean", mean_all).withColumn(
        "_all_var",
        F.sum(F.col("count") * F.col("variance")
              + F.col("count") * F.pow(F.col("mean") - F.col("_all_mean"), 2)).over(w) / n_all)
    # Rounding gives equal values a tiny variance, so constancy is read off the extremes.
    varied = F.min("_low").over(w) != F.max("_high").over(w)
    combined = combined.withColumn("_varied", varied)
    shift = F.when(F.col("_varied") & (F.col("_all_var") != 0),
                   (F.col("mean") - F.col("_all_mean")) / F.sqrt(F.col("_all_var")))
    return combined.select("field", "year", "count", "mean", "variance", shift.alias("shift"))
