"""Ready-made jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``readings``, ``stations``, ``corrections``, ``element_codes``,
``run_objects``, ``events``) and returns a DataFrame.  Jobs that write (runs,
record files, published tables) write below a fresh folder under the
cluster's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.context import join_dimension, ship_package, workspace
from seqforge.operators import climate, cleaning, examples as ex, run_listing, sketches
from seqforge.operators import ordering, scaling
from seqforge.operators.schema import WEATHER_SCHEMA, assemble_context as _assemble_context
from seqforge.operators.schema import assemble_sequence as _assemble_sequence
from seqforge.operators.schema import project_schema as _project_schema
from seqforge.operators.schema import split_scope
from seqforge.plans import batches as batch_plan
from seqforge.plans import preprocess as prep
from seqforge.sources import tables

SEED = 42
EPOCHS = 2
BATCH_SIZE = 128
SHARDS = 16
OLDER_RUN = datetime.datetime(2018, 9, 1, tzinfo=datetime.timezone.utc)
NEWER_RUN = datetime.datetime(2021, 5, 1, tzinfo=datetime.timezone.utc)


def _setup(spark: SparkSession) -> None:
    ship_package(spark)


def _examples(spark: SparkSession, folder: str) -> DataFrame:
    _setup(spark)
    return ex.build_examples(tables.readings(spark, folder), tables.stations(spark, folder))


def _good(spark: SparkSession, folder: str, elements: list[str] | None = None) -> DataFrame:
    return cleaning.good_readings(tables.readings(spark, folder), elements)


# ---------------------------------------------------------------- examples

def build_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled station-year sequence examples (the flagship job)."""
    return _examples(spark, folder)


def scan_sql_source(spark: SparkSession, folder: str) -> DataFrame:
    """The example builder as a user's Spark SQL file over the registered tables."""
    from seqforge.sources import sql_source
    _setup(spark)
    views = {"readings": tables.readings(spark, folder), "stations": tables.stations(spark, folder)}
    return sql_source.run_sql(spark, sql_source.recipe_text("summer_tmax_examples"), views)


def window_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Selected summer readings with the previous selected date and the gap."""
    return ex.window_lag(tables.readings(spark, folder), tables.stations(spark, folder))


def assign_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Split label (training, validation, testing) of every station-year with readings."""
    _setup(spark)
    return ex.assign_splits(tables.readings(spark, folder))


def station_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Stable FarmHash bucket 0-99 of every station id."""
    _setup(spark)
    return ex.station_buckets(tables.stations(spark, folder))


def gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between successive selected summer readings per station-year."""
    return ex.gap_profile(_examples(spark, folder))


def build_event_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The example builder over user events: ordered type and value sequences per user-day."""
    _setup(spark)
    return ex.build_event_sequences(tables.events(spark, folder))


def fit_event_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled z-score statistics of event gaps and values over the analysis days."""
    seqs = build_event_sequences(spark, folder)
    stats = scaling.fit_zscore(seqs, ["analysis"], [], ["gaps", "values"])
    return _require_rows(stats, "the event analysis set is empty")


def split_leakage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stations with examples in both the training set and a held-out set."""
    exs = _examples(spark, folder)
    mode = F.col("mode")
    per = (exs.groupBy("id")
           .agg(F.count(F.when(scaling.has_label(mode, "training"), 1)).alias("training_years"),
                F.count(F.when(scaling.has_label(mode, "validation"), 1)).alias("validation_years"),
                F.count(F.when(scaling.has_label(mode, "testing"), 1)).alias("testing_years")))
    leaked = per.where((F.col("training_years") > 0)
                       & ((F.col("validation_years") > 0) | (F.col("testing_years") > 0)))
    held = F.when(F.col("validation_years") > 0, F.lit("validation")).otherwise(F.lit("testing"))
    return leaked.select("id", "training_years", "validation_years", "testing_years",
                         held.alias("heldout_mode"))


def stats_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, how the analysis examples shift the fitted scaling statistics."""
    return scaling.stats_drift(_examples(spark, folder), ["latitude", "longitude"],
                               ["duration", "temperature"])


def sample_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 10% sample of the examples, the same under any partitioning."""
    return ordering.sample_examples(_examples(spark, folder), 0.1, SEED)


def project_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Examples cast to the declared float32 schema, keys kept."""
    return _project_schema(_examples(spark, folder), WEATHER_SCHEMA)


def project_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Each example's contextual and sequential fields as two structs, by declared kind."""
    return split_scope(project_schema(spark, folder), WEATHER_SCHEMA)


def persistence_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Error of predicting each reading by the previous one, per mode."""
    from seqforge.operators import learning
    return learning.persistence_baseline(_examples(spark, folder))


# ---------------------------------------------------------------- cleaning

def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag every reading, write the curated and quarantine tables, and read both back."""
    from seqforge.plans import publish
    checked = cleaning.validate_readings(tables.readings(spark, folder),
                                         tables.stations(spark, folder),
                                         tables.element_codes(spark, folder))
    out = workspace(spark, "validated")
    curated, quarantine = publish.split_by_problem(checked, out)
    return spark.read.parquet(curated).unionByName(spark.read.parquet(quarantine))


def merge_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One current reading per exact station, day and element, with copy counts."""
    return cleaning.merge_sources(tables.readings(spark, folder))


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Merged readings with the winning late corrections upserted.

    The corrections are merged into a curated table published by year, so
    only years holding corrected keys are rewritten; the table is read back.
    """
    from seqforge.plans import publish
    merged = cleaning.merge_sources(tables.readings(spark, folder))
    root = workspace(spark, "curated")
    corrections = tables.corrections(spark, folder)
    publish.merge_corrections(spark, root, merged, corrections)
    schema = cleaning.upsert_corrections(merged, corrections).withColumn("year", F.year("date")).schema
    return publish.read_curated(spark, root, schema)


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What the corrections did to every corrected key.

    Only readings of corrected keys are merged, so the rest of the feed is not shuffled.
    """
    corrections = tables.corrections(spark, folder)
    corrected = join_dimension(tables.readings(spark, folder), corrections.select(*cleaning.KEY).distinct(),
                               cleaning.KEY, "left_semi")
    return cleaning.correction_audit(cleaning.merge_sources(corrected), corrections)


def reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of validity of every corrected reading, to read back what was known at any moment."""
    return cleaning.reading_history(tables.readings(spark, folder), tables.corrections(spark, folder))


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Feed ids missing from the station list, and whether tidying fixes them."""
    return cleaning.orphan_readings(tables.readings(spark, folder), tables.stations(spark, folder))


# ---------------------------------------------------------------- climate

def late_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay per station-year: late share, maximum and exact median."""
    return climate.late_readings_report(tables.readings(spark, folder))


def flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, stations and missing values per element and flag combination."""
    return climate.flag_summary(tables.readings(spark, folder))


def yearly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Reading counts at station-year, station, country and overall level."""
    return climate.yearly_rollup(tables.readings(spark, folder))


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each year with a good reading, per station and element."""
    return climate.station_year_coverage(_good(spark, folder))


def pivot_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per station-day with tmax, tmin and prcp."""
    return climate.pivot_station_days(_good(spark, folder, ["TMAX", "TMIN", "PRCP"]),
                                      tables.element_codes(spark, folder))


def monthly_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly climate summary per station and element in natural units."""
    return climate.monthly_summaries(_good(spark, folder), tables.element_codes(spark, folder))


def daily_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Normal TMAX per station and calendar day over 1991-2020."""
    return climate.daily_climatology(_good(spark, folder, ["TMAX"]))


def tmax_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Good TMAX readings scored against their station-month normal."""
    return climate.tmax_anomalies(_good(spark, folder, ["TMAX"]))


def heat_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more days with TMAX of 30 degC or more."""
    return climate.heat_spells(_good(spark, folder, ["TMAX"]))


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of zero-precipitation days per station-year."""
    return climate.dry_spells(_good(spark, folder, ["PRCP"]))


def tmax_below_tmin(spark: SparkSession, folder: str) -> DataFrame:
    """Station-days whose good TMAX is below the good TMIN."""
    return climate.tmax_below_tmin(_good(spark, folder, ["TMAX", "TMIN"]))


def hottest_station_years(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten station-years per year by mean summer TMAX."""
    return climate.hottest_station_years(_good(spark, folder, ["TMAX"]),
                                         tables.stations(spark, folder))


def grid_cell_means(spark: SparkSession, folder: str) -> DataFrame:
    """Station-year summer TMAX means averaged on a five-degree grid."""
    return climate.grid_cell_means(_good(spark, folder, ["TMAX"]), tables.stations(spark, folder))


def element_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Years, days and rows per station and element, with coordinates."""
    return climate.element_inventory(tables.readings(spark, folder), tables.stations(spark, folder))


def station_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact TMAX percentiles per station and calendar month."""
    return climate.station_percentiles(_good(spark, folder, ["TMAX"]))


def approx_station_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded-memory TMAX percentile estimates per station and month."""
    return sketches.approx_station_percentiles(_good(spark, folder, ["TMAX"]))


def approx_stations_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations per reading date from a distinct-count sketch."""
    return sketches.approx_stations_per_day(tables.readings(spark, folder))


def heavy_hitter_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids owning an outsized share of the feed, from a frequent-items sketch."""
    return sketches.heavy_hitter_stations(tables.readings(spark, folder))


# ---------------------------------------------------------------- run listing

def resolve_latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Newest committed run per experiment root in a store listing."""
    return run_listing.resolve_latest_run(tables.run_objects(spark, folder))


def run_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness, shards, size and time span of every run directory in a listing."""
    return run_listing.run_inventory(tables.run_objects(spark, folder))


def stale_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Unfinished runs older than their root's newest finished run."""
    return run_listing.stale_runs(tables.run_objects(spark, folder))


def run_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Today's examples that every finished run holds whole, in part or not at all."""
    selected = ex.select_season_readings(tables.readings(spark, folder), columns=["id", "date", "loaded_at"])
    known = join_dimension(selected, tables.stations(spark, folder).select("id"), "id", "left_semi")
    return run_listing.run_freshness(tables.run_objects(spark, folder), known)


# ---------------------------------------------------------------- runs

def _require_rows(df: DataFrame, message: str) -> DataFrame:
    if df.limit(1).count() == 0:
        raise ValueError(message)
    return df


def _write_run(spark: SparkSession, folder: str) -> tuple[str, prep.RunConfig]:
    config = prep.RunConfig(output_root=workspace(spark, "runs"), shards=SHARDS, seed=SEED)
    config.validate()
    run = prep.preprocess_run(spark, _examples(spark, folder), config)
    return run, config


def preprocess_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write one new run and return its rows, one per example and output mode."""
    run, _ = _write_run(spark, folder)
    return batch_plan.read_run(spark, run)


def compare_runs(spark: SparkSession, folder: str, older: datetime.datetime = OLDER_RUN,
                 newer: datetime.datetime = NEWER_RUN) -> DataFrame:
    """What changed, example by example, between runs written at two moments from what was known then.

    The scaling statistics of both runs are written side by side to a table of their own.
    """
    from seqforge.context import materialize
    from seqforge.plans import run_comparison
    _setup(spark)
    feeds = [tables.select_years(rows, ex.DEFAULT_RECIPE.first_year, ex.DEFAULT_RECIPE.last_year)
             .where(F.col("element") == ex.DEFAULT_RECIPE.element)
             for rows in (tables.readings(spark, folder), tables.corrections(spark, folder))]
    history = materialize(cleaning.reading_history(*feeds), "history")
    config = prep.RunConfig(output_root=workspace(spark, "runs"), shards=SHARDS, seed=SEED)
    old, new = (prep.preprocess_run(spark, ex.build_examples(cleaning.known_at(history, moment), tables.stations(spark, folder)),
                                    config, clock=lambda moment=moment: moment) for moment in (older, newer))
    run_comparison.compare_statistics(spark, old, new).coalesce(1).write.parquet(workspace(spark, "run-statistics"))
    return run_comparison.compare_runs(spark, old, new)


def cross_validation_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Five runs, each holding out whole groups of neighbouring stations, read back."""
    from seqforge.plans import cross_validation
    config = prep.RunConfig(output_root=workspace(spark, "folds"), shards=SHARDS, seed=SEED)
    return cross_validation.cross_validation_runs(spark, _examples(spark, folder), tables.stations(spark, folder), config)


def fit_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save the statistics with the schema beside them, and read them back."""
    config = prep.RunConfig(output_root=workspace(spark, "transforms"))
    stats = prep.fit_transforms(_examples(spark, folder), config)
    stats = _require_rows(stats, "the analysis set is empty")
    path = f"{config.output_root}/analysis/transform"
    prep.write_statistics(stats, path, config.schema.struct().jsonValue())
    return prep.read_statistics(spark, path)


def apply_saved_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Scale testing examples with statistics saved by an earlier fit."""
    saved = fit_transforms(spark, folder)
    stats = prep.load_statistics(saved, "analysis", WEATHER_SCHEMA.names)
    testing = prep.mode_rows(_examples(spark, folder), "testing")
    scaled = scaling.apply_zscore(testing, stats, ["latitude", "longitude"],
                                  ["duration", "temperature"], store_float=False)
    return _project_schema(scaled, WEATHER_SCHEMA)


def read_run_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of a freshly written run, with shard name and row position."""
    run, _ = _write_run(spark, folder)
    return batch_plan.read_run_mode(spark, run, "training")


def load_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded, zero-padded training batches of 128 over two epochs from the newest run."""
    run, config = _write_run(spark, folder)
    return batch_plan.load_batches(spark, config.output_root, "training", EPOCHS, SEED,
                                   WEATHER_SCHEMA, BATCH_SIZE)


def transform_on_read(spark: SparkSession, folder: str) -> DataFrame:
    """Testing rows of the newest run in stored order, scaled while reading."""
    _, config = _write_run(spark, folder)
    return batch_plan.read_in_stored_order(spark, config.output_root, "testing", WEATHER_SCHEMA, BATCH_SIZE)


def count_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Examples and batches delivered per mode and epoch by the batch reader."""
    run, config = _write_run(spark, folder)
    parts = [batch_plan.count_examples(
        batch_plan.load_batches(spark, config.output_root, m, EPOCHS, SEED, WEATHER_SCHEMA,
                                BATCH_SIZE), m, range(EPOCHS), BATCH_SIZE)
        for m in ("training", "validation", "testing")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sparsify_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Padded batch sequences in sparse form, padding dropped by true length."""
    return batch_plan.sparsify_sequences(load_batches(spark, folder))


def shard_read_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch read order of a run's training shards, interleaved over open shards."""
    run, _ = _write_run(spark, folder)
    stored = batch_plan.read_run_mode(spark, run, "training")
    return ordering.shard_read_order(stored, EPOCHS, SEED, cycle_length=100, block_length=1)


def buffered_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """The shard read order shuffled within blocks of 512 rows."""
    return ordering.buffered_shuffle(shard_read_order(spark, folder), 512, SEED)


def assemble_context(spark: SparkSession, folder: str) -> DataFrame:
    """Scalar fields of scaled training rows as a context vector."""
    run, _ = _write_run(spark, folder)
    return _assemble_context(batch_plan.read_run_mode(spark, run, "training"), WEATHER_SCHEMA)


def assemble_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence fields of scaled training rows as a time-by-feature matrix."""
    run, _ = _write_run(spark, folder)
    return _assemble_sequence(batch_plan.read_run_mode(spark, run, "training"), WEATHER_SCHEMA)


# ---------------------------------------------------------------- ordering

def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples spread over 16 seeded shards with positions."""
    training = prep.mode_rows(_examples(spark, folder), "training")
    return ordering.shuffle_rows(training, SHARDS, SEED).select("id", "date", "shard", "position")


def repeat_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples replayed for three epochs, each a seeded permutation."""
    training = prep.mode_rows(_examples(spark, folder), "training")
    return ordering.repeat_epochs(training, start=0, count=3, seed=SEED)


def padded_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples in key order cut into zero-padded batches of 128."""
    training = (prep.mode_rows(_examples(spark, folder), "training").drop("mode")
                .withColumn("duration", F.col("duration").cast("array<double>")))
    batched = ordering.batch_examples(training, BATCH_SIZE)
    return batched.select("batch_id", "slot", "id", "date", "latitude", "longitude", "duration",
                          "temperature", "duration_length", "temperature_length")


def padding_waste(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each padded training batch that is padding."""
    return batch_plan.padding_waste(padded_batches(spark, folder))


# ---------------------------------------------------------------- record files

def _record_features():
    from seqforge.functions.example_codec import BYTES, FLOAT, INT64, Feature
    return [Feature("id", BYTES), Feature("date", INT64), Feature("latitude", FLOAT),
            Feature("longitude", FLOAT), Feature("duration", FLOAT, True),
            Feature("temperature", FLOAT, True)]


def _export(spark: SparkSession, folder: str, mode: str = "training", shards: int = SHARDS) -> str:
    from seqforge.sources import tfrecord
    rows = _project_schema(prep.mode_rows(_examples(spark, folder), mode), WEATHER_SCHEMA)
    path = workspace(spark, "records")
    tfrecord.write_records(ordering.shuffled_shards(rows, shards, SEED), path)
    return path


def _decoded(spark: SparkSession, path: str) -> DataFrame:
    from seqforge.sources import tfrecord
    raw = tfrecord.read_records(spark, path, _record_features())
    return raw.select("shard", "position", F.col("id").cast("string").alias("id"),
                      F.date_from_unix_date(F.col("date").cast("int")).alias("date"),
                      "latitude", "longitude", "duration", "temperature")


def export_tfrecord(spark: SparkSession, folder: str) -> DataFrame:
    """Write training examples as TFRecord shards and return them read back."""
    return _decoded(spark, _export(spark, folder)).drop("shard", "position")


def import_tfrecord(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of Example records by the declared schema."""
    return _decoded(spark, _export(spark, folder))


# ---------------------------------------------------------------- neighbours and models

def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's five nearest other stations by great-circle distance."""
    from seqforge.operators import spatial
    return spatial.nearest_stations(tables.stations(spark, folder))


def station_neighbor_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of stations linked by chains of neighbours within 25 km."""
    from seqforge.operators import spatial
    return spatial.station_neighbor_components(tables.stations(spark, folder))


def neighbor_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates for missing daily TMAX from nearby stations' same-day anomalies."""
    from seqforge.operators import spatial
    stations = tables.stations(spark, folder)
    return spatial.neighbor_gap_fill(_good(spark, folder, ["TMAX"]),
                                     spatial.nearest_stations(stations))


def kmeans_station_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Stations clustered by their mean annual TMAX cycle into eight groups."""
    from seqforge.operators import learning
    return learning.kmeans(learning.monthly_profiles(_good(spark, folder, ["TMAX"])), k=8)


def predict_next_tmax(spark: SparkSession, folder: str) -> DataFrame:
    """A linear model of the next summer TMAX, trained on training examples."""
    from seqforge.operators import learning
    return learning.predict_next_tmax(_examples(spark, folder))


def backtest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly forecasts of past summers from what was known then; logs their errors by days ahead."""
    from seqforge.context import materialize
    from seqforge.plans import backtest
    forecasts = materialize(backtest.backtest_forecasts(tables.readings(spark, folder), tables.stations(spark, folder)),
                            "backtest")
    backtest.report_errors(forecasts)
    return forecasts


def qflag_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that quality control flags each recent TMAX or TMIN reading."""
    from seqforge.operators import learning
    return learning.qflag_classifier(cleaning.merge_sources(tables.readings(spark, folder)))


# ---------------------------------------------------------------- publishing

def publish_yearly_partitions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish corrected readings by year under ``root`` and read them back.

    Run again with the same ``root`` it rewrites only years that changed, and
    finishes what a stopped run left open.  Without one the table gets a new folder.
    """
    from seqforge.plans import publish
    merged = cleaning.merge_sources(tables.readings(spark, folder))
    content = cleaning.apply_corrections(merged, tables.corrections(spark, folder)) \
        .withColumn("year", F.year("date"))
    root = root or workspace(spark, "published")
    publish.publish_by_year(spark, content, root)
    return publish.read_published(spark, root, content.schema)
