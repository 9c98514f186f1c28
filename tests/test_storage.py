"""The run store: addresses, exclusive reservation, versions and configuration files."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from seqforge.plans import batches, preprocess
from seqforge.sources import runs, storage


def test_paths_mean_what_they_mean_to_spark(spark, scratch):
    for address in (scratch, f"file:{scratch}", f"file://{scratch}"):
        spark.range(1).write.mode("overwrite").parquet(f"{address}/table")
        assert "table" in storage.list_dirs(address) and storage.exists(f"{address}/table/_SUCCESS")
        storage.write_text(f"{address}/é.txt", "grün\n")
        assert storage.read_text(f"{address}/é.txt") == "grün\n"
        assert storage.list_files(address) == ["é.txt"]
    assert storage.list_dirs(f"{scratch}/missing") == storage.list_files(f"{scratch}/missing") == []
    with pytest.raises(FileNotFoundError):
        storage.read_text(f"{scratch}/missing")


def test_one_of_several_writers_gets_a_run(spark, scratch):
    def attempt(_):
        try:
            runs.reserve(f"{scratch}/2024-01-01-00-00-00")
            return True
        except FileExistsError:
            return False
    with ThreadPoolExecutor(8) as pool:
        assert sum(pool.map(attempt, range(24))) == 1


def test_versions_replace_each_other(spark, scratch):
    folder = f"{scratch}/state"
    assert storage.latest_record(folder) == (0, None)
    storage.publish_record(folder, 1, {"a": 1})
    storage.publish_record(folder, 2, {"a": 2})
    storage.write_text(f"{folder}/.stopped-writer", "{")
    assert storage.latest_record(folder) == (2, {"a": 2})
    with pytest.raises(FileExistsError):
        storage.publish_record(folder, 2, {"a": 3})
    assert storage.latest_record(folder) == (2, {"a": 2})


SQL = "SELECT id, at AS date, size, steps, CASE WHEN id < 8 THEN 'fit,learn' ELSE 'check' END AS mode FROM things"
CONFIG = {
    "pipeline": {"job_name": "read by other runners"},
    "data": {"path": "things.sql", "schema": [{"name": "size", "kind": "float32", "transform": "none"},
                                              {"name": "steps", "kind": ["float32"], "transform": "z"}]},
    "modes": [{"name": "fit"}, {"name": "learn", "transform": "fit", "shuffle": True},
              {"name": "check", "transform": "identity"}],
    "output": {"path": "{}/runs/%Y/run-%H", "shards": 2},
}


def write_config(folder: str, **changes) -> str:
    config = json.loads(json.dumps({**CONFIG, **changes}).replace("{}", folder))
    storage.write_text(f"{folder}/config.json", json.dumps(config))
    storage.write_text(f"{folder}/things.sql", SQL)
    return f"{folder}/config.json"


def test_run_from_a_configuration_file(spark, scratch):
    """Fields, labels and path of this made-up table come from the file alone."""
    things = spark.range(10).selectExpr("id", "date'2020-01-01' AS at", "id * 10 AS size", "array(id, id + 2) AS steps")
    run = preprocess.configured_run(spark, write_config(scratch), {"things": things})
    assert run.startswith(f"{scratch}/runs/20") and "/run-" in run and runs.is_committed(run)
    rows = {(r["mode"], r["id"]): [r["size"], *r["steps"]] for r in batches.read_run(spark, run).collect()}
    # The elements 0..7 and 2..9 have mean 4.5 and variance 6.25.
    wanted = {("learn", i): [10.0 * i, (i - 4.5) / 2.5, (i - 2.5) / 2.5] for i in range(8)}
    wanted |= {("check", i): [10.0 * i, i, i + 2.0] for i in (8, 9)}
    assert rows.keys() == wanted.keys()
    for key, values in wanted.items():
        assert rows[key] == pytest.approx(values)


@pytest.mark.parametrize("changes, message", [
    ({"modes": [{"name": "learn", "transform": "nowhere"}]}, "unknown transform 'nowhere'"),
    ({"modes": [{"name": "fit", "shufle": True}]}, "unknown entries shufle"),
    ({"data": {"path": "things.sql", "schema": [{"name": "size", "kind": "float32", "transform": "log"}]}}, "transform 'log'"),
    ({"data": {"schema": []}}, "lacks path"), ({"extra": 1}, "unknown entries extra"),
])
def test_wrong_configurations_fail_before_reading(spark, scratch, changes, message):
    with pytest.raises(ValueError, match=message):
        preprocess.configured_run(spark, write_config(scratch, **changes), {})  # no view is there to be read
    assert not storage.exists(f"{scratch}/runs")
