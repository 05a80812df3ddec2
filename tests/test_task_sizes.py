"""Work per task and per batch stays the same however many series or files there are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.operators import forecast as FC
from wattline.operators import rules as R
from wattline.plans import inputs, rules, series
from wattline.session import run_dir, write_partitioned
from wattline.streaming import intake


@pytest.fixture
def many_series(spark):
    """A folder with 60 made-up series of 50 hourly reads."""
    folder = run_dir(spark, "task-sizes")
    i = F.col("id")
    spark.range(3000).select(
        F.format_string("M_U_%03d", i % 60).alias("meter_id"), F.lit("1").alias("channel"),
        F.timestamp_seconds(1_700_000_000 + F.floor(i / 60) * 3600).alias("ts"), (i % 7).cast("double").alias("value"),
        F.lit(3600).cast("long").alias("heartbeat_s"), F.timestamp_seconds(F.lit(1_710_000_000)).alias("received_ts"),
    ).write.parquet(f"{folder}/interval_reads.parquet")
    return folder


@pytest.mark.parametrize("read", [inputs.series, inputs.energy_series], ids=["all channels", "energy"])
def test_tasks_hold_few_reads_and_whole_series(spark, many_series, monkeypatch, read):
    monkeypatch.setattr(inputs, "READS_PER_TASK", 150, raising=False)
    d = read(spark, many_series).groupBy(F.spark_partition_id().alias("task"), "meter_id").count().collect()
    assert len(d) == 60 and all(r["count"] == 50 for r in d)
    tasks = {}
    for r in d:
        tasks[r["task"]] = tasks.get(r["task"], 0) + r["count"]
    assert max(tasks.values()) <= 500


def test_rows_that_lie_together_are_written_without_a_shuffle(spark):
    rows = spark.range(300).select((F.col("id") % 3).cast("string").alias("meter_id"), (300 - F.col("id")).alias("ts")).repartition(2, "meter_id")
    path = run_dir(spark, "together")
    write_partitioned(rows, path, ["meter_id"], sort=["ts"], together=True)
    back = spark.read.schema(rows.schema).parquet(path)
    assert back.select("meter_id", F.input_file_name()).distinct().count() == 3
    assert [r["ts"] for r in back.where("meter_id = '1'").collect()] == list(range(2, 300, 3))


def test_rules_in_place_give_the_same_as_joined_results(spark, many_series):
    d = inputs.energy_series(spark, many_series).select("meter_id", "channel", "ts", F.when(F.col("value") != 3, F.col("value")).alias("value"))
    joined = lambda rule: lambda x, col: rule(x, col).select("meter_id", "channel", "ts", "result")
    steps = rules.DEFAULT_SEQUENCE[:2]
    one = R.apply_rule_sequence(d, steps)
    two = R.apply_rule_sequence(d, [R.Step(s.source, s.destination, [joined(r) for r in s.rules]) for s in steps])
    assert "Join" not in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == 3000 and one.select(two.columns).exceptAll(two).count() == 0


def test_small_files_share_a_batch(spark):
    base = run_dir(spark, "small-files")
    row = ("U", dt.datetime(2024, 1, 1), "1", "7/1/2023", "D 1", "kWh", *[1.0] * 24)
    names = [c.split(" ")[0] for c in intake.DAY_ROW_SCHEMA.split(", ")]
    for k in range(5):
        one = spark.createDataFrame([(row[0], f"file{k}.csv", *row[1:])], intake.DAY_ROW_SCHEMA)
        one.select(names).coalesce(1).write.mode("append").parquet(f"{base}/drop")
    assert intake.run_incremental_intake(spark, f"{base}/drop", f"{base}/out", f"{base}/checkpoint") == 1
    assert intake.run_incremental_intake(spark, f"{base}/drop", f"{base}/out", f"{base}/checkpoint") == 0


@pytest.mark.parametrize("forecast_of", [FC.seasonal_mean_forecast, FC.replay_forecast], ids=lambda f: f.__name__)
def test_a_repeated_last_read_gives_each_future_hour_once(spark, forecast_of):
    start = dt.datetime(2023, 1, 1)
    rows = [("A", "1", start + dt.timedelta(hours=h), 2.0) for h in [*range(48), 47]] + [("B", "1", start, None)]
    d = spark.createDataFrame(rows, "meter_id string, channel string, ts timestamp, lin double")
    out = forecast_of(d, 0).groupBy("meter_id").agg(
        F.count_if("is_history").alias("history"), F.count_if(~F.col("is_history")).alias("future"),
        F.count_distinct(F.when(~F.col("is_history"), F.col("ts"))).alias("hours")).orderBy("meter_id").collect()
    assert [tuple(r) for r in out] == [("A", 49, 24 * 364, 24 * 364), ("B", 1, 24 * 364 + 23, 24 * 364 + 23)]


def test_forecast_of_a_series_with_a_hole(spark):
    start = dt.datetime(2023, 1, 1)
    rows = [("A", "1", start + dt.timedelta(hours=h), float(h % 24)) for h in range(24 * 364) if h != 30]
    d = spark.createDataFrame(rows, "meter_id string, channel string, ts timestamp, lin double")
    out = {r["ts"]: r["value"] for r in FC.replay_forecast(d, 0).filter("NOT is_history").collect()}
    assert len(out) == 24 * 364
    assert out[start + dt.timedelta(days=364, hours=30)] is None
    assert out[start + dt.timedelta(days=364, hours=31)] == 7.0
