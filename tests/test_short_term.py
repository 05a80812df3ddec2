"""Short-term forecasts read the whole history no more often than they need."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from wattline.functions.time import to_local
from wattline.operators import short_term as ST
from wattline.plans import short_term


def test_tiers_are_worked_out_once(spark, small):
    text = short_term.short_term_forecast(spark, small)._jdf.queryExecution().executedPlan().toString()
    # One scan for the ridge models, and one for each of the weekly and the daily repeats.
    assert len(re.findall(r"FileScan parquet \[meter_id#\d+,channel#", text)) == 3


@pytest.mark.parametrize("end", ["2024-03-03 00:00:00", "2024-02-29 12:00:00"])
def test_repeats_need_only_the_hours_before_the_forecast(spark, end):
    start, first = "2024-03-01 00:00:00", "2024-01-20 00:00:00"
    zones = spark.createDataFrame([("A", "Pacific/Kiritimati"), ("B", "Pacific/Pago_Pago"), ("C", "UTC")], "meter_id string, tz string")
    # Made-up load that differs in every hour; the last reads are of 1 March.
    h = zones.crossJoin(spark.range(24 * 41)).select(
        "meter_id", "tz", F.timestamp_seconds(F.unix_timestamp(F.lit(first)) + F.col("id") * 3600).alias("ts"), F.col("id").cast("double").alias("value"))
    h = h.withColumn("local_ts", to_local(F.col("ts"), F.col("tz")))
    bounds, recent = ST.last_full_day(h, start, 3), ST._week_before(h, start, end, 3)
    assert recent.count() < h.count() / 3
    for mode in ("week", "day"):
        want = ST.naive_forecast(h, start, end, 3, mode, bounds).collect()
        assert want and all(r["value"] is not None for r in want)
        assert sorted(ST.naive_forecast(recent, start, end, 3, mode, bounds).collect()) == sorted(want)
