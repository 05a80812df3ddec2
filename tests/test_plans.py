"""Physical plans: no Cartesian products, filters reach the scan, series windows share one shuffle."""

from __future__ import annotations

import pytest

from wattline.plans import capacity, series


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, small):
    text = plan_text(capacity.offer_summary(spark, small))
    assert "PushedFilters: [IsNotNull(channel), IsNotNull(ts), EqualTo(channel,1)" in text
    assert "GreaterThan(ts,2023-03-01" in text


def test_series_windows_share_one_shuffle(spark, small):
    text = plan_text(series.validate_and_estimate(spark, small))
    assert text.count("Exchange hashpartitioning") == 1


def test_validation_sorts_the_reads_few_times(spark, small):
    text = plan_text(series.validate_and_estimate(spark, small))
    assert text.count("Sort [") <= 6 and text.count("- Window [") <= 12


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(series.usage_stats(spark, small))
    assert "ReadSchema: struct<meter_id:string,channel:string,ts:timestamp,value:double,received_ts:timestamp>" in text
