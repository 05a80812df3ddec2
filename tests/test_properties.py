"""Jobs with no fixed SQL: equivalences, round trips and properties on the standard tables."""

import datetime as dt

from pyspark.sql import functions as F

from wattline.operators import outliers as O
from wattline.plans import  notices, outliers, rules, series, short_term
from wattline.plans.inputs import series as read_series
from wattline.plans.inputs import table


def test_meter_rule_equals_zero_reads(spark, medium):
    got = rules.apply_meter_rule(spark, medium).select("meter_id", "channel", "ts", "value")
    want = series.zero_reads(spark, medium).select("meter_id", "channel", "ts", F.col("v").alias("value"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_rule_sequence_keeps_source_and_adds_forecast_rows(spark, small):
    d = rules.apply_rule_sequence(spark, small)
    raw = series.dedupe_timestamps(spark, small).filter("channel = '1'")
    assert d.filter(F.col("value").isNotNull()).count() == raw.filter(F.col("value").isNotNull()).count()
    assert d.filter(F.col("cleansed").isNull() & F.col("value").isNotNull()).count() == 0
    assert d.filter(F.col("value").isNull() & F.col("forecast").isNotNull()).count() > 0


def test_load_shape_split_is_the_two_checks(spark, medium):
    got = outliers.outliers_by_load_shape(spark, medium)
    meters = table(spark, medium, "meters")
    seasonal = meters.filter("load_shape_type = 'day_seasonal'").select("meter_id")
    s = read_series(spark, medium)
    per = O.periodicity_outliers(s.join(seasonal, "meter_id", "left_semi"), meters).select("meter_id", "channel", "ts")
    epi = O.dip_spike_episodes(s.join(seasonal, "meter_id", "left_anti")).select("meter_id", "channel", "ts")
    want = per.unionByName(epi)
    keys = got.select("meter_id", "channel", "ts")
    assert keys.exceptAll(want).count() == 0 and want.exceptAll(keys).count() == 0


def test_short_term_forecast_covers_every_real_hour(spark, medium):
    out = short_term.short_term_forecast(spark, medium).toPandas()
    assert set(out["tier"]) <= {"ridge", "week", "day"}
    assert not out.duplicated(["meter_id", "ts"]).any()
    tz = {r["meter_id"]: r["timezone"] or "UTC" for r in table(spark, medium, "meters").collect()}
    import zoneinfo

    for meter, g in out.groupby("meter_id"):
        zone = zoneinfo.ZoneInfo(tz.get(meter, "UTC"))
        first = dt.datetime(2024, 3, 1, 1, tzinfo=zone).astimezone(dt.timezone.utc)
        last = dt.datetime(2024, 3, 4, 0, tzinfo=zone).astimezone(dt.timezone.utc)
        hours = int((last - first).total_seconds() // 3600) + 1
        assert len(g) == hours


def test_recent_notices_only(spark, medium):
    out = notices.account_notice_intake(spark, medium)
    newest = table(spark, medium, "notices").agg(F.max("received_ts")).first()[0]
    assert out.filter(F.col("received_ts") <= F.lit(newest - dt.timedelta(days=7))).count() == 0
    assert out.filter(F.col("account").contains("_")).count() == 0
