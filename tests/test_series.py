import pytest

from tests.oracle import assert_same_rows, duck_rows
from wattline.operators.series import resample_series
from wattline.plans import series

CASES = [
    (series.dedupe_timestamps, series.SERIES_SQL, {}),
    (series.dedupe_timestamps, series.DEDUPE_FIRST_SQL, {"keep": "first"}),
    (series.interval_gaps, series.INTERVAL_GAPS_SQL, {}),
    (series.derive_read_periods, series.DERIVE_READ_PERIODS_SQL, {}),
    (series.usage_stats, series.USAGE_STATS_SQL, {}),
    (series.slice_series, series.SLICE_SERIES_SQL, {}),
    (series.monthly_zscore, series.MONTHLY_ZSCORE_SQL, {}),
    (series.dst_flags, series.DST_FLAGS_SQL, {}),
    (series.periodic_zero_slots, series.PERIODIC_ZERO_SLOTS_SQL, {}),
    (series.zero_reads, series.ZERO_READS_SQL, {}),
    (series.load_factor_interval, series.LOAD_FACTOR_INTERVAL_SQL, {}),
    (series.interpolate_flagged, series.INTERPOLATE_FLAGGED_SQL, {}),
    (series.rolling_spike_dip, series.ROLLING_SPIKE_DIP_SQL, {}),
    (series.minmax_scale, series.MINMAX_SCALE_SQL, {}),
    (series.validate_and_estimate, series.VALIDATE_AND_ESTIMATE_SQL, {}),
    (series.validation_summary, series.VALIDATION_SUMMARY_SQL, {}),
]


@pytest.mark.parametrize("job,sql,kw", CASES, ids=[f"{c[0].__name__}{c[2] or ''}" for c in CASES])
@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_matches_sql(spark, request, job, sql, kw, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder, **kw), duck_rows(folder, sql), rel=1e-7, abs_=1e-6)


def test_hours_of_a_half_hour_zone_end_on_its_own_clock(spark):
    """Kolkata is 5:30 ahead of UTC, so its hours end at half past in UTC."""
    reads = spark.sql("""SELECT 'a' AS meter_id, '1' AS channel, 1800L AS heartbeat_s, 1.0D AS value,
        explode(sequence(timestamp'2024-03-01 00:00:00', timestamp'2024-03-01 01:30:00', interval 30 minutes)) AS ts""")
    meters = spark.createDataFrame([("a", "Asia/Kolkata")], "meter_id string, timezone string")
    got = resample_series(reads, meters, "hour").orderBy("ts").collect()
    assert [(str(r["ts"])[11:16], r["value"]) for r in got] == [("00:30", 2.0), ("01:30", 2.0)]
