"""Interval-series jobs: de-duplication, steps, statistics and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import series as S
from wattline.operators import validation as V
from wattline.plans.inputs import energy_series, series, series_partitions, table
from wattline.session import run_dir
from wattline.streaming.restatement import read_daily_restatement, run_daily_restatement


def dedupe_timestamps(spark: SparkSession, folder: str, keep: str = "last") -> DataFrame:
    reads = table(spark, folder, "interval_reads")
    return S.dedupe_timestamps(reads, keep=keep, partitions=series_partitions(reads))


def interval_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return S.interval_gaps(series(spark, folder)).select("meter_id", "channel", "ts", "vd", "td", "gap")


def derive_read_periods(spark: SparkSession, folder: str, mode: str = "heartbeat") -> DataFrame:
    return S.derive_read_periods(series(spark, folder), mode).select("meter_id", "channel", "ts", "start_ts")


def usage_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.usage_stats(series(spark, folder))


def slice_series(spark: SparkSession, folder: str, start: str = "2023-06-01 00:00:00",
                 stop: str = "2023-09-01 00:00:00", meters=None, channels=("1",)) -> DataFrame:
    return S.slice_series(table(spark, folder, "interval_reads"), start, stop, meters, channels)


def interpolate_flagged(spark: SparkSession, folder: str) -> DataFrame:
    return S.interpolate_flagged(series(spark, folder)).select("meter_id", "channel", "ts", "flag", "lin")


def monthly_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return S.monthly_zscore(energy_series(spark, folder)).select("meter_id", "ts", "value", "z")


def apply_load_growth(spark: SparkSession, folder: str, base_year: int = 2023) -> DataFrame:
    z = S.monthly_zscore(energy_series(spark, folder))
    return S.apply_load_growth(z, base_year).select("meter_id", "ts", "factor", "grown")


def hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Channel-1 reads summed per UTC hour ending, with each meter's local time."""
    return S.hourly_sums(energy_series(spark, folder), table(spark, folder, "meters"))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    return S.minmax_scale(hourly(spark, folder)).select("meter_id", "ts", "value", "scaled")


def resample_series(spark: SparkSession, folder: str, unit: str = "day", how: str = "sum") -> DataFrame:
    return S.resample_series(series(spark, folder), table(spark, folder, "meters"), unit, how)


def normalize_dst_days(spark: SparkSession, folder: str) -> DataFrame:
    return S.normalize_dst_days(series(spark, folder), table(spark, folder, "meters"))


def zero_reads(spark: SparkSession, folder: str, margin: float = 0.01, threshold: float = 1.0) -> DataFrame:
    return V.zero_reads(series(spark, folder), table(spark, folder, "meters"), margin, threshold)


def periodic_zero_slots(spark: SparkSession, folder: str, margin: float = 0.01, threshold: float = 1.0) -> DataFrame:
    return V.periodic_zero_slots(series(spark, folder), margin, threshold).select(
        "meter_id", "channel", "ts", "pz", "lr"
    )


def dst_flags(spark: SparkSession, folder: str) -> DataFrame:
    return V.dst_flags(series(spark, folder)).select("meter_id", "channel", "ts", "td", "dst")


def rolling_spike_dip(spark: SparkSession, folder: str, window: int = 720, n_sd: float = 2.0) -> DataFrame:
    return V.rolling_spike_dip(series(spark, folder), window, n_sd).select(
        "meter_id", "channel", "ts", "rm", "mc", "crm", "crsd", "spike", "dip"
    )


def validate_and_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_and_estimate(series(spark, folder))


def daily_usage_restatement(spark: SparkSession, folder: str, out_dir: str | None = None,
                            checkpoint_dir: str | None = None) -> DataFrame:
    """Daily usage of every series as first received and as it stands now, kept current by a stream over the reads.

    With the ``out_dir`` and ``checkpoint_dir`` of an earlier run, only files that are new since then are read.
    """
    base = run_dir(spark, "daily_usage")
    out_dir, checkpoint_dir = out_dir or f"{base}/days", checkpoint_dir or f"{base}/checkpoint"
    # Streams take folders or patterns; this one names the table whether it is one file or a folder of files.
    run_daily_restatement(spark, f"{folder}/interval_reads[.]parquet", out_dir, checkpoint_dir)
    return read_daily_restatement(spark, out_dir)


def load_factor_interval(spark: SparkSession, folder: str) -> DataFrame:
    return V.load_factor_interval(energy_series(spark, folder))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "S", "V", "DataFrame", "SparkSession")]


# DuckDB SQL over the standard tables stating what the jobs return; the test
# suite compares each job with its statement.

SERIES_SQL = """
SELECT meter_id, channel, ts, value, heartbeat_s, received_ts FROM (
  SELECT meter_id, channel, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, heartbeat_s, received_ts,
         row_number() OVER (PARTITION BY meter_id, channel, ts
                            ORDER BY received_ts DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST)
           AS rn
  FROM interval_reads) WHERE rn = 1
"""

ENERGY_SQL = f"SELECT * FROM ({SERIES_SQL}) WHERE channel = '1'"

DEDUPE_FIRST_SQL = """
SELECT meter_id, channel, ts, value, heartbeat_s, received_ts FROM (
  SELECT meter_id, channel, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, heartbeat_s, received_ts,
         row_number() OVER (PARTITION BY meter_id, channel, ts
                            ORDER BY received_ts, CASE WHEN isnan(value) THEN NULL ELSE value END NULLS LAST) AS rn
  FROM interval_reads) WHERE rn = 1
"""

INTERVAL_GAPS_SQL = f"""
SELECT meter_id, channel, ts,
       CASE WHEN lag(ts) OVER w IS NULL THEN 0.0 ELSE value - lag(value) OVER w END AS vd,
       CASE WHEN lag(ts) OVER w IS NULL THEN 1.0 ELSE epoch(ts - lag(ts) OVER w) / 3600.0 END AS td,
       CASE WHEN lag(ts) OVER w IS NULL THEN false ELSE epoch(ts - lag(ts) OVER w) <> 3600 END AS gap
FROM ({SERIES_SQL}) WINDOW w AS (PARTITION BY meter_id, channel ORDER BY ts)
"""

DERIVE_READ_PERIODS_SQL = f"""
SELECT meter_id, channel, ts, ts - to_seconds(heartbeat_s) AS start_ts FROM ({SERIES_SQL})
"""

USAGE_STATS_SQL = f"""
SELECT meter_id, channel, sum(value) AS total, min(ts) AS first_ts, max(ts) AS last_ts,
       epoch(max(ts) - min(ts)) / 86400.0 AS span_days, count(value) AS reads
FROM ({SERIES_SQL}) GROUP BY ALL
"""

SLICE_SERIES_SQL = """
SELECT DISTINCT meter_id, channel, ts, value FROM interval_reads
WHERE channel IN ('1') AND value IS NOT NULL AND NOT isnan(value)
  AND ts > TIMESTAMPTZ '2023-06-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2023-09-01 00:00:00+00'
"""

MONTHLY_ZSCORE_SQL = f"""
SELECT meter_id, ts, value,
       CASE WHEN stddev_samp(value) OVER m <> 0 THEN (value - avg(value) OVER m) / stddev_samp(value) OVER m END AS z
FROM ({ENERGY_SQL}) WHERE value IS NOT NULL
WINDOW m AS (PARTITION BY meter_id, year(ts), month(ts))
"""

DST_FLAGS_SQL = f"""
SELECT meter_id, channel, ts, td,
       td <> 1 AND ((month(ts) = 3 AND day(ts) BETWEEN 8 AND 14) OR (month(ts) = 10 AND day(ts) = 31)
                    OR (month(ts) = 11 AND day(ts) <= 7)) AS dst
FROM ({INTERVAL_GAPS_SQL})
"""

PERIODIC_ZERO_SLOTS_SQL = f"""
WITH s AS (SELECT *, avg(CASE WHEN value <= 0.01 THEN 1.0 ELSE 0.0 END)
                       OVER (PARTITION BY meter_id, channel, isodow(ts), hour(ts)) AS pz FROM ({SERIES_SQL}))
SELECT meter_id, channel, ts, pz, pz > 0 AND pz < 1 AS lr FROM s
"""

ZERO_READS_SQL = f"""
WITH s AS (
  SELECT s.*, timezone(coalesce(m.timezone, 'UTC'), s.ts) AS lt
  FROM ({SERIES_SQL}) s LEFT JOIN meters m USING (meter_id)),
c AS (SELECT *, avg(CASE WHEN value <= 0.01 THEN 1.0 ELSE 0.0 END)
                  OVER (PARTITION BY meter_id, channel, isodow(lt), hour(lt), minute(lt)) AS commonness FROM s)
SELECT meter_id, channel, ts, value AS v, commonness FROM c WHERE value <= 0.01
"""

LOAD_FACTOR_INTERVAL_SQL = f"""
WITH g AS (SELECT meter_id, channel, max(value * 3600.0 / heartbeat_s) AS peak, count(*) AS count,
                  sum(value * 3600.0 / heartbeat_s) AS s
           FROM ({ENERGY_SQL}) WHERE value IS NOT NULL GROUP BY ALL)
SELECT meter_id, channel, peak, count, CASE WHEN peak <> 0 THEN s / (peak * count) END AS factor,
       coalesce(CASE WHEN peak <> 0 THEN s / (peak * count) END < 0.4 AND peak > 1000, false) AS flagged
FROM g WHERE peak IS NOT NULL
"""

INTERPOLATE_FLAGGED_SQL = f"""
WITH s AS (
  SELECT meter_id, channel, ts, value, value IS NULL OR value < 0 OR value >= 999999 AS flag,
         row_number() OVER (PARTITION BY meter_id, channel ORDER BY ts) AS pos
  FROM ({SERIES_SQL})),
n AS (
  SELECT *,
    last_value(CASE WHEN NOT flag THEN pos END IGNORE NULLS) OVER (PARTITION BY meter_id, channel ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    last_value(CASE WHEN NOT flag THEN value END IGNORE NULLS) OVER (PARTITION BY meter_id, channel ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN NOT flag THEN pos END IGNORE NULLS) OVER (PARTITION BY meter_id, channel ORDER BY pos
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np,
    first_value(CASE WHEN NOT flag THEN value END IGNORE NULLS) OVER (PARTITION BY meter_id, channel ORDER BY pos
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM s)
SELECT meter_id, channel, ts, flag,
       CASE WHEN NOT flag THEN value
            WHEN pp IS NOT NULL AND np IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp)
            WHEN pp IS NOT NULL THEN pv
            ELSE value END AS lin
FROM n
"""

ROLLING_SPIKE_DIP_SQL = f"""
WITH s AS (SELECT * FROM ({SERIES_SQL})),
a AS (SELECT *, avg(value) OVER w AS rm FROM s
      WINDOW w AS (PARTITION BY meter_id, channel ORDER BY ts ROWS BETWEEN 360 PRECEDING AND 359 FOLLOWING)),
b AS (SELECT *, value - rm AS mc FROM a),
c AS (SELECT *, count(mc) OVER w AS n, avg(mc) OVER w AS m1, stddev_samp(mc) OVER w AS sd FROM b
      WINDOW w AS (PARTITION BY meter_id, channel ORDER BY ts ROWS BETWEEN 360 PRECEDING AND 359 FOLLOWING))
SELECT meter_id, channel, ts, rm, mc,
       CASE WHEN n >= 10 THEN m1 END AS crm, CASE WHEN n >= 10 THEN sd END AS crsd,
       coalesce(mc > CASE WHEN n >= 10 THEN m1 END + 3 * CASE WHEN n >= 10 THEN sd END, false) AS spike,
       coalesce(mc < CASE WHEN n >= 10 THEN m1 END - 2 * CASE WHEN n >= 10 THEN sd END, false) AS dip
FROM c
"""

MINMAX_SCALE_SQL = f"""
WITH h AS (
  SELECT meter_id, to_timestamp(ceil(epoch_us(ts) / 3600000000.0) * 3600) AS ts, sum(value) AS value
  FROM ({ENERGY_SQL}) WHERE value IS NOT NULL GROUP BY ALL),
b AS (SELECT *, min(value) OVER (PARTITION BY meter_id) AS lo, max(value) OVER (PARTITION BY meter_id) AS hi FROM h)
SELECT meter_id, ts, value, CASE WHEN hi = lo THEN -0.5 ELSE (value - lo) / (hi - lo) - 0.5 END AS scaled FROM b
"""

VALIDATE_AND_ESTIMATE_SQL = f"""
WITH s AS ({SERIES_SQL}),
a AS (
  SELECT meter_id, channel, ts, value AS v, isodow(ts) - 1 AS d, hour(ts) AS h, month(ts) AS mon,
         avg(CASE WHEN value <= 0.01 THEN 1.0 ELSE 0.0 END)
           OVER (PARTITION BY meter_id, channel, isodow(ts), hour(ts)) AS pz,
         lag(ts) OVER w AS pts, lag(value) OVER w AS pv, avg(value) OVER r AS rm, row_number() OVER w AS pos
  FROM s WINDOW w AS (PARTITION BY meter_id, channel ORDER BY ts),
                r AS (PARTITION BY meter_id, channel ORDER BY ts ROWS BETWEEN 360 PRECEDING AND 359 FOLLOWING)),
b AS (SELECT *, v - rm AS mc FROM a),
c AS (SELECT *, count(mc) OVER r AS n, avg(mc) OVER r AS m1, stddev_samp(mc) OVER r AS sd FROM b
      WINDOW r AS (PARTITION BY meter_id, channel ORDER BY ts ROWS BETWEEN 360 PRECEDING AND 359 FOLLOWING)),
e AS (
  SELECT *, pz > 0 AND pz < 1 AS lr,
         CASE WHEN pts IS NULL THEN 0.0 ELSE v - pv END AS vd,
         CASE WHEN pts IS NULL THEN 1.0 ELSE epoch(ts - pts) / 3600.0 END AS td,
         CASE WHEN pts IS NULL THEN false ELSE epoch(ts - pts) <> 3600 END AS gap,
         CASE WHEN n >= 10 THEN m1 END AS crm, CASE WHEN n >= 10 THEN sd END AS crsd, v IS NULL AS na
  FROM c),
f AS (
  SELECT *, coalesce(mc > crm + 3 * crsd, false) AS spike, coalesce(mc < crm - 2 * crsd, false) AS dip FROM e),
g AS (SELECT *, lr OR gap OR spike OR dip OR na AS err FROM f),
i AS (
  SELECT *, CASE WHEN NOT err THEN v END AS interp,
    last_value(CASE WHEN NOT err THEN pos END IGNORE NULLS) OVER (PARTITION BY meter_id, channel ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    last_value(CASE WHEN NOT err THEN v END IGNORE NULLS) OVER (PARTITION BY meter_id, channel ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ppv,
    first_value(CASE WHEN NOT err THEN pos END IGNORE NULLS) OVER (PARTITION BY meter_id, channel ORDER BY pos
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np,
    first_value(CASE WHEN NOT err THEN v END IGNORE NULLS) OVER (PARTITION BY meter_id, channel ORDER BY pos
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS npv
  FROM g)
SELECT meter_id, channel, ts, v, d, h, mon, pz, lr, vd, td, gap, rm, mc, crm, crsd, spike, dip, na, err, interp,
       CASE WHEN NOT err THEN v
            WHEN pp IS NOT NULL AND np IS NOT NULL THEN ppv + (npv - ppv) * (pos - pp) / (np - pp)
            WHEN pp IS NOT NULL THEN ppv
            ELSE v END AS lin
FROM i
"""

APPLY_LOAD_GROWTH_SQL = f"""
WITH z AS (
  SELECT meter_id, ts, value, avg(value) OVER m AS mean, stddev_samp(value) OVER m AS sd,
         CASE WHEN stddev_samp(value) OVER m <> 0 THEN (value - avg(value) OVER m) / stddev_samp(value) OVER m END AS z
  FROM ({ENERGY_SQL}) WHERE value IS NOT NULL WINDOW m AS (PARTITION BY meter_id, year(ts), month(ts))),
y AS (SELECT *, year(ts) - 2023 AS k, row_number() OVER (PARTITION BY meter_id, year(ts) ORDER BY ts) - 1 AS i,
             count(*) OVER (PARTITION BY meter_id, year(ts)) AS n FROM z),
r AS (SELECT *, CASE WHEN k BETWEEN 1 AND 3 THEN 1 + k * i / n END AS ramp FROM y),
f AS (SELECT *, CASE WHEN k <= 0 THEN 1.0 WHEN k <= 3 THEN ramp
                     ELSE coalesce(max(ramp) OVER (PARTITION BY meter_id), 1.0) END AS factor FROM r)
SELECT meter_id, ts, factor,
       CASE WHEN z IS NULL THEN value ELSE mean + (CASE WHEN z > 0 THEN z * factor ELSE z END) * sd END AS grown
FROM f
"""

RESAMPLE_DAILY_SQL = f"""
WITH s AS (SELECT s.*, coalesce(m.timezone, 'UTC') AS tz FROM ({SERIES_SQL}) s LEFT JOIN meters m USING (meter_id)
           WHERE s.value IS NOT NULL)
SELECT meter_id, channel,
       CASE WHEN heartbeat_s < 86400
            THEN timezone(tz, date_trunc('day', timezone(tz, ts - to_seconds(heartbeat_s))) + INTERVAL 1 DAY)
            ELSE ts END AS ts,
       sum(value) AS value, count(value) AS count
FROM s GROUP BY ALL
"""

NORMALIZE_DST_DAYS_SQL = f"""
WITH s AS (SELECT s.*, coalesce(m.timezone, 'UTC') AS tz FROM ({SERIES_SQL}) s LEFT JOIN meters m USING (meter_id)
           WHERE s.heartbeat_s = 3600),
l AS (SELECT *, timezone(tz, ts) AS local_ts, timezone(tz, ts - INTERVAL 1 HOUR) AS prev_wall FROM s),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, channel, local_ts ORDER BY ts) AS occ FROM l)
      WHERE occ = 1)
SELECT meter_id, channel, local_ts, value FROM o
UNION ALL
SELECT meter_id, channel, local_ts - INTERVAL 1 HOUR, value FROM o WHERE prev_wall < local_ts - INTERVAL 1 HOUR
"""


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many reads of each series every validation check flags, and the share repaired."""
    return V.validation_summary(V.validate_and_estimate(series(spark, folder)))


VALIDATION_SUMMARY_SQL = f"""
SELECT meter_id, channel, count(*) AS reads, count(*) FILTER (WHERE lr) AS lr_reads,
       count(*) FILTER (WHERE gap) AS gap_reads, count(*) FILTER (WHERE spike) AS spike_reads,
       count(*) FILTER (WHERE dip) AS dip_reads, count(*) FILTER (WHERE na) AS na_reads,
       count(*) FILTER (WHERE err) AS err_reads, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE err) / count(*) AS repaired_share
FROM ({VALIDATE_AND_ESTIMATE_SQL}) GROUP BY ALL
"""

DAILY_USAGE_RESTATEMENT_SQL = """
WITH x AS (SELECT meter_id, channel, ts, arg_min(value, (received_ts, -value)) AS f, arg_max(value, (received_ts, value)) AS l,
                  arg_max(heartbeat_s, (received_ts, value, heartbeat_s)) AS hb, max(received_ts) AS last_at
           FROM interval_reads WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL)
SELECT meter_id, channel, CAST(ts - to_seconds(hb) AS DATE) AS day, count(*), sum(f), sum(l), count(*) FILTER (WHERE f <> l), max(last_at)
FROM x GROUP BY ALL
"""
