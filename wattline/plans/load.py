"""Jobs that hold metered load against bookings, capacity tags and load profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import load as L
from wattline.operators.profiles import billing_periods, resolve_profile
from wattline.plans.inputs import energy_series, table
from wattline.plans.profiles import PERIODS_SQL, RESOLVE_PROFILE_SQL
from wattline.plans.series import INTERPOLATE_FLAGGED_SQL
from wattline.session import cut_lineage


def booked_vs_actual_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return L.booked_vs_actual_volumes(energy_series(spark, folder), billing_periods(table(spark, folder, "scalar_reads")),
                                      table(spark, folder, "contract_items"), table(spark, folder, "pricing_requests"))


def coincident_peak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Peak hours are found first and looked up afterwards, so the hourly load is stored in between."""
    return L.coincident_peak_report(cut_lineage(L.hourly_load(energy_series(spark, folder))), table(spark, folder, "capacity_tags"))


def profile_fit_report(spark: SparkSession, folder: str) -> DataFrame:
    meters, profiles = table(spark, folder, "meters"), table(spark, folder, "profiles")
    return L.profile_fit_report(L.hourly_load(energy_series(spark, folder)), meters, profiles, resolve_profile(meters, profiles))


# DuckDB SQL over the standard tables stating what the jobs return; the test
# suite compares each job with its statement.

LIN_SQL = f"SELECT meter_id, channel, ts, lin FROM ({INTERPOLATE_FLAGGED_SQL}) WHERE channel = '1' AND lin IS NOT NULL"

HOURLY_LOAD_SQL = f"""
SELECT meter_id, date_trunc('hour', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS ts, sum(lin) AS value
FROM ({LIN_SQL}) GROUP BY 1, 2
"""

COINCIDENT_PEAK_SQL = f"""
WITH h AS MATERIALIZED (
  SELECT *, split_part(meter_id, '_', 1) AS market, CAST(date_trunc('month', ts - INTERVAL 1 HOUR) AS DATE) AS month
  FROM ({HOURLY_LOAD_SQL})),
s AS (SELECT market, month, ts, sum(value) AS total FROM h GROUP BY ALL),
c AS (SELECT market, month, ts AS cp_ts, total FROM s
      QUALIFY row_number() OVER (PARTITION BY market, month ORDER BY total DESC, ts) = 1),
m AS (SELECT h.meter_id, h.month, h.market, c.cp_ts, c.total, coalesce(max(value) FILTER (WHERE h.ts = c.cp_ts), 0) AS cp, max(value) AS peak
      FROM h JOIN c USING (market, month) GROUP BY ALL),
t AS (SELECT m.meter_id, m.month, 1000 * t.tag AS kw FROM m JOIN capacity_tags t ON t.meter_id = m.meter_id
        AND t.tag_type = 'CAPACITY_TAG_OVRD' AND m.cp_ts BETWEEN t.start_ts AND t.stop_ts
      QUALIFY row_number() OVER (PARTITION BY m.meter_id, m.month
                                 ORDER BY t.start_ts DESC, t.updated_ts DESC NULLS LAST, t.tag DESC NULLS LAST) = 1)
SELECT m.*, t.kw, CASE WHEN t.kw <> 0 THEN 100 * (m.cp - t.kw) / t.kw END FROM m LEFT JOIN t USING (meter_id, month)
"""

BOOKED_VS_ACTUAL_SQL = f"""
WITH l AS MATERIALIZED (
  SELECT r.meter_id, r.ts, r.lin, s.heartbeat_s FROM ({LIN_SQL}) r JOIN (
    SELECT meter_id, channel, ts, any_value(heartbeat_s) AS heartbeat_s FROM interval_reads GROUP BY ALL) s USING (meter_id, channel, ts)),
q AS (SELECT quote_num, revision, arg_max(CAST(coalesce(annual_usage_mwh, 'nan') AS DOUBLE), (created_ts, request_id)) AS mwh
      FROM pricing_requests GROUP BY ALL),
c AS (SELECT contract_uid, min(start_date) AS a, max(stop_date) + 1 AS b, count(DISTINCT meter_id) AS n,
             any_value(1000 * CASE WHEN NOT isnan(q.mwh) THEN q.mwh END) AS y
      FROM contract_items i JOIN q ON q.quote_num = i.contract_id AND q.revision = i.revision GROUP BY contract_uid),
e AS (SELECT *, CAST(unnest(generate_series(date_trunc('month', a), CAST(b AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
w AS (SELECT contract_uid, n, y, month, greatest(a, month) AS f, least(b, CAST(month + INTERVAL 1 MONTH AS DATE)) AS t FROM e),
z AS (SELECT w.*, i.meter_id, CAST(f AS TIMESTAMPTZ) AS lo, CAST(t AS TIMESTAMPTZ) AS hi
      FROM w JOIN (SELECT DISTINCT contract_uid, meter_id FROM contract_items) i USING (contract_uid) WHERE f < t),
u AS (SELECT z.contract_uid, z.month, l.lin AS kwh, l.heartbeat_s AS sec FROM z JOIN l ON l.meter_id = z.meter_id AND l.ts > lo AND l.ts <= hi
      UNION ALL
      SELECT contract_uid, month, value * o / epoch(stop_ts - start_ts), o FROM (
        SELECT z.contract_uid, z.month, p.*, epoch(least(hi, stop_ts) - greatest(lo, start_ts)) AS o
        FROM z JOIN ({PERIODS_SQL}) p ON p.meter_id = z.meter_id AND stop_ts > lo AND start_ts < hi
        WHERE p.value IS NOT NULL AND stop_ts > start_ts AND z.meter_id NOT IN (SELECT meter_id FROM l)) WHERE o > 0),
g AS (SELECT contract_uid, month, sum(kwh) AS kwh, sum(sec) AS sec FROM u GROUP BY ALL),
r AS (SELECT contract_uid, month, kwh, sec / (n * 86400.0 * (t - f)) AS covered, y * (t - f) / 365.0 * sec / (n * 86400.0 * (t - f)) AS booked
      FROM g JOIN w USING (contract_uid, month))
SELECT *, CASE WHEN booked <> 0 THEN 100 * (kwh - booked) / booked END FROM r
"""

PROFILE_FIT_SQL = f"""
WITH h AS (SELECT h.*, coalesce(m.timezone, 'UTC') AS timezone FROM ({HOURLY_LOAD_SQL}) h LEFT JOIN meters m USING (meter_id)),
f AS (SELECT h.meter_id, p.profile_id,
             CASE WHEN min(h.value) < max(h.value) AND min(p.value) < max(p.value) THEN corr(h.value, p.value) END AS fit
      FROM h JOIN profiles p ON p.classifier = 'Usage' AND p.local_ts = timezone(h.timezone, h.ts) AND p.value IS NOT NULL GROUP BY ALL),
b AS (SELECT * FROM f WHERE fit IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY round(fit, 12) DESC, profile_id) = 1),
a AS (SELECT meter_id, profile_id FROM ({RESOLVE_PROFILE_SQL}) WHERE status = 'ok')
SELECT b.meter_id, a.profile_id, f.fit, b.profile_id, b.fit
FROM b LEFT JOIN a USING (meter_id) LEFT JOIN f ON f.meter_id = b.meter_id AND f.profile_id = a.profile_id
"""
