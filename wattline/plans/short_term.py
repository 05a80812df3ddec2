"""Short-term forecast jobs: losses, training examples, ridge, naive and tiered forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import series as S
from wattline.operators import short_term as ST
from wattline.plans.inputs import energy_series, table

START, END, GAP_DAYS = "2024-03-01 00:00:00", "2024-03-03 00:00:00", 3


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    return S.hourly_sums(energy_series(spark, folder), table(spark, folder, "meters"))


def _examples(spark: SparkSession, folder: str, gap_days: int, holidays: Sequence[str]) -> DataFrame:
    scaled = S.minmax_scale(_hourly(spark, folder))
    return ST.build_training_set(ST.local_days(scaled), gap_days, holidays)


def apply_load_losses(spark: SparkSession, folder: str) -> DataFrame:
    d = ST.apply_load_losses(_hourly(spark, folder), table(spark, folder, "meters"), table(spark, folder, "profiles"))
    return d.select("meter_id", "ts", "loss", "value")


def build_training_set(spark: SparkSession, folder: str, gap_days: int = GAP_DAYS,
                       holidays: Sequence[str] = ()) -> DataFrame:
    return _examples(spark, folder, gap_days, holidays).select("meter_id", "origin", "features", "target")


def ridge_forecast(spark: SparkSession, folder: str, start: str = START, end: str = END, gap_days: int = GAP_DAYS,
                   alpha: float = 1.5) -> DataFrame:
    return ST.ridge_forecast(_examples(spark, folder, gap_days, ()), start, end, gap_days, alpha)


def naive_forecast(spark: SparkSession, folder: str, start: str = START, end: str = END, gap_days: int = GAP_DAYS,
                   mode: str = "week") -> DataFrame:
    return ST.naive_forecast(_hourly(spark, folder), start, end, gap_days, mode)


def short_term_forecast(spark: SparkSession, folder: str, start: str = START, end: str = END,
                        gap_days: int = GAP_DAYS, history_days: int = 60) -> DataFrame:
    return ST.short_term_forecast(_hourly(spark, folder), _examples(spark, folder, gap_days, ()),
                                  table(spark, folder, "meters"), table(spark, folder, "profiles"), start, end,
                                  gap_days, history_days)


# DuckDB SQL over the standard tables stating what the job returns; the test
# suite compares the job with its statement.

APPLY_LOAD_LOSSES_SQL = """
WITH s AS (
  SELECT meter_id, ts, value FROM (
    SELECT meter_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (PARTITION BY meter_id, channel, ts
                              ORDER BY received_ts DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST)
             AS rn
    FROM interval_reads WHERE channel = '1') WHERE rn = 1 AND value IS NOT NULL),
h AS (SELECT meter_id, to_timestamp(ceil(epoch_us(ts) / 3600000000.0) * 3600) AS ts, sum(value) AS value
      FROM s GROUP BY ALL),
e AS (SELECT meter_id, unnest(tags) AS e, unnest(generate_series(1, len(tags))) AS pos FROM meters),
lvl AS (SELECT meter_id, list_last(list_filter(e.properties, lambda x: x.key = 'tension_lvl')).value AS raw
        FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY e.version DESC, pos DESC) rn FROM e
              WHERE e.tag = 'premise') WHERE rn = 1),
loss AS (SELECT classifier AS level, CAST(local_ts AS TIMESTAMPTZ) AS ts, avg(value) AS loss FROM profiles
         WHERE profile_id = 'load_losses' GROUP BY ALL)
SELECT h.meter_id, h.ts, loss.loss, h.value * (1 + loss.loss) AS value
FROM h LEFT JOIN lvl USING (meter_id)
LEFT JOIN loss ON loss.level = CASE WHEN lvl.raw = 'BTE' THEN 'BT' ELSE lvl.raw END AND loss.ts = h.ts
"""

NAIVE_WEEK_SQL = """
WITH s AS (
  SELECT meter_id, ts, value FROM (
    SELECT meter_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (PARTITION BY meter_id, channel, ts
                              ORDER BY received_ts DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST)
             AS rn
    FROM interval_reads WHERE channel = '1') WHERE rn = 1 AND value IS NOT NULL),
h AS (SELECT s.meter_id, to_timestamp(ceil(epoch_us(s.ts) / 3600000000.0) * 3600) AS ts, sum(s.value) AS value
      FROM s GROUP BY ALL),
hl AS (SELECT h.*, timezone(coalesce(m.timezone, 'UTC'), h.ts) AS local_ts FROM h LEFT JOIN meters m USING (meter_id)),
d AS (SELECT meter_id, least(date_trunc('day', max(local_ts)), TIMESTAMP '2024-02-27 00:00:00') AS dd FROM hl
      GROUP BY 1),
g AS (SELECT meter_id, dd, unnest(generate_series(TIMESTAMP '2024-03-01 01:00:00', TIMESTAMP '2024-03-04 00:00:00',
                                                  INTERVAL 1 HOUR)) AS t FROM d),
k AS (SELECT *, t - to_hours(CAST(168 * ceil(epoch(t - dd) / 3600.0 / 168) AS BIGINT)) AS src FROM g),
src AS (SELECT meter_id, local_ts, arg_max(value, ts) AS value FROM hl GROUP BY ALL)
SELECT k.meter_id, k.t AS ts, src.value FROM k LEFT JOIN src ON src.meter_id = k.meter_id AND src.local_ts = k.src
"""


def _training_set_sql(gap_days: int = GAP_DAYS) -> str:
    from wattline.operators.short_term import RBF_C, RBF_DAYS

    def lag(k: int) -> str:
        return f"lag(scaled, {k}) OVER w"

    hist = [lag(72 + i) for i in range(24)]
    rbf = []
    for i in range(24):
        parts = [f"({lag(24 * d + i)} + {RBF_C!r} * ({lag(24 * d + i - 1)} + {lag(24 * d + i + 1)}))" for d in RBF_DAYS]
        rbf.append(f"(({' + '.join(parts)}) / {4 + 8 * RBF_C!r})")
    targets = [f"lead(scaled, {24 * gap_days + h}) OVER w" for h in range(1, 25)]
    probe = f"(local_ts + INTERVAL {gap_days} DAY - INTERVAL 1 SECOND)"
    flags = [f"CASE WHEN isodow({probe}) - 1 = {k} THEN 1.0 ELSE 0.0 END" for k in range(7)]
    return f"""
WITH s AS (
  SELECT meter_id, ts, value FROM (
    SELECT meter_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (PARTITION BY meter_id, channel, ts
                              ORDER BY received_ts DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST)
             AS rn
    FROM interval_reads WHERE channel = '1') WHERE rn = 1 AND value IS NOT NULL),
h AS (SELECT meter_id, to_timestamp(ceil(epoch_us(ts) / 3600000000.0) * 3600) AS ts, sum(value) AS value
      FROM s GROUP BY ALL),
sc AS (SELECT h.*, coalesce(m.timezone, 'UTC') AS tz,
              CASE WHEN max(value) OVER p = min(value) OVER p THEN -0.5
                   ELSE (value - min(value) OVER p) / (max(value) OVER p - min(value) OVER p) - 0.5 END AS scaled
       FROM h LEFT JOIN meters m USING (meter_id) WINDOW p AS (PARTITION BY meter_id)),
lt AS (SELECT *, timezone(tz, ts) AS local_ts, timezone(tz, ts - INTERVAL 1 HOUR) AS prev_wall FROM sc),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, local_ts ORDER BY ts) AS occ FROM lt)
      WHERE occ = 1),
wl AS (SELECT meter_id, local_ts, scaled FROM o
       UNION ALL SELECT meter_id, local_ts - INTERVAL 1 HOUR, scaled FROM o WHERE prev_wall <> local_ts - INTERVAL 1 HOUR),
bd AS (SELECT meter_id, date_trunc('day', min(local_ts)) AS a, date_trunc('day', max(local_ts)) AS b FROM wl GROUP BY 1),
grid AS (SELECT meter_id, unnest(generate_series(a, b + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS local_ts FROM bd),
days AS (SELECT g.meter_id, g.local_ts, wl.scaled FROM grid g LEFT JOIN wl USING (meter_id, local_ts)),
ex AS (SELECT meter_id, local_ts,
              [{", ".join(hist + rbf + flags + ["0.0"])}] AS features,
              [{", ".join(targets)}] AS target
       FROM days WINDOW w AS (PARTITION BY meter_id ORDER BY local_ts))
SELECT meter_id, local_ts AS origin, features, target FROM ex
WHERE hour(local_ts) = 0 AND minute(local_ts) = 0
  AND len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0
"""


BUILD_TRAINING_SET_SQL = _training_set_sql()
