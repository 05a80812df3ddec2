"""Outlier jobs: weekly-slot periodicity, level-shift episodes, and the choice by load shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import outliers as O
from wattline.plans.inputs import series, table


def periodicity_outliers(spark: SparkSession, folder: str, nr_mads: float = 7.0, window: int = 40,
                         no_of_occurences: int = 12) -> DataFrame:
    return O.periodicity_outliers(series(spark, folder), table(spark, folder, "meters"), nr_mads, window,
                                  no_of_occurences)


def dip_spike_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return O.dip_spike_episodes(series(spark, folder))


def outliers_by_load_shape(spark: SparkSession, folder: str) -> DataFrame:
    return O.outliers_by_load_shape(series(spark, folder), table(spark, folder, "meters"))


# DuckDB SQL over the standard tables stating what the job returns (hourly
# and quarter-hourly series); the test suite compares the job with it.

def _periodicity_branch(r: int) -> str:
    half, k = 720 * r, 20 * r
    return f"""
SELECT * FROM (
  SELECT meter_id, channel, ts, r, resid,
         median(resid) OVER sl AS med, list(resid) OVER sl AS fr
  FROM (SELECT *, value - avg(value) OVER (PARTITION BY meter_id, channel ORDER BY ts
                                           ROWS BETWEEN {half} PRECEDING AND {half - 1} FOLLOWING) AS resid
        FROM g WHERE r = {r})
  WINDOW sl AS (PARTITION BY meter_id, channel, isodow(ts), hour(ts) ORDER BY ts
                ROWS BETWEEN {k} PRECEDING AND {k - 1} FOLLOWING))
"""


PERIODICITY_OUTLIERS_SQL = f"""
WITH s AS (
  SELECT meter_id, channel, ts, value, heartbeat_s FROM (
    SELECT meter_id, channel, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, heartbeat_s,
           row_number() OVER (PARTITION BY meter_id, channel, ts
                              ORDER BY received_ts DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST)
             AS rn
    FROM interval_reads) WHERE rn = 1 AND value IS NOT NULL),
g AS (SELECT s.*, 3600.0 / median(heartbeat_s) OVER (PARTITION BY meter_id, channel) AS r FROM s),
b AS ({_periodicity_branch(1)} UNION ALL {_periodicity_branch(4)}),
dv AS (SELECT b.*, abs(resid - med) > 7 * list_aggregate(list_transform(fr, lambda x: abs(x - med)), 'median')
                     AS deviates,
              CAST(timezone(coalesce(m.timezone, 'UTC'), b.ts) AS DATE) AS local_date
       FROM b LEFT JOIN meters m USING (meter_id)),
c AS (SELECT *, count(*) FILTER (WHERE deviates) OVER (PARTITION BY meter_id, channel, local_date) AS deviating FROM dv)
SELECT meter_id, channel, ts, local_date, deviating FROM c WHERE deviating > 12 * r
"""
