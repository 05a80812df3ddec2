"""Jobs over the catalogue of stored vendor payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators.series import missing_hours
from wattline.plans.inputs import energy_series, table
from wattline.plans.series import ENERGY_SQL
from wattline.session import run_dir
from wattline.sources import payloads as PL


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "payload_files")


def payload_interval_reads(spark: SparkSession, folder: str, drop_null: bool = False) -> DataFrame:
    return PL.payload_interval_reads(_files(spark, folder), drop_null)


def payload_scalar_reads(spark: SparkSession, folder: str) -> DataFrame:
    return PL.payload_scalar_reads(_files(spark, folder))


def payload_capacity_tags(spark: SparkSession, folder: str) -> DataFrame:
    return PL.payload_capacity_tags(_files(spark, folder))


def latest_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return PL.latest_payloads(_files(spark, folder))


def recover_missing_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Hours missing from the metered history, recovered from the history payloads once sent to the vendor."""
    return PL.recover_missing_reads(_files(spark, folder), missing_hours(energy_series(spark, folder)))


def export_payload_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return PL.export_payload_csv(_files(spark, folder), out_dir or run_dir(spark, "export_payload_csv"))


def recent_files(spark: SparkSession, folder: str, n: int = 50, as_of: str | None = None) -> DataFrame:
    return PL.recent_files(_files(spark, folder), n, as_of)


def forecast_repair_and_score(spark: SparkSession, folder: str, shift_hours: int = 6, pairs: int = 160,
                              out_dir: str | None = None) -> DataFrame:
    """Repair six-hour-late vendor forecasts, write them per meter, and score both versions."""
    target = out_dir or run_dir(spark, "forecast_repair_and_score")
    return PL.forecast_repair_and_score(_files(spark, folder), energy_series(spark, folder), target, shift_hours, pairs)


# DuckDB SQL over the standard tables stating what the jobs return; the test
# suite compares each job with its statement.

LATEST_PAYLOADS_SQL = """
WITH k AS (
  SELECT *, CASE WHEN read_only THEN 'history' WHEN NOT read_only THEN 'forecast'
                 WHEN list_contains(tags, 'ingestion') THEN 'history'
                 WHEN list_contains(tags, 'response') THEN 'forecast' END AS kind
  FROM payload_files)
SELECT meter_id, kind, file_id, filename, updated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, kind ORDER BY updated_ts DESC, created_ts DESC, filename DESC) rn
  FROM k WHERE kind IS NOT NULL) WHERE rn = 1
"""

RECENT_FILES_SQL = """
WITH top AS (SELECT file_id, filename, updated_ts FROM payload_files ORDER BY updated_ts DESC, file_id DESC LIMIT 50)
SELECT * FROM top
WHERE ends_with(lower(filename), '.csv')
  AND updated_ts > (SELECT max(updated_ts) FROM payload_files) - INTERVAL 3 DAY
"""

PAYLOAD_INTERVAL_READS_SQL = """
WITH f AS (SELECT file_id, meter_id, body FROM payload_files WHERE json_valid(body)),
b AS (SELECT file_id, meter_id, unnest(list_zip(bl, range(len(bl)))) AS z FROM (
        SELECT file_id, meter_id, json_extract(body, '$.account.timeseriesdataidr[*]') AS bl FROM f)),
r AS (SELECT file_id, meter_id, CAST(z[2] AS INTEGER) AS block_pos,
             json_extract_string(z[1], '$.channel') AS channel,
             TRY_CAST(json_extract_string(z[1], '$.heartbeat') AS BIGINT) AS heartbeat_s,
             json_extract(z[1], '$.reads[*]') AS rl FROM b),
e AS (SELECT file_id, meter_id, block_pos, channel, heartbeat_s, unnest(list_zip(rl, range(len(rl)))) AS z FROM r)
SELECT file_id, meter_id, block_pos, CAST(z[2] AS INTEGER) AS read_pos, channel, heartbeat_s,
       TRY_CAST(json_extract_string(z[1], '$.t') AS TIMESTAMPTZ) AS ts,
       TRY_CAST(trim(json_extract_string(z[1], '$.v')) AS DOUBLE) AS value
FROM e
"""

PAYLOAD_SCALAR_READS_SQL = """
WITH b AS (SELECT file_id, meter_id, unnest(list_zip(sl, range(len(sl)))) AS z FROM (
        SELECT file_id, meter_id, json_extract(body, '$.account.timeseriesdatascalar[*]') AS sl
        FROM payload_files WHERE json_valid(body)))
SELECT file_id, meter_id, CAST(z[2] AS INTEGER) AS pos,
       TRY_CAST(json_extract_string(z[1], '$.start') AS TIMESTAMPTZ) AS start_ts,
       TRY_CAST(json_extract_string(z[1], '$.stop') AS TIMESTAMPTZ) AS stop_ts,
       TRY_CAST(trim(json_extract_string(z[1], '$.v')) AS DOUBLE) AS value
FROM b
"""

PAYLOAD_CAPACITY_TAGS_SQL = """
WITH c AS (SELECT meter_id, unnest(json_extract(body, '$.account.captag[*]')) AS c
           FROM payload_files WHERE json_valid(body))
SELECT DISTINCT meter_id, TRY_CAST(json_extract_string(c, '$.start') AS TIMESTAMPTZ) AS start_ts,
       TRY_CAST(json_extract_string(c, '$.stop') AS TIMESTAMPTZ) AS stop_ts,
       TRY_CAST(trim(json_extract_string(c, '$.v')) AS DOUBLE) AS tag
FROM c
"""

_NEWEST_FORECAST_READS_SQL = f"""
WITH lp AS (SELECT file_id FROM ({LATEST_PAYLOADS_SQL}) WHERE kind = 'forecast'),
r AS (SELECT * FROM ({PAYLOAD_INTERVAL_READS_SQL}) WHERE file_id IN (SELECT file_id FROM lp)
      AND value IS NOT NULL AND ts IS NOT NULL)
"""

EXPORT_PAYLOAD_CSV_SQL = _NEWEST_FORECAST_READS_SQL + """
SELECT meter_id, block_pos, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts FROM r GROUP BY ALL
UNION ALL
SELECT meter_id, NULL, count(*), min(ts), max(ts) FROM r GROUP BY meter_id
"""

OVERLAY_SERIES_SQL = _NEWEST_FORECAST_READS_SQL + """
, f AS (SELECT meter_id, ts, arg_max(value, (block_pos, read_pos)) AS value FROM r GROUP BY ALL),
h AS (SELECT meter_id, ts, value FROM (
        SELECT meter_id, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
               row_number() OVER (PARTITION BY meter_id, channel, ts ORDER BY received_ts DESC,
                                  CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
        FROM interval_reads WHERE channel = '1') WHERE rn = 1 AND value IS NOT NULL)
SELECT coalesce(h.meter_id, f.meter_id) AS meter_id, coalesce(h.ts, f.ts) AS ts, coalesce(h.value, f.value) AS value,
       CASE WHEN h.value IS NOT NULL THEN 'history' ELSE 'forecast' END AS source
FROM h FULL OUTER JOIN f ON h.meter_id = f.meter_id AND h.ts = f.ts
"""

FORECAST_REPAIR_AND_SCORE_SQL = _NEWEST_FORECAST_READS_SQL + """
, fc AS (SELECT meter_id, ts, arg_max(value, (block_pos, read_pos)) AS value FROM r GROUP BY ALL),
act AS (SELECT meter_id, to_timestamp(ceil(epoch_us(ts) / 3600000000.0) * 3600) AS ts, sum(value) AS value FROM (
          SELECT meter_id, ts, value, row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_ts DESC,
                                  CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
          FROM interval_reads WHERE channel = '1') WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
f0 AS (SELECT meter_id, min(ts) AS f0 FROM fc GROUP BY 1),
rep AS (SELECT meter_id, ts + INTERVAL 6 HOUR AS ts, value FROM fc
        UNION ALL
        SELECT a.meter_id, a.ts, a.value FROM act a JOIN f0 USING (meter_id)
        WHERE a.ts >= f0.f0 AND a.ts < f0.f0 + INTERVAL 6 HOUR),
e AS (SELECT * FROM (SELECT meter_id, fc.value - act.value AS o, rep.value - act.value AS r,
                            row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS rn
                     FROM fc JOIN rep USING (meter_id, ts) JOIN act USING (meter_id, ts)) WHERE rn <= 160)
SELECT meter_id, count(*), pow(sum(o), 2), avg(o * o), pow(sum(r), 2), avg(r * r),
       CASE WHEN avg(r * r) < avg(o * o) THEN 'repaired' ELSE 'original' END
FROM e GROUP BY meter_id
"""

RECOVER_MISSING_READS_SQL = f"""
WITH g AS (SELECT meter_id, ts FROM ({ENERGY_SQL}) WHERE value IS NOT NULL),
span AS (SELECT meter_id, min(ts) AS lo, max(ts) AS hi FROM g GROUP BY 1),
k AS (SELECT file_id, filename, created_ts, updated_ts FROM payload_files
      WHERE coalesce(read_only, list_contains(tags, 'ingestion'))),
c AS (SELECT r.*, k.* EXCLUDE (file_id) FROM ({PAYLOAD_INTERVAL_READS_SQL}) r JOIN k USING (file_id) JOIN span s USING (meter_id)
      WHERE r.channel = '1' AND r.heartbeat_s = 3600 AND r.value IS NOT NULL AND NOT isnan(r.value)
        AND r.ts > s.lo AND r.ts < s.hi AND date_trunc('hour', r.ts) = r.ts),
m AS (SELECT * FROM c WHERE NOT EXISTS (FROM g WHERE g.meter_id = c.meter_id AND g.ts > c.ts - INTERVAL 1 HOUR AND g.ts <= c.ts))
SELECT meter_id, ts, arg_max(value, o) AS value, arg_max(file_id, o) AS file_id, count(DISTINCT file_id) AS files,
       count(DISTINCT value) > 1 AS conflict
FROM (SELECT *, (updated_ts, created_ts, filename, file_id, block_pos, read_pos) AS o FROM m) GROUP BY meter_id, ts
"""
