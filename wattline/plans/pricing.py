"""Pricing-queue jobs: SLA figures, the open-request report, meter counts, usage reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import pricing as P
from wattline.operators.profiles import billing_periods, resolve_profile
from wattline.plans.inputs import energy_series, table
from wattline.plans.profiles import RESOLVE_PROFILE_SQL
from wattline.session import run_dir


def queue_sla_metrics(spark: SparkSession, folder: str, as_of: str = "2024-03-07") -> DataFrame:
    return P.queue_sla_metrics(table(spark, folder, "pricing_requests"), table(spark, folder, "request_activities"),
                               as_of)


def pricing_queue_report(spark: SparkSession, folder: str, as_of: str = "2024-03-07") -> DataFrame:
    return P.pricing_queue_report(table(spark, folder, "pricing_requests"),
                                  table(spark, folder, "request_activities"), as_of)


def request_meter_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.request_meter_counts(table(spark, folder, "pricing_requests"), table(spark, folder, "contract_items"),
                                  table(spark, folder, "interval_reads"), table(spark, folder, "scalar_reads"))


def reconcile_annual_usage(spark: SparkSession, folder: str, top: int = 500) -> DataFrame:
    return P.reconcile_annual_usage(billing_periods(table(spark, folder, "scalar_reads")), energy_series(spark, folder),
                                    table(spark, folder, "flow_runs"), top)


def pricing_readiness_report(spark: SparkSession, folder: str, as_of: str = "2024-03-07", out_dir: str | None = None) -> DataFrame:
    """Which active requests can be priced, and how many of their meters hold up the others.

    The checked meters are stored once in ``<out_dir>/meters``; the blocked ones
    stand in ``<out_dir>/blocked`` with their request and blockers, for those who
    chase the missing data.
    """
    target = out_dir or run_dir(spark, "pricing_readiness")
    resolved = resolve_profile(table(spark, folder, "meters"), table(spark, folder, "profiles"))
    checked = P.pricing_blockers(
        table(spark, folder, "pricing_requests"), table(spark, folder, "contract_items"), table(spark, folder, "interval_reads"),
        table(spark, folder, "scalar_reads"), resolved, table(spark, folder, "capacity_tags"), as_of)
    checked.write.mode("overwrite").parquet(f"{target}/meters")
    checked = spark.read.parquet(f"{target}/meters")
    checked.filter("no_usage OR no_profile OR no_tag").write.mode("overwrite").parquet(f"{target}/blocked")
    return P.pricing_readiness(checked)


# DuckDB SQL over the standard tables stating what the jobs return; the test
# suite compares each job with its statement.

QUEUE_SLA_SQL = """
WITH pip AS (
  SELECT request_id, arg_max(status, (created_ts, activity_id)) AS st, arg_max(completed_ts, (created_ts, activity_id)) AS c
  FROM request_activities WHERE activity_type = 'Perform Initial Pricing' GROUP BY request_id),
d AS (
  SELECT r.*, coalesce(pip.st <> 'Not Started', false) AS started, CAST(pip.c AS DATE) AS done,
         date_diff('day', r.receipt_date, r.due_date) AS dd, dayofweek(r.due_date) + 1 AS wdue,
         dayofweek(r.receipt_date) + 1 AS wrec
  FROM pricing_requests r LEFT JOIN pip USING (request_id))
SELECT request_id,
  CAST(dd - 2 * floor(dd / 7) - 2 * CAST(wdue < wrec AS INT) + CAST(wrec = 7 AS INT) - CAST(wdue = 7 AS INT) + 1 AS INT)
    AS work_days,
  CASE WHEN due_date < done THEN 'N'
       WHEN done IS NULL AND active = 'Y' AND due_date < DATE '2024-03-07' THEN 'N'
       WHEN done IS NOT NULL THEN 'Y' END AS met_due,
  CAST(date_diff('day', CAST(created_ts AS DATE), due_date) AS INT) AS lead_time,
  CAST(CASE WHEN done IS NULL THEN date_diff('day', DATE '2024-03-07', due_date) ELSE 0 END AS INT) AS days_to_due,
  CAST(10 * CAST(started OR validated_date IS NOT NULL AS INT) + 10 * CAST(started AS INT)
       + 10 * CAST(done IS NOT NULL AS INT) AS INT) AS tracker
FROM d
"""

REQUEST_METER_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT contract_id AS quote_num, meter_id FROM contract_items),
i AS (SELECT DISTINCT meter_id FROM interval_reads WHERE value IS NOT NULL),
s AS (SELECT DISTINCT meter_id FROM scalar_reads WHERE value IS NOT NULL),
g AS (SELECT m.quote_num, list_sort(list(DISTINCT split_part(m.meter_id, '_', 2))) AS utilities,
             count(*) AS meters, count(i.meter_id) AS ir,
             count(*) FILTER (WHERE s.meter_id IS NOT NULL AND i.meter_id IS NULL) AS sr
      FROM m LEFT JOIN i USING (meter_id) LEFT JOIN s USING (meter_id) GROUP BY m.quote_num)
SELECT r.request_id, coalesce(g.utilities, []), coalesce(g.meters, 0), coalesce(g.ir, 0), coalesce(g.sr, 0)
FROM pricing_requests r LEFT JOIN g USING (quote_num)
"""

PRICING_QUEUE_REPORT_SQL = f"""
WITH sla AS ({QUEUE_SLA_SQL}),
r AS (SELECT * FROM pricing_requests WHERE receipt_date >= DATE '2024-01-01' AND coalesce(exp_flag, '') <> 'Y')
SELECT r.request_id, r.quote_num, r.revision, r.sales_stage, r.legal_entity, r.partner, r.sales_rep, r.analyst,
       CASE WHEN r.key_account = 'Y' THEN r.account_rep END, s.work_days, s.met_due, s.lead_time, s.days_to_due,
       s.tracker, gud.status, gud.created_ts, gud.completed_ts, pip.status, pip.created_ts, pip.completed_ts, vee.status, vee.created_ts, vee.completed_ts, esc.status, esc.created_ts, esc.completed_ts, la.status, la.created_ts, la.completed_ts, psr.status, psr.created_ts, psr.completed_ts
FROM r JOIN sla s ON s.request_id = r.request_id
LEFT JOIN request_activities gud ON gud.request_id = r.request_id AND gud.activity_type = 'Gather Usage Data'
LEFT JOIN request_activities pip ON pip.request_id = r.request_id AND pip.activity_type = 'Perform Initial Pricing'
LEFT JOIN request_activities vee ON vee.request_id = r.request_id AND vee.activity_type = 'Load Data and Perform VEE'
LEFT JOIN request_activities esc ON esc.request_id = r.request_id AND esc.activity_type = 'Escalation Request'
LEFT JOIN request_activities la ON la.request_id = r.request_id AND la.activity_type = 'Load Analytic'
LEFT JOIN request_activities psr ON psr.request_id = r.request_id AND psr.activity_type = 'Pending Sales Response'
"""

RECONCILE_ANNUAL_USAGE_SQL = """
WITH p AS (SELECT meter_id, start_ts, stop_ts, arg_max(value, (received_ts, value IS NOT NULL, value)) AS value
           FROM scalar_reads GROUP BY ALL),
r AS (SELECT meter_id, sum(value) * 12 / count(value) AS r FROM p WHERE value IS NOT NULL GROUP BY 1),
s AS (SELECT meter_id, value, heartbeat_s FROM (
        SELECT meter_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, heartbeat_s,
               row_number() OVER (PARTITION BY meter_id, channel, ts ORDER BY received_ts DESC,
                                  CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
        FROM interval_reads WHERE channel = '1') WHERE rn = 1 AND value IS NOT NULL),
f AS (SELECT meter_id, CASE WHEN sum(heartbeat_s) <> 0 THEN sum(value) * 8760 / (sum(heartbeat_s) / 3600.0) END AS f
      FROM s GROUP BY 1),
runs AS (SELECT *, list_last(list_filter(properties, lambda x: x.key = 'prnumber')).value AS pr FROM flow_runs),
lr AS (SELECT meter_id, arg_max(properties, (flow_ts, flow_id)) AS props FROM runs WHERE pr IS NOT NULL GROUP BY 1),
b0 AS (SELECT meter_id,
         TRY_CAST(list_last(list_filter(props, lambda x: x.key = 'datasetMetadata.RAW.usage')).value AS DOUBLE) AS u,
         round_even(epoch(
           TRY_CAST(list_last(list_filter(props, lambda x: x.key = 'datasetMetadata.RAW.endDate')).value AS TIMESTAMPTZ)
           - TRY_CAST(list_last(list_filter(props, lambda x: x.key = 'datasetMetadata.RAW.startDate')).value
                      AS TIMESTAMPTZ)) / 86400.0, 8) AS days
       FROM lr),
b AS (SELECT meter_id, CASE WHEN days <> 0 THEN u * 365 / days END AS b FROM b0)
SELECT meter_id, r, f, b, CASE WHEN r <> 0 THEN abs(f - r) / r END AS f_vs_r,
       CASE WHEN f <> 0 THEN abs(f - b) / f END AS f_vs_b, CASE WHEN r <> 0 THEN abs(b - r) / r END AS b_vs_r
FROM r JOIN f USING (meter_id) LEFT JOIN b USING (meter_id)
WHERE r IS NOT NULL AND f IS NOT NULL
ORDER BY f_vs_r DESC NULLS LAST, meter_id LIMIT 500
"""

PRICING_READINESS_SQL = f"""
WITH i AS (SELECT DISTINCT meter_id FROM interval_reads WHERE value IS NOT NULL AND NOT isnan(value)),
b AS (SELECT DISTINCT meter_id FROM scalar_reads WHERE value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT meter_id FROM ({RESOLVE_PROFILE_SQL}) WHERE status = 'ok'),
t AS (SELECT DISTINCT meter_id FROM capacity_tags WHERE tag_type = 'CAPACITY_TAG_OVRD' AND tag IS NOT NULL
      AND TIMESTAMPTZ '2024-03-07 00:00:00+00' BETWEEN start_ts AND stop_ts),
m AS (SELECT DISTINCT r.request_id, c.meter_id FROM pricing_requests r
      LEFT JOIN contract_items c ON c.contract_id = r.quote_num WHERE r.active = 'Y'),
k AS (SELECT request_id, meter_id,
             meter_id NOT IN (FROM i) AND meter_id NOT IN (FROM b) AS u,
             meter_id NOT IN (FROM i) AND meter_id IN (FROM b) AND meter_id NOT IN (FROM p) AS f,
             split_part(meter_id, '_', 1) IN ('PJM', 'NEPOOL', 'NYISO', 'MISO') AND meter_id NOT IN (FROM t) AS g
      FROM m),
n AS (SELECT request_id, count(meter_id) AS meters, count(*) FILTER (WHERE meter_id IS NOT NULL AND NOT (u OR f OR g)) AS ready,
             count(*) FILTER (WHERE meter_id IS NOT NULL AND u) AS no_usage,
             count(*) FILTER (WHERE meter_id IS NOT NULL AND f) AS no_profile,
             count(*) FILTER (WHERE meter_id IS NOT NULL AND g) AS no_tag
      FROM k GROUP BY request_id)
SELECT *, CASE WHEN meters = 0 THEN 'no meters' WHEN ready = meters THEN 'ready' ELSE 'blocked' END FROM n
"""
