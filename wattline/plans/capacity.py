"""Capacity-tag jobs: tag report and audit, offer summary, portfolio totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import capacity as cap
from wattline.plans.inputs import energy_series, table
from wattline.session import cut_lineage, run_dir, shared_dir


def capacity_tag_report(spark: SparkSession, folder: str, requested=None, mode: str = "overwrite",
                        out_dir: str | None = None) -> DataFrame:
    """Tag report of the requested revisions, exported as one CSV per revision.

    The audit of the same report is stored as a table beside the export, in
    ``<folder of the export>_audit``, before the report is returned.
    """
    # Exported, audited and returned, so computed once and stored.
    report = cut_lineage(cap.capacity_tag_report(table(spark, folder, "contract_items"), table(spark, folder, "capacity_tags"),
                                                 requested))
    target = (out_dir or run_dir(spark, "capacity_tag_report")).rstrip("/")
    cap.write_report(report, target, mode=mode)
    cap.audit_tags(report).write.mode("overwrite").parquet(f"{target}_audit")
    return report


def _report(spark, folder):
    return cap.capacity_tag_report(table(spark, folder, "contract_items"), table(spark, folder, "capacity_tags"))


def audit_tags(spark: SparkSession, folder: str) -> DataFrame:
    return cap.audit_tags(_report(spark, folder))


def audit_issue_lists(spark: SparkSession, folder: str) -> DataFrame:
    return cap.audit_issue_lists(cap.audit_tags(_report(spark, folder)))


def tag_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return cap.tag_gaps(table(spark, folder, "capacity_tags"))


def offer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cap.offer_summary(table(spark, folder, "contract_items"), energy_series(spark, folder),
                             table(spark, folder, "capacity_tags"))


def portfolio_totals(spark: SparkSession, folder: str) -> DataFrame:
    return cap.portfolio_totals(offer_summary(spark, folder))


def problem_meters(spark: SparkSession, folder: str) -> DataFrame:
    return cap.problem_meters(offer_summary(spark, folder))


def align_meters(spark: SparkSession, folder: str) -> DataFrame:
    return cap.align_meters(table(spark, folder, "contract_items"), energy_series(spark, folder))


def stage_tag_upload(spark: SparkSession, folder: str, year: int = 2024, out_dir: str | None = None) -> DataFrame:
    """Next year's capacity tags keyed by market_discocode_account, added to the upload table.

    Rows are appended to one table, partitioned by tag year. A meter key that
    the table already has for the year is not added again, so a re-run adds
    nothing and uploads of different meters all stay.
    """
    rows = cap.stage_tag_upload(table(spark, folder, "capacity_tags"), table(spark, folder, "meters"), year)
    append_tags(rows, year, out_dir or f"{shared_dir(spark)}/wattline/tag_upload")
    return rows


def append_tags(rows: DataFrame, year: int, target: str) -> None:
    """Append the (meter_key, tag) rows whose key the upload table ``target`` lacks for ``year``."""
    new = rows.withColumn("tag_year", F.lit(year))
    new.limit(0).write.mode("append").parquet(target)  # makes the table if there is none yet
    schema = "meter_key string, tag double, tag_year int"
    there = rows.sparkSession.read.schema(schema).parquet(target).where(F.col("tag_year") == year).select("meter_key")
    new.join(there, "meter_key", "left_anti").write.mode("append").partitionBy("tag_year").parquet(target)


# DuckDB SQL over the standard tables (one view per table) stating what the
# jobs return; the test suite compares each job with its statement.

TAG_REPORT_SQL = """
SELECT DISTINCT i.customer_name, i.customer_id, i.account_name, i.meter_id, i.market, i.contract_id, i.revision,
       i.start_date, i.stop_date, t.tag_type, t.start_ts, t.stop_ts, t.tag, t.source_type, t.updated_ts
FROM contract_items i JOIN capacity_tags t ON i.meter_id = t.meter_id
WHERE i.market IN ('PJM', 'NEPOOL', 'NYISO', 'MISO')
  AND t.tag_type IN ('CAPACITY_TAG_OVRD', 'TRANSMISSION_TAG_OVRD')
"""

TAG_AUDIT_SQL = f"""
WITH r AS ({TAG_REPORT_SQL}),
g AS (
  SELECT contract_id, revision, meter_id, tag_type,
         min(CAST(start_ts AS DATE)) > min(start_date) AS "missing start",
         max(CAST(stop_ts AS DATE)) < max(stop_date) AS "missing stop",
         coalesce(bool_or(source_type = 'E'), false) AS "estimated tag",
         coalesce(bool_or(tag = 0), false) AS "zero tag",
         coalesce(bool_or(
           (tag_type = 'CAPACITY_TAG_OVRD' AND NOT (month(start_ts) = 6 AND day(start_ts) = 1
                                                   AND month(stop_ts) = 5 AND day(stop_ts) = 31))
           OR (tag_type = 'TRANSMISSION_TAG_OVRD' AND NOT (month(start_ts) = 1 AND day(start_ts) = 1
                                                          AND month(stop_ts) = 12 AND day(stop_ts) = 31))), false)
           AS "bad date"
  FROM r GROUP BY ALL)
SELECT contract_id, revision, meter_id, tag_type, issue FROM (
  UNPIVOT g ON "missing start", "missing stop", "estimated tag", "zero tag", "bad date" INTO NAME issue VALUE hit)
WHERE hit
"""

ISSUE_LISTS_SQL = f"""
SELECT contract_id, revision, tag_type, issue, list_sort(list(DISTINCT meter_id)) AS meters,
       count(DISTINCT meter_id) AS count
FROM ({TAG_AUDIT_SQL}) GROUP BY ALL
"""

TAG_GAPS_SQL = """
WITH d AS (SELECT DISTINCT meter_id, tag_type, start_ts, stop_ts FROM capacity_tags),
s AS (
  SELECT *, coalesce(CAST(round_even(date_diff('day', CAST(lag(stop_ts) OVER w AS DATE), CAST(stop_ts AS DATE))
                                     / 365.0, 0) AS INTEGER), 1) AS step,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY meter_id, tag_type) AS n
  FROM d WINDOW w AS (PARTITION BY meter_id, tag_type ORDER BY stop_ts, start_ts))
SELECT meter_id, tag_type, list(step ORDER BY rn) AS steps,
       arg_max(step, rn) <> 10 AS last_step_not_10y,
       coalesce(bool_or(step <> 1) FILTER (WHERE rn > 1 AND rn < n), false) AS interior_gap
FROM s GROUP BY ALL
"""

ENERGY_SERIES_SQL = """
SELECT meter_id, channel, ts, value, heartbeat_s, received_ts FROM (
  SELECT meter_id, channel, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, heartbeat_s, received_ts,
         row_number() OVER (PARTITION BY meter_id, channel, ts
                            ORDER BY received_ts DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST)
           AS rn
  FROM interval_reads WHERE channel = '1') WHERE rn = 1
"""

OFFER_SUMMARY_SQL = f"""
WITH m AS (SELECT DISTINCT contract_id, revision, meter_id FROM contract_items),
s AS ({ENERGY_SERIES_SQL}),
u AS (
  SELECT meter_id, sum(value) AS s, max(value) AS pk,
         coalesce(max(value) FILTER (WHERE ts = TIMESTAMPTZ '2023-08-29 21:00:00+00'), 0) AS cp
  FROM s WHERE value IS NOT NULL AND ts > TIMESTAMPTZ '2023-03-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
  GROUP BY meter_id),
t AS (
  SELECT meter_id, arg_max(tag, (updated_ts, tag)) * 1000 AS tag FROM capacity_tags
  WHERE tag_type = 'CAPACITY_TAG_OVRD' AND year(start_ts) = 2023 GROUP BY meter_id),
d AS (
  SELECT m.contract_id, m.revision, m.meter_id, round_even(u.s / 1000, 3) AS mwh, round_even(u.pk, 3) AS peak,
         round_even(u.cp, 3) AS cp, round_even(t.tag, 3) AS tag
  FROM m LEFT JOIN u USING (meter_id) LEFT JOIN t USING (meter_id))
SELECT *, CASE WHEN tag <> 0 THEN 100 * (peak - tag) / tag END AS peak_diff,
          CASE WHEN tag <> 0 THEN 100 * (cp - tag) / tag END AS cp_diff
FROM d
"""

PORTFOLIO_TOTALS_SQL = f"""
SELECT contract_id, revision, round_even(sum(mwh), 4) AS mwh, round_even(sum(peak), 4) AS peak,
       round_even(sum(cp), 4) AS cp, round_even(sum(tag), 4) AS tag, count(*) AS meters
FROM ({OFFER_SUMMARY_SQL}) GROUP BY ALL
"""

PROBLEM_METERS_SQL = f"""
SELECT * FROM ({OFFER_SUMMARY_SQL})
WHERE tag > 10 AND peak_diff IS NOT NULL AND isfinite(peak_diff) AND abs(peak_diff) > 20
"""

ALIGN_METERS_SQL = f"""
WITH m AS (SELECT DISTINCT contract_uid, meter_id FROM contract_items),
s AS ({ENERGY_SERIES_SQL}),
axis AS (SELECT DISTINCT m.contract_uid, s.ts FROM m JOIN s USING (meter_id))
SELECT a.contract_uid, m.meter_id, a.ts, s.value
FROM axis a JOIN m USING (contract_uid) LEFT JOIN s ON s.meter_id = m.meter_id AND s.ts = a.ts
"""

STAGE_TAG_UPLOAD_SQL = """
WITH t AS (SELECT meter_id, arg_max(tag, (updated_ts, tag)) AS tag FROM capacity_tags
           WHERE tag_type = 'CAPACITY_TAG_OVRD' AND year(start_ts) = 2024 AND tag IS NOT NULL GROUP BY meter_id),
e AS (SELECT meter_id, unnest(tags) AS e, unnest(generate_series(1, len(tags))) AS pos FROM meters),
l AS (SELECT meter_id, e.properties AS props FROM (
        SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY e.version DESC, pos DESC) rn FROM e
        WHERE e.tag = 'metadata') WHERE rn = 1),
k AS (SELECT meter_id,
             list_last(list_filter(props, lambda x: x.key = 'market')).value AS market,
             list_last(list_filter(props, lambda x: x.key = 'discocode')).value AS disco,
             list_last(list_filter(props, lambda x: x.key = 'accountnumber')).value AS acct FROM l)
SELECT market || '_' || disco || '_' || acct AS meter_key, arg_max(t.tag, t.meter_id) AS tag
FROM t JOIN k USING (meter_id)
WHERE market IS NOT NULL AND disco IS NOT NULL AND acct IS NOT NULL GROUP BY 1
"""
