"""Export intake jobs: melt, gate, clean, split and outcome reports of utility day rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import intake as I
from wattline.plans.inputs import table
from wattline.session import configure, cut_lineage, run_dir, write_partitioned
from wattline.sources.files import read_export_lines


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "day_rows")


def wide_to_long(spark: SparkSession, folder: str) -> DataFrame:
    return I.wide_to_long(_rows(spark, folder))


def gate_zero_channels(spark: SparkSession, folder: str, lb: float = 0.4, ub: float = 0.7) -> DataFrame:
    return I.gate_zero_channels(_rows(spark, folder), lb, ub).select(
        "utility", "source_file", "account", "read_date", "channel", "units", "p")


def split_exports_by_account(spark: SparkSession, folder: str, written: DataFrame | None = None,
                             store_dir: str | None = None) -> DataFrame:
    return I.split_exports_by_account(_rows(spark, folder), store_dir or run_dir(spark, "raw_exports"), written)


def clean_exports(rows: DataFrame, out_dir: str) -> DataFrame:
    """Store export rows raw, clean them, and write series and rejects; returns the series.

    The raw rows land below ``<out_dir>/raw`` by utility and account, the clean
    series below ``<out_dir>/series`` by utility, account and channel, and the
    reject log below ``<out_dir>/rejects``.
    """
    I.split_exports_by_account(rows, f"{out_dir}/raw")
    series, rejects = I.meter_file_intake(rows)
    series = cut_lineage(series)  # cleaned once, for the files and for the caller
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    write_partitioned(series, f"{out_dir}/series", ["utility", "account", "channel"], sort=["ts"])
    return series.select("utility", "account", "channel", "ts", "value")


def meter_file_intake(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean hourly energy series of all exported day rows, also written below ``out_dir`` (see :func:`clean_exports`)."""
    return clean_exports(_rows(spark, folder), out_dir or run_dir(spark, "meter_file_intake"))


def export_csv_intake(spark: SparkSession, drop_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean hourly energy series of the export files in ``drop_dir``.

    Malformed lines are quarantined below ``<out_dir>/quarantine`` with the name
    of their file and their text; all others are cleaned as :func:`clean_exports` does.
    """
    target = out_dir or run_dir(spark, "export_csv_intake")
    rows, malformed = read_export_lines(configure(spark), drop_dir)
    malformed.write.mode("overwrite").parquet(f"{target}/quarantine")
    return clean_exports(rows, target)


def export_splice_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Report where the export files of each account channel overlap and disagree.

    The merged rows of all files are written below ``out_dir`` by utility,
    account and channel, those of the earlier file first.
    """
    merged = cut_lineage(I.export_segments(_rows(spark, folder)))
    write_partitioned(merged, out_dir or run_dir(spark, "merged_exports"), ["utility", "account", "label"], sort=["segment", "date"])
    return I.export_splice_report(merged)


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every dropped account export; the succeeded and failed counts go to the log.

    The counts are one small aggregate row per status.
    """
    rows = _rows(spark, folder)
    series, _ = I.meter_file_intake(rows)
    out = cut_lineage(I.run_outcomes(rows, series))
    counts = {r["status"]: r["count"] for r in out.groupBy("status").count().collect()}
    logging.getLogger("wattline.intake").info("run outcomes: %s", counts)
    return out


# DuckDB SQL over the standard tables stating what the jobs return; the test
# suite compares each job with its statement.

_HOURS = ", ".join(f"h{i:02d}" for i in range(1, 25))

WIDE_TO_LONG_SQL = f"""
WITH d AS (SELECT *, try_strptime(trim(read_date), '%-m/%-d/%Y') AS day, [{_HOURS}] AS hrs FROM day_rows)
SELECT utility, source_file, trim(account) AS account, channel, units,
       CAST(day AS TIMESTAMP) + to_hours(CAST(k AS BIGINT)) AS ts, hrs[k] AS value
FROM d, range(1, 25) r(k) WHERE day IS NOT NULL
"""

GATE_ZERO_CHANNELS_SQL = f"""
WITH d AS (SELECT *, len(list_filter([{_HOURS}], lambda x: x IS NOT NULL AND x <> 0)) AS nz FROM day_rows),
p AS (SELECT *, sum(nz) OVER (PARTITION BY utility, trim(account), channel) / (24.0 * count(*) OVER (
        PARTITION BY utility, trim(account), channel)) AS p FROM d)
SELECT utility, source_file, account, read_date, channel, units, p FROM p
WHERE p > 0.7 OR (p >= 0.4 AND nz > 0)
"""

SPLIT_EXPORTS_SQL = """
SELECT utility, split_part(trim(account), ' ', 1) AS account_key, count(*) AS rows, count(DISTINCT source_file) AS files
FROM day_rows GROUP BY ALL
"""

_INTAKE_CTES = f"""
WITH d AS (SELECT *, trim(account) AS acct, try_strptime(trim(read_date), '%-m/%-d/%Y') AS day,
                  [{_HOURS}] AS hrs, regexp_split_to_array(trim(channel), ' +') AS parts FROM day_rows),
e AS (SELECT *, CASE WHEN len(parts) = 1 AND parts[-1] = '4' THEN '3'
                     WHEN len(parts) >= 2 AND parts[-1] = '1' THEN '1'
                     WHEN len(parts) >= 2 AND parts[-1] = '3' THEN '3' END AS route
      FROM d WHERE lower(trim(units)) = 'kwh' AND day IS NOT NULL),
e2 AS (SELECT * FROM e WHERE route IS NOT NULL),
nr AS (SELECT utility, acct, count(DISTINCT route) AS routes FROM e2 GROUP BY ALL),
lab AS (SELECT e2.*, CASE WHEN nr.routes = 1 THEN '1' ELSE e2.route END AS label
        FROM e2 JOIN nr USING (utility, acct)),
sp AS (SELECT * FROM lab WHERE len(list_filter(hrs, lambda x: x IS NULL)) < 20),
dd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY utility, acct, label, day
                                                  ORDER BY file_modified_ts DESC, source_file DESC, channel DESC,
                                                           len(list_filter(hrs, lambda x: x IS NULL)),
                                                           {", ".join(f"h{i:02d} DESC NULLS LAST" for i in range(1, 25))}) AS rn
                      FROM sp) WHERE rn = 1),
gt AS (SELECT *, len(list_filter(hrs, lambda x: x IS NOT NULL AND x <> 0)) AS nz FROM dd),
gp AS (SELECT *, sum(nz) OVER c / (24.0 * count(*) OVER c) AS p FROM gt WINDOW c AS (PARTITION BY utility, acct, label)),
kept AS (SELECT * FROM gp WHERE p > 0.7 OR (p >= 0.4 AND nz > 0)),
hr AS (SELECT utility, acct, label, CAST(day AS TIMESTAMP) + to_hours(CAST(k AS BIGINT)) AS ts, hrs[k] AS v
       FROM kept, range(1, 25) r(k)),
ps AS (SELECT *, row_number() OVER (PARTITION BY utility, acct, label ORDER BY ts) AS pos FROM hr),
nb AS (SELECT *,
         last_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER f AS pp,
         last_value(v IGNORE NULLS) OVER f AS pv,
         first_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER b AS np,
         first_value(v IGNORE NULLS) OVER b AS nv
       FROM ps WINDOW f AS (PARTITION BY utility, acct, label ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                      b AS (PARTITION BY utility, acct, label ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
clean AS (SELECT utility, acct, label, ts,
                 CASE WHEN v IS NOT NULL THEN v
                      WHEN pp IS NOT NULL AND np IS NOT NULL AND pos - pp <= 7 THEN pv + (nv - pv) * (pos - pp) / (np - pp)
                 END AS value FROM nb)
"""

METER_FILE_INTAKE_SQL = _INTAKE_CTES + "SELECT utility, acct AS account, label AS channel, ts, value FROM clean"

RUN_OUTCOMES_SQL = _INTAKE_CTES + """
, acc AS (SELECT DISTINCT utility, trim(account) AS acct FROM day_rows),
fl AS (SELECT utility, acct, bool_or(day IS NOT NULL) AS parsable, coalesce(bool_or(en), false) AS energy,
              coalesce(bool_or(en AND len(list_filter(hrs, lambda x: x IS NULL)) < 20), false) AS dense
       FROM (SELECT *, lower(trim(units)) = 'kwh' AND (len(parts) = 1 AND parts[-1] = '4' OR len(parts) >= 2 AND parts[-1] IN ('1', '3')) AS en FROM d)
       GROUP BY ALL),
ok AS (SELECT DISTINCT utility, acct FROM clean)
SELECT acc.utility, acc.acct AS account,
       CASE WHEN ok.acct IS NOT NULL THEN 'succeeded' ELSE 'failed' END AS status,
       CASE WHEN ok.acct IS NOT NULL THEN NULL WHEN NOT fl.parsable THEN 'no parsable rows'
            WHEN NOT fl.energy THEN 'no energy channel' WHEN NOT fl.dense THEN 'all rows sparse'
            ELSE 'gated out' END AS reason
FROM acc JOIN fl USING (utility, acct) LEFT JOIN ok USING (utility, acct)
"""

EXPORT_SPLICE_REPORT_SQL = f"""
WITH d AS (SELECT utility, trim(account) AS account, trim(channel) AS channel, source_file, hrs,
                  CAST(try_strptime(trim(read_date), '%-m/%-d/%Y') AS DATE) AS day
           FROM (SELECT *, [{_HOURS}] AS hrs FROM (SELECT DISTINCT * FROM day_rows))),
u AS (SELECT * FROM d WHERE day IS NOT NULL AND len(list_filter(hrs, lambda x: x IS NULL)) < 20),
h AS (SELECT utility, account, channel, day, source_file, k, hrs[k] AS v FROM u, range(1, 25) r(k)),
x AS (SELECT DISTINCT a.utility, a.account, a.channel, a.day FROM h a JOIN h b USING (utility, account, channel, day, k)
      WHERE a.source_file <> b.source_file AND a.v <> b.v),
o AS (SELECT u.utility, u.account, u.channel, u.day, sum(len(list_filter(hrs, lambda x: x IS NOT NULL))) AS cells
      FROM u GROUP BY ALL HAVING count(DISTINCT source_file) >= 2),
oo AS (SELECT utility, account, channel, count(*) AS days, arg_min(day, (-cells, day)) AS chk FROM o GROUP BY ALL),
xx AS (SELECT utility, account, channel, count(*) AS days FROM x GROUP BY ALL),
g AS (SELECT utility, account, channel, count(DISTINCT source_file) AS files, min(day) AS a, max(day) AS b FROM u GROUP BY ALL)
SELECT utility, account, channel, files, a, b, coalesce(oo.days, 0), coalesce(xx.days, 0), oo.chk
FROM g LEFT JOIN oo USING (utility, account, channel) LEFT JOIN xx USING (utility, account, channel) WHERE files >= 2
"""
