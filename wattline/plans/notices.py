"""Access-notice jobs: parse stored e-mails, list granted accounts, assign utilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import notices as N
from wattline.plans.inputs import table
from wattline.session import run_dir


def _notices(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "notices")


def parse_account_notices(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse every stored notice; the rejects are written below ``out_dir``."""
    parsed = N.parse_account_notices(_notices(spark, folder))
    target = out_dir or run_dir(spark, "parse_account_notices")
    parsed.filter("reason IS NOT NULL").select("message_id", "sender", "received_ts", "layout", "reason").write.mode(
        "overwrite").parquet(f"{target}/rejects")
    return parsed


def classify_utility(spark: SparkSession, folder: str, utilities: Sequence[str] | None = None) -> DataFrame:
    return N.classify_utility(N.notice_accounts(_notices(spark, folder)), utilities)


def account_notice_intake(spark: SparkSession, folder: str, as_of: str | None = None,
                          ngrid_marker: str | None = None) -> DataFrame:
    """Granted accounts of the recent notices, with login and utility.

    Recent: after ``as_of`` − 3 days, or after the newest notice − 7 days
    when ``as_of`` is not given.
    """
    parsed = N.parse_account_notices(_notices(spark, folder))
    recent = N.triage_notices(parsed, as_of)
    return N.granted_accounts(recent, ngrid_marker).select(
        "message_id", "received_ts", "login", "customer", "account", "granted", "utility", "notice_utility")


def portal_account_batches(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Accounts granted by notices that the stored portal pages of their login list, in download batches of ``size``."""
    granted = N.granted_accounts(N.parse_account_notices(_notices(spark, folder)))
    requested = granted.filter(F.col("login").isNotNull()).select("login", "account").distinct()
    listed = N.extract_account_rows(table(spark, folder, "portal_pages"))
    return N.batch_accounts(N.match_accounts(requested, listed), size)


# DuckDB SQL over the standard tables stating what the job returns; the test
# suite compares the job with its statement.

CLASSIFY_UTILITY_SQL = """
WITH a AS (SELECT DISTINCT message_id,
                  unnest(regexp_extract_all(replace(replace(body, ' - ', ''), '-', ''), '[0-9]{10,}')) AS account
           FROM notices)
SELECT message_id, account,
       CASE WHEN starts_with(account, '80') THEN 'PSNH' WHEN starts_with(account, '51') THEN 'CLP'
            WHEN starts_with(account, '54') THEN 'WMECO' ELSE 'NSTAR_NGRID' END AS utility
FROM a
"""
