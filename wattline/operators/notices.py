"""Stored access-grant e-mails: layouts, granted accounts, utilities, download batches.

A notice grants a login access to one or more utility accounts.  Bodies come
in five layouts; the layout is recognised from the body itself, so new
senders need no configuration.  Everything is a column expression on one
message, so parsing spreads over messages with no shuffle.  Passwords are
never extracted: only whether one was present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LIST, PAIRED, USER_BLOCK, SHORT, ROSTER = "list", "paired", "user_block", "short", "roster"
# Utility of an account by its number prefix, first match wins.
ACCOUNT_PREFIXES = [("80", "PSNH"), ("51", "CLP"), ("54", "WMECO")]
OTHER_UTILITY = "NSTAR_NGRID"


def body_lines(body: Column) -> Column:
    """Lines of a body (``\\r\\n`` or ``\\n``), without empty and single-space lines."""
    lines = F.split(F.regexp_replace(body, "\r\n", "\n"), "\n")
    return F.filter(lines, lambda x: (x != "") & (x != " "))


def _after(lines: Column, label: str) -> Column:
    """Text after ``label`` on the first line starting with it."""
    hit = F.filter(lines, lambda x: x.startswith(label))
    line = F.try_element_at(hit, F.lit(1))
    return F.trim(F.substring(line, F.lit(len(label) + 1), F.length(line)))


def _position(lines: Column, pred) -> Column:
    """1-based position of the last line matching ``pred``, or 0."""
    idx = F.filter(F.transform(lines, lambda x, i: F.when(pred(x), i + 1)), lambda i: i.isNotNull())
    return F.coalesce(F.array_max(idx), F.lit(0))


def _line(lines: Column, pos: Column) -> Column:
    return F.when(pos >= 1, F.try_element_at(lines, pos))


def _numbers(text: Column) -> Column:
    return F.filter(F.split(F.trim(text), " +"), lambda x: x != "")


def _pairs(billing: Column, service: Column) -> Column:
    """``billing_service`` pairs of two space-separated number lists; hyphens leave billing numbers."""
    b = F.transform(_numbers(billing), lambda x: F.regexp_replace(x, "-", ""))
    s = _numbers(service)
    return F.filter(F.zip_with(b, s, lambda x, y: F.when(x.isNotNull() & y.isNotNull(), F.concat_ws("_", x, y))),
                    lambda x: x.isNotNull())


def _digits_only(a: Column) -> Column:
    return F.forall(a, lambda x: x.rlike("^[0-9]+$"))


def parse_account_notices(notices: DataFrame) -> DataFrame:
    """Login, customer and granted accounts of every notice, by layout; rejects carry a reason.

    Layouts: ``list`` (User Id / Customer / Account Number(s) lines),
    ``paired`` (billing and service numbers on lines 9 and 10), ``user_block``
    (name, billing, service and login after the last 'user id' line),
    ``short`` (User ID / Customer / Account Number on one line) and ``roster``
    (Userid, then one account and name per line).  Output: message_id,
    sender, received_ts, layout, login, customer, accounts, has_password,
    reason (null when the notice yields accounts).
    """
    d = notices.dropDuplicates(["message_id"]).withColumn("_l", body_lines(F.col("body")))
    lines = F.col("_l")

    # list layout
    acc_pos = _position(lines, lambda x: x.startswith("Account Number(s):"))
    tail = F.when(acc_pos > 0, F.slice(lines, acc_pos + 1, F.size(lines)))
    upto = F.coalesce(F.array_position(F.transform(tail, lambda x: F.trim(x) == ""), True).cast("int"), F.lit(0))
    block = F.when(upto > 0, F.slice(tail, 1, upto - 1)).otherwise(tail)
    list_accounts = F.filter(F.transform(block, lambda x: F.trim(F.replace(x, F.lit(" - "), F.lit("")))),
                             lambda x: x != "")
    is_list = F.exists(lines, lambda x: x.startswith("User Id: ")) & (acc_pos > 0)

    # paired layout, with the user-id block as its fallback
    billing, service = F.try_element_at(lines, F.lit(10)), F.try_element_at(lines, F.lit(11))
    paired_ok = (F.size(_numbers(billing)) > 0) & _digits_only(
        F.transform(_numbers(billing), lambda x: F.regexp_replace(x, "-", ""))) & _digits_only(_numbers(service))
    paired_accounts = _pairs(billing, service)
    uid = _position(lines, lambda x: F.lower(F.trim(x)) == "user id")
    block_accounts = _pairs(_line(lines, uid + 2), _line(lines, uid + 3))

    # short and roster layouts
    short_accounts = _numbers(_after(lines, "Account Number: "))
    roster = F.filter(lines, lambda x: x.rlike("^[0-9]+ "))
    roster_accounts = F.transform(roster, lambda x: F.regexp_extract(x, "^([0-9]+)", 1))

    layout = (
        F.when(is_list, F.lit(LIST))
        .when(paired_ok & ~F.coalesce(billing.contains("("), F.lit(False)), F.lit(PAIRED))
        .when(uid > 0, F.lit(USER_BLOCK))
        .when(F.exists(lines, lambda x: x.startswith("User ID: ")), F.lit(SHORT))
        .when(F.exists(lines, lambda x: x.startswith("Userid: ")), F.lit(ROSTER))
    )
    d = d.withColumn("layout", layout)
    lay = F.col("layout")
    login = (
        F.when(lay == LIST, _after(lines, "User Id: "))
        .when(lay == USER_BLOCK, F.trim(_line(lines, uid + 4)))
        .when(lay == SHORT, _after(lines, "User ID: "))
        .when(lay == ROSTER, _after(lines, "Userid: "))
    )
    customer = (
        F.when(lay == LIST, _after(lines, "Customer: "))
        .when(lay == PAIRED, _after(lines, "Customer name: "))
        .when(lay == USER_BLOCK, F.trim(_line(lines, uid + 1)))
        .when(lay == SHORT, _after(lines, "Customer: "))
        .when(lay == ROSTER, F.trim(F.regexp_extract(F.try_element_at(roster, F.lit(1)), "^[0-9]+ +(.*)$", 1)))
    )
    accounts = (
        F.when(lay == LIST, list_accounts)
        .when(lay == PAIRED, paired_accounts)
        .when(lay == USER_BLOCK, block_accounts)
        .when(lay == SHORT, short_accounts)
        .when(lay == ROSTER, roster_accounts)
    )
    has_password = F.exists(lines, lambda x: F.lower(x).startswith("password"))
    d = d.select(
        "message_id", "sender", "received_ts", "layout", login.alias("login"), customer.alias("customer"),
        F.coalesce(accounts, F.array().cast("array<string>")).alias("accounts"), has_password.alias("has_password"),
    )
    reason = F.when(F.col("layout").isNull(), F.lit("unknown layout")).when(
        F.size("accounts") == 0, F.lit("no accounts"))
    return d.withColumn("reason", reason)


def triage_notices(parsed: DataFrame, as_of: str | None = None, days: int = 3, fallback_days: int = 7) -> DataFrame:
    """Keep notices received after ``as_of`` − ``days``, or after the newest notice − ``fallback_days``.

    The newest-notice bound is one aggregated row joined on a constant key.
    """
    if as_of is not None:
        bound = F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(days))
        return parsed.filter(F.col("received_ts") > bound)
    newest = parsed.agg(F.max("received_ts").alias("_newest")).withColumn("_k", F.lit(1))
    d = parsed.withColumn("_k", F.lit(1)).join(F.broadcast(newest), "_k")
    bound = F.col("_newest") - F.make_dt_interval(days=F.lit(fallback_days))
    return d.filter(F.col("received_ts") > bound).drop("_k", "_newest")


def utility_of_account(account: Column) -> Column:
    """Utility of an account number by its prefix, first match wins."""
    out = F.lit(OTHER_UTILITY)
    for prefix, utility in reversed(ACCOUNT_PREFIXES):
        out = F.when(account.startswith(prefix), F.lit(utility)).otherwise(out)
    return out


def utility_of_notice(first_account: Column, login: Column, ngrid_marker: str | None = None) -> Column:
    """Utility of a whole notice from its first account and login.

    PSNH for prefix 80; CLP or WMECO for prefixes 51 or 54 when the account
    holds an underscore; NGRID when the login holds ``ngrid_marker`` (a
    site-specific text, no rule when None); else NSTAR.
    """
    a = F.coalesce(first_account, F.lit(""))
    ngrid = F.coalesce(login.contains(ngrid_marker), F.lit(False)) if ngrid_marker else F.lit(False)
    return (
        F.when(a.startswith("80"), F.lit("PSNH"))
        .when(a.startswith("51") & a.contains("_"), F.lit("CLP"))
        .when(a.startswith("54") & a.contains("_"), F.lit("WMECO"))
        .when(ngrid, F.lit("NGRID"))
        .otherwise(F.lit("NSTAR"))
    )


def notice_accounts(notices: DataFrame) -> DataFrame:
    """(message_id, account): every maximal run of 10 or more digits of a body.

    ' - ' and then every hyphen are deleted first, so '8300 - 000231' and
    '51000-00031' read as ten-digit accounts.  Repeated messages count once.
    """
    text = F.replace(F.replace(F.col("body"), F.lit(" - "), F.lit("")), F.lit("-"), F.lit(""))
    d = notices.select("message_id", F.explode(F.regexp_extract_all(text, F.lit("[0-9]{10,}"), 0)).alias("account"))
    return d.distinct()


def classify_utility(accounts: DataFrame, utilities: Sequence[str] | None = None) -> DataFrame:
    """Assign each granted account its utility; ``utilities`` keeps only those."""
    d = accounts.withColumn("utility", utility_of_account(F.col("account")))
    if utilities is not None:
        d = d.filter(F.col("utility").isin(list(utilities)))
    return d


def granted_accounts(parsed: DataFrame, ngrid_marker: str | None = None) -> DataFrame:
    """One row per granted account of a parsed notice, with login and utilities.

    ``account`` keeps the part before any '_'; ``utility`` is the per-account
    rule, ``notice_utility`` the rule of the whole notice.
    """
    ok = parsed.filter(F.col("reason").isNull())
    d = ok.select("message_id", "received_ts", "login", "customer",
                  utility_of_notice(F.try_element_at("accounts", F.lit(1)), F.col("login"),
                                    ngrid_marker).alias("notice_utility"),
                  F.explode("accounts").alias("granted"))
    d = d.withColumn("account", F.substring_index("granted", "_", 1))
    return d.withColumn("utility", utility_of_account(F.col("account")))


# ----------------------------------------------------------- portal pages


def extract_account_rows(pages: DataFrame) -> DataFrame:
    """Rows of the account table of stored portal pages.

    For each ``<tr>`` inside ``<tbody role="rowgroup">``: the ``value`` of
    the input in the first cell and the text of the second cell.  ``pages``
    has login and html.
    """
    body = F.regexp_extract(F.col("html"), r'(?s)<tbody[^>]*role="rowgroup"[^>]*>(.*?)</tbody>', 1)
    rows = F.regexp_extract_all(body, F.lit(r"(?s)<tr[^>]*>(.*?)</tr>"), 1)
    d = pages.select("login", F.posexplode(rows).alias("row_pos", "tr"))
    cells_ = F.regexp_extract_all(F.col("tr"), F.lit(r"(?s)<td[^>]*>(.*?)</td>"), 1)
    d = d.withColumn("_c", cells_)
    value = F.regexp_extract(F.try_element_at("_c", F.lit(1)), r'value="([^"]*)"', 1)
    text = F.regexp_replace(F.regexp_replace(F.try_element_at("_c", F.lit(2)), "<[^>]*>", ""), r"^\s+|\s+$", "")
    return d.select("login", "row_pos", value.alias("input_value"), text.alias("listed"))


def match_accounts(requested: DataFrame, listed: DataFrame) -> DataFrame:
    """Pair requested and listed accounts of one login when either text contains the other.

    The join is an equi-join on login; containment is the residual, so only
    accounts of the same login are compared.  A blank text matches nothing, and
    a row listed again counts once, at its first place.
    """
    listed = listed.filter(F.col("listed") != "").groupBy("login", "listed", "input_value").agg(F.min("row_pos").alias("row_pos"))
    r = requested.select("login", F.col("account").alias("requested"))
    cond = (r["login"] == listed["login"]) & (
        listed["listed"].contains(r["requested"]) | r["requested"].contains(listed["listed"]))
    return r.join(listed, cond).select(r["login"], "requested", "listed", "input_value", "row_pos")


def batch_accounts(matched: DataFrame, size: int = 5) -> DataFrame:
    """Number each login's matched accounts into download batches of ``size``."""
    if size < 1:
        raise ValueError("size must be >= 1")
    w = Window.partitionBy("login").orderBy("row_pos", "requested")
    return matched.withColumn("batch", F.floor((F.row_number().over(w) - 1) / size).cast("int"))
