"""Identifiers: meter ids, contract revisions and names taken from file names.

A meter id is ``MARKET_UTILITY_ACCOUNT``; account numbers stay text so that
leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def meter_id(market: Column, utility: Column, account: Column) -> Column:
    """``market_utility_account``, or null when a piece is missing."""
    return F.when(market.isNotNull() & utility.isNotNull() & account.isNotNull(),
                  F.concat_ws("_", market, utility, F.trim(account)))


def split_contract_revision(pr_rev: Column) -> Column:
    """``<contract>_<revision>`` text to struct(contract_id, revision); the revision follows the last '_'."""
    rev = F.regexp_extract(pr_rev, r"_([0-9]+)$", 1)
    contract = F.regexp_extract(pr_rev, r"^(.*)_[0-9]+$", 1)
    return F.struct(F.when(contract != "", contract).alias("contract_id"),
                    F.when(rev != "", rev.cast("int")).alias("revision"))


def _stem_tokens(filename: Column) -> Column:
    stem = F.regexp_replace(filename, r"\.[^.]*$", "")
    return F.split(stem, "_")


def meter_from_filename(filename: Column) -> Column:
    """The meter part of a file name: without its first token and extension (``X_MKT_UTIL_ACCT.csv``)."""
    tokens = _stem_tokens(filename)
    return F.when(F.size(tokens) > 1, F.array_join(F.slice(tokens, 2, F.size(tokens)), "_"))


def utility_from_filename(filename: Column) -> Column:
    """The first token of a file name that is not a number."""
    tokens = _stem_tokens(filename)
    return F.try_element_at(F.filter(tokens, lambda t: ~t.rlike("^[0-9]+$")), F.lit(1))
