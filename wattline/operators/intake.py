"""Utility day-row exports: melt, channel routing, zero gating, clean series.

An export row is one account, day and channel with 24 hourly cells
(``h01`` .. ``h24``, hour ending NN:00 local time).  Every decision here is
made per (utility, account, channel) or per day row, so the work spreads
over accounts and no account ever meets another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import write_partitioned

from wattline.operators.series import interpolate

HOURS = [f"h{i:02d}" for i in range(1, 25)]
DATE_PATTERN = "M/d/yyyy"
# Day rows with this many blank hours or more carry too little to keep.
SPARSE_BLANKS = 20
# Interpolation fills at most this many blanks of a run.
FILL_LIMIT = 7


def read_date(c: Column) -> Column:
    """``M/d/yyyy`` text to a date; anything else gives null."""
    return F.try_to_date(F.trim(c), DATE_PATTERN)


def cells(df: DataFrame) -> Column:
    return F.array(*[F.col(h).cast("double") for h in HOURS])


def blanks(hours: Column) -> Column:
    return F.size(F.filter(hours, lambda x: x.isNull()))


def nonzero_cells(hours: Column) -> Column:
    return F.size(F.filter(hours, lambda x: x.isNotNull() & (x != 0)))


def wide_to_long(day_rows: DataFrame) -> DataFrame:
    """24 timestamped reads per parsable day row; h24 is the next midnight.

    ts is local wall time (``timestamp_ntz``); blank cells stay null and
    repeated lines give repeated reads.
    """
    d = day_rows.withColumn("_date", read_date(F.col("read_date"))).filter(F.col("_date").isNotNull())
    d = d.select("utility", "source_file", F.trim("account").alias("account"), "channel", "units", "_date",
                 F.posexplode(cells(day_rows)).alias("_k", "value"))
    ts = F.timestamp_add("HOUR", F.col("_k") + 1, F.col("_date").cast("timestamp_ntz"))
    return d.select("utility", "source_file", "account", "channel", "units", ts.alias("ts"), "value")


def gate_zero_channels(day_rows: DataFrame, lb: float = 0.4, ub: float = 0.7,
                       keys: Sequence[str] = ("utility", "account", "channel")) -> DataFrame:
    """Drop mostly-zero channels and thin out the days of half-zero channels.

    p = non-null, non-zero cells / (24 · rows) of the channel.  p < lb drops
    the channel, p > ub keeps it whole, otherwise only rows with a non-zero
    cell stay.  ``ub == lb`` gives the two-way rule.  The account is compared
    trimmed; the kept rows are returned unchanged, with p.
    """
    if not 0 <= lb <= ub <= 1:
        raise ValueError("need 0 <= lb <= ub <= 1")
    group = [F.trim(F.col(k)) if k == "account" else F.col(k) for k in keys]
    d = day_rows.withColumn("_nz", nonzero_cells(cells(day_rows)))
    w = Window.partitionBy(*group)
    d = d.withColumn("p", F.sum("_nz").over(w) / (F.count(F.lit(1)).over(w) * 24.0))
    keep = (F.col("p") > ub) | ((F.col("p") >= lb) & (F.col("_nz") > 0))
    return d.filter(keep).drop("_nz")


def energy_channel(channel: Column) -> Column:
    """Route a channel label to '1' or '3'; null for non-energy channels.

    ``<device> 1`` is '1', ``<device> 3`` is '3' and a bare ``4`` is '3'.
    """
    parts = F.split(F.trim(channel), " +")
    n = F.element_at(parts, -1)
    return (
        F.when((F.size(parts) == 1) & (n == "4"), F.lit("3"))
        .when((F.size(parts) >= 2) & (n == "1"), F.lit("1"))
        .when((F.size(parts) >= 2) & (n == "3"), F.lit("3"))
    )


def stage_day_rows(day_rows: DataFrame, by_file: bool = False) -> DataFrame:
    """Tag every export row with the reason it is dropped, or null when it survives.

    Reasons, checked in order: 'not kWh', 'bad date', 'not energy channel',
    'sparse row', 'repeated day'.  Adds account (trimmed), date, label
    (routed channel), hours (the 24 cells) and reason.  With ``by_file``
    every per-account decision is taken within one source file.
    """
    scope = ["source_file"] if by_file else []
    d = day_rows.select(
        "utility", "source_file", "file_modified_ts", F.trim("account").alias("account"), "read_date",
        F.col("channel").alias("raw_channel"), "units", read_date(F.col("read_date")).alias("date"),
        energy_channel(F.col("channel")).alias("_route"), cells(day_rows).alias("hours"),
    )
    kwh = F.coalesce(F.lower(F.trim("units")) == "kwh", F.lit(False))
    base = F.when(~kwh, F.lit("not kWh")).when(F.col("date").isNull(), F.lit("bad date")).when(
        F.col("_route").isNull(), F.lit("not energy channel"))
    d = d.withColumn("reason", base)
    # An account with a single energy channel reads it as channel 1.
    acct = Window.partitionBy(*scope, "utility", "account")
    routes = F.size(F.collect_set(F.when(F.col("reason").isNull(), F.col("_route"))).over(acct))
    d = d.withColumn("label", F.when(F.col("reason").isNull(),
                                     F.when(routes == 1, F.lit("1")).otherwise(F.col("_route"))))
    d = d.withColumn("reason", F.when(F.col("reason").isNull() & (blanks(F.col("hours")) >= SPARSE_BLANKS),
                                      F.lit("sparse row")).otherwise(F.col("reason")))
    d = d.withColumn("_alive", F.col("reason").isNull())
    # Rows still tied after file time, file name and channel label keep the one
    # with fewer blank hours, then the greater h01, h02 and so on (a blank is
    # least), so the pick never depends on how rows fall into partitions.
    day = Window.partitionBy(*scope, "utility", "account", "label", "date", "_alive").orderBy(
        F.col("file_modified_ts").desc(), F.col("source_file").desc(), F.col("raw_channel").desc(),
        blanks(F.col("hours")).asc(), F.col("hours").desc())
    rank = F.row_number().over(day)
    d = d.withColumn("_rank", F.when(F.col("reason").isNull(), rank))
    return d.withColumn("reason", F.when(F.col("_rank") > 1, F.lit("repeated day")).otherwise(F.col("reason"))).drop(
        "_route", "_rank", "_alive")


def gate_staged(staged: DataFrame, lb: float = 0.4, ub: float = 0.7, by_file: bool = False) -> DataFrame:
    """Apply the zero-share gate to the surviving rows of each (utility, account, label).

    Rows it removes get reason 'gated channel' (whole channel) or 'zero day'.
    """
    ok = F.col("reason").isNull()
    scope = ["source_file"] if by_file else []
    w = Window.partitionBy(*scope, "utility", "account", "label")
    nz = nonzero_cells(F.col("hours"))
    d = staged.withColumn("_nz", F.when(ok, nz))
    d = d.withColumn("p", F.sum("_nz").over(w) / (F.count("_nz").over(w) * 24.0))
    reason = (
        F.when(~ok, F.col("reason"))
        .when(F.col("p") < lb, F.lit("gated channel"))
        .when((F.col("p") <= ub) & (F.col("_nz") == 0), F.lit("zero day"))
    )
    return d.withColumn("reason", reason).drop("_nz")


def clean_hourly(kept: DataFrame, keys: Sequence[str] = ("utility", "account", "label")) -> DataFrame:
    """Melt kept day rows to hours and fill short blank runs by straight lines.

    Only the first ``FILL_LIMIT`` blanks of a run are filled; leading and
    trailing blanks stay null.  Interpolation runs by hour position within
    each series named by ``keys``.
    """
    keys = list(keys)
    h = kept.select(*keys, "date", F.posexplode("hours").alias("_k", "value"))
    h = h.withColumn("ts", F.timestamp_add("HOUR", F.col("_k") + 1, F.col("date").cast("timestamp_ntz")))
    h = h.select(*keys, "ts", "value")
    return interpolate(h, "value", F.col("value").isNotNull(), "filled", keys=keys, limit=FILL_LIMIT, edges="null")


def meter_file_intake(day_rows: DataFrame, lb: float = 0.4, ub: float = 0.7,
                      by_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Clean hourly energy series per account and channel, and the reject log.

    Returns ``(series, rejects)``: series has utility, account, channel, ts
    (local wall time) and value; rejects lists every dropped export row with
    its reason.  With ``by_file`` each source file is cleaned on its own and
    the series carry source_file.
    """
    staged = gate_staged(stage_day_rows(day_rows, by_file), lb, ub, by_file)
    kept = staged.filter(F.col("reason").isNull())
    scope = ["source_file"] if by_file else []
    series = clean_hourly(kept, (*scope, "utility", "account", "label")).select(
        *scope, "utility", "account", F.col("label").alias("channel"), "ts", F.col("filled").alias("value"))
    rejects = staged.filter(F.col("reason").isNotNull()).select(
        "utility", "source_file", "account", "read_date", "raw_channel", "units", "reason")
    return series, rejects


def run_outcomes(day_rows: DataFrame, series: DataFrame) -> DataFrame:
    """Mark every (utility, account) of the exports succeeded or failed, with the first failing stage.

    Whether an account has an energy channel, and whether all its energy rows
    are sparse, is judged on all kWh rows, also on those with an unreadable date.
    """
    energy = (F.lower(F.trim("units")) == "kwh") & energy_channel(F.col("channel")).isNotNull()
    g = day_rows.groupBy("utility", F.trim("account").alias("account")).agg(
        F.count(read_date(F.col("read_date"))).alias("_parsable"),
        F.count_if(energy).alias("_energy"),
        F.count_if(energy & (blanks(cells(day_rows)) < SPARSE_BLANKS)).alias("_dense"),
    )
    done = series.select("utility", "account").distinct().withColumn("_ok", F.lit(True))
    d = g.join(done, ["utility", "account"], "left")
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    reason = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("_parsable") == 0, F.lit("no parsable rows"))
        .when(F.col("_energy") == 0, F.lit("no energy channel"))
        .when(F.col("_dense") == 0, F.lit("all rows sparse"))
        .otherwise(F.lit("gated out"))
    )
    return d.select("utility", "account", F.when(ok, F.lit("succeeded")).otherwise(F.lit("failed")).alias("status"),
                    reason.alias("reason"))


def account_key(account: Column) -> Column:
    """First space-separated token of the trimmed account text."""
    return F.split(F.trim(account), " +").getItem(0)


def split_exports_by_account(day_rows: DataFrame, store_dir: str, written: DataFrame | None = None) -> DataFrame:
    """Copy export rows into one raw store partition per utility and account key.

    Accounts whose (utility, account_key) is in ``written`` are skipped.
    Returns one row per key written, with its row and file counts.
    """
    d = day_rows.withColumn("account_key", account_key(F.col("account")))
    if written is not None:
        d = d.join(written.select("utility", "account_key").distinct(), ["utility", "account_key"], "left_anti")
    write_partitioned(d, store_dir, ["utility", "account_key"], mode="append")
    out = d.groupBy("utility", "account_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"))
    return out


def merge_channel_segments(staged: DataFrame) -> DataFrame:
    """Number the export segments (source files) of each account channel, earliest first.

    Segments are ranked by their first date, ties by file name; every row
    stays, so dates covered by two segments appear twice.
    """
    seg = staged.filter(F.col("reason").isNull() | (F.col("reason") == "repeated day")).groupBy(
        "utility", "account", "label", "source_file").agg(F.min("date").alias("_first"))
    w = Window.partitionBy("utility", "account", "label").orderBy("_first", "source_file")
    seg = seg.withColumn("segment", F.row_number().over(w)).drop("_first")
    return staged.join(seg, ["utility", "account", "label", "source_file"])


def export_segments(day_rows: DataFrame) -> DataFrame:
    """Usable export rows of every channel, each once, with the segment (file) they come from.

    Rows with an unreadable date or ``SPARSE_BLANKS`` blank hours or more are
    left out, and rows alike in every column count once. Adds date, label (the
    trimmed channel), hours and segment, 1 being the file that starts first.
    """
    d = day_rows.distinct().select(
        "utility", "source_file", "file_modified_ts", F.trim("account").alias("account"), F.trim("channel").alias("label"),
        "units", read_date(F.col("read_date")).alias("date"), cells(day_rows).alias("hours"), F.lit(None).cast("string").alias("reason"))
    return merge_channel_segments(d.filter(F.col("date").isNotNull() & (blanks(F.col("hours")) < SPARSE_BLANKS))).drop("reason")


def overlap_days(merged: DataFrame) -> DataFrame:
    """Per account channel and date: segments that cover it, filled cells of all rows, and whether two segments differ.

    Two segments differ on a date if some hour has two different values in
    them; a blank beside a value is no difference.
    """
    keys = ["utility", "account", "label", "date"]
    value, held = F.col("value"), F.when(F.col("value").isNotNull(), F.col("segment"))
    hours = merged.select(*keys, "segment", F.posexplode("hours").alias("hour", "value")).groupBy(*keys, "hour").agg(
        F.collect_set("segment").alias("segments"), F.count(value).alias("cells"),
        ((F.min(value) != F.max(value)) & (F.min(held) != F.max(held))).alias("differs"))
    return hours.groupBy(*keys).agg(F.max(F.size("segments")).alias("segments"), F.sum("cells").alias("cells"),
                                    F.coalesce(F.max("differs"), F.lit(False)).alias("differs"))


def _fullest_day() -> Column:
    """The date with the most filled cells, the earliest of equals."""
    return F.max_by(F.struct("cells", "date"), F.struct(F.col("cells"), -F.unix_date("date")))


def splice_check_date(merged: DataFrame) -> DataFrame:
    """Per account channel, the date covered by two or more segments with the most filled cells.

    The earliest such date wins a tie; channels whose segments never overlap
    give no row.
    """
    overlap = overlap_days(merged).filter(F.col("segments") >= 2)
    return overlap.groupBy("utility", "account", "label").agg(_fullest_day().alias("_b")).select(
        "utility", "account", "label", F.col("_b.date").alias("date"), F.col("_b.cells").alias("cells"))


def export_splice_report(merged: DataFrame) -> DataFrame:
    """Where the export files of each account channel overlap, where they disagree, and which day to check by eye.

    One row per utility, account and channel label with rows from two files or
    more. ``check_date`` is that of :func:`splice_check_date`, null without overlap.
    """
    keys = ["utility", "account", "label"]
    files = merged.groupBy(*keys).agg(F.max("segment").cast("long").alias("files"), F.min("date").alias("first_date"),
                                      F.max("date").alias("last_date")).filter("files >= 2")
    overlap = overlap_days(merged).filter(F.col("segments") >= 2).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("overlap_days"), F.count_if("differs").alias("differing_days"), _fullest_day().alias("_b"))
    return files.join(overlap, keys, "left").select(
        "utility", "account", F.col("label").alias("channel"), "files", "first_date", "last_date",
        F.coalesce("overlap_days", F.lit(0)).alias("overlap_days"), F.coalesce("differing_days", F.lit(0)).alias("differing_days"),
        F.col("_b.date").alias("check_date"))


def drop_sparse_rows(day_rows: DataFrame, max_null_share: float = 0.7) -> DataFrame:
    """Keep export rows whose share of null fields, over the 4 key fields and 24 hours, is below the limit.

    The clean-up proper uses the stricter "fewer than 20 blank hours" rule;
    this is the general form for other exports.
    """
    if not 0 < max_null_share <= 1:
        raise ValueError("max_null_share must be in (0, 1]")
    fields = ["account", "read_date", "channel", "units", *HOURS]
    nulls = sum(F.col(c).isNull().cast("int") for c in fields)
    return day_rows.filter(nulls / F.lit(float(len(fields))) < max_null_share)
