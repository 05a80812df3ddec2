"""Metered load held against what was booked, tagged and profiled for the same meters.

The functions take the energy channel of every meter, one read per ts, and
repair flagged reads before they add anything up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.time import hour_ending, to_local, zone
from wattline.operators.capacity import CAPACITY
from wattline.operators.profiles import USAGE
from wattline.operators.series import interpolate_flagged


def market_of(meter_id: Column) -> Column:
    """The market that a meter id starts with."""
    return F.substring_index(meter_id, "_", 1)


def hourly_load(series: DataFrame) -> DataFrame:
    """Repaired reads of each meter summed per UTC hour ending: meter_id, ts, value."""
    good = interpolate_flagged(series).filter(F.col("lin").isNotNull())
    # Grouping by channel as well keeps the series' partitioning, so no second shuffle.
    return good.groupBy("meter_id", "channel", hour_ending(F.col("ts")).alias("ts")).agg(F.sum("lin").alias("value")).drop("channel")


def coincident_peak_report(hourly: DataFrame, tags: DataFrame) -> DataFrame:
    """Each meter's load in its market's peak hour of the month, against its capacity tag of that hour.

    ``hourly`` is the result of ``hourly_load``; it is read twice. An hour belongs
    to the UTC month in which it starts, and of equal hours the earliest is the
    peak. A meter without load in the peak hour has 0 there. ``diff_pct`` is null
    where no tag is in force or the tag is 0.
    """
    month = F.trunc(F.col("ts") - F.expr("INTERVAL 1 HOUR"), "month")
    h = hourly.withColumn("market", market_of(F.col("meter_id"))).withColumn("month", month)
    system = h.groupBy("market", "month", "ts").agg(F.sum("value").alias("system_kwh"))
    peaks = system.groupBy("market", "month").agg(
        F.max_by(F.struct(F.col("ts").alias("cp_ts"), "system_kwh"), F.struct("system_kwh", -F.unix_micros("ts"))).alias("_p"))
    # One row a month for each of a dozen markets, however many meters there are.
    d = h.join(F.broadcast(peaks.select("market", "month", "_p.*")), ["market", "month"])
    d = d.groupBy("meter_id", "month", "market", "cp_ts", "system_kwh").agg(
        F.coalesce(F.max(F.when(F.col("ts") == F.col("cp_ts"), F.col("value"))), F.lit(0.0)).alias("cp_kwh"),
        F.max("value").alias("peak_kwh"))

    # A meter's tag history is a few rows a year.
    history = tags.filter(F.col("tag_type") == CAPACITY).groupBy("meter_id").agg(
        F.collect_set(F.struct("start_ts", "updated_ts", "tag", "stop_ts")).alias("_tags"))
    in_force = F.filter("_tags", lambda t: (t["start_ts"] <= F.col("cp_ts")) & (F.col("cp_ts") <= t["stop_ts"]))
    d = d.join(history, "meter_id", "left").withColumn("tag_kw", 1000 * F.array_max(in_force)["tag"])
    diff = F.when(F.col("tag_kw") != 0, 100 * (F.col("cp_kwh") - F.col("tag_kw")) / F.col("tag_kw"))
    return d.select("meter_id", "month", "market", "cp_ts", "system_kwh", "cp_kwh", "peak_kwh", "tag_kw", diff.alias("diff_pct"))


def _usage_days(series: DataFrame, periods: DataFrame) -> DataFrame:
    """Usage and the seconds it covers per meter and UTC day, from interval reads or else from bills.

    A day runs from just after 00:00 to 24:00, as reads are stamped at their end.
    A bill is spread evenly over its time, and counts only for meters without any
    interval usage.
    """
    midnight = lambda day: F.unix_micros(day.cast("timestamp"))
    last_instant = lambda ts: F.to_date(ts - F.expr("INTERVAL 1 MICROSECOND"))
    good = interpolate_flagged(series).filter(F.col("lin").isNotNull())
    metered = good.groupBy("meter_id", "channel", last_instant(F.col("ts")).alias("day")).agg(
        F.sum("lin").alias("kwh"), F.sum("heartbeat_s").cast("double").alias("seconds")).drop("channel")

    start, stop = F.unix_micros("start_ts"), F.unix_micros("stop_ts")
    billed = periods.filter(F.col("value").isNotNull() & ~F.isnan("value") & (F.col("start_ts") < F.col("stop_ts")))
    billed = billed.withColumn("day", F.explode(F.sequence(F.to_date("start_ts"), last_instant(F.col("stop_ts")))))
    inside = F.least(stop, midnight(F.date_add("day", 1))) - F.greatest(start, midnight(F.col("day")))
    billed = billed.select("meter_id", "day", (F.col("value") * inside / (stop - start)).alias("kwh"), (inside / 1e6).alias("seconds"))

    both = metered.withColumn("_metered", F.lit(True)).unionByName(billed.withColumn("_metered", F.lit(False)))
    any_metered = F.max("_metered").over(Window.partitionBy("meter_id"))
    return both.withColumn("_any", any_metered).filter(F.col("_metered") == F.col("_any")).select("meter_id", "day", "kwh", "seconds")


def booked_vs_actual_volumes(series: DataFrame, periods: DataFrame, items: DataFrame, requests: DataFrame) -> DataFrame:
    """Volume booked for each contract revision against the usage of its meters, per UTC month of the term.

    The booked year is that of the newest pricing request for the same contract and
    revision; revisions without a request give no rows. ``covered`` is the share
    of the month's meter time with known usage, and the booked volume is reduced
    to it, so that missing reads don't look like a shortfall. Months without usage
    are left out.

    Usage is summed per meter and day before it meets the contracts, whose terms
    begin and end at midnight.
    """
    newest = requests.groupBy(F.col("quote_num").alias("contract_id"), "revision").agg(
        F.max_by("annual_usage_mwh", F.struct("created_ts", "request_id")).alias("_mwh"))
    terms = items.groupBy("contract_uid", "contract_id", "revision").agg(
        F.min("start_date").alias("_from"), F.date_add(F.max("stop_date"), 1).alias("_to"),
        F.count_distinct("meter_id").alias("_meters")).join(newest, ["contract_id", "revision"])
    terms = items.select("contract_uid", "meter_id").distinct().join(terms, "contract_uid")

    d = _usage_days(series, periods).join(terms, "meter_id").filter("day >= _from AND day < _to")
    d = d.groupBy("contract_uid", F.trunc("day", "month").alias("month"), "_from", "_to", "_meters", "_mwh").agg(
        F.sum("kwh").alias("actual_kwh"), F.sum("seconds").alias("_seconds"))
    days = F.datediff(F.least("_to", F.add_months("month", 1)), F.greatest("_from", "month"))
    d = d.withColumn("covered", F.col("_seconds") / (F.col("_meters") * days * 86400))
    d = d.withColumn("booked_kwh", 1000 * F.col("_mwh") * days / 365 * F.col("covered"))
    deviation = F.when(F.col("booked_kwh") != 0, 100 * (F.col("actual_kwh") - F.col("booked_kwh")) / F.col("booked_kwh"))
    return d.select("contract_uid", "month", "actual_kwh", "covered", "booked_kwh", deviation.alias("deviation_pct"))


def profile_fit_report(hourly: DataFrame, meters: DataFrame, profiles: DataFrame, assigned: DataFrame) -> DataFrame:
    """How well each meter's load follows its assigned profile, and the library profile that it follows best.

    ``hourly`` is the result of ``hourly_load`` and ``assigned`` that of
    ``resolve_profile``. The fit is the correlation of load and profile over the
    hours that have both, on the meter's wall clock (UTC where its zone is
    unknown). It is null with fewer than two such hours or if either side never
    changes. Fits that agree to twelve digits count as equal, and the first
    profile by name wins. Meters without any fit give no row.
    """
    # The library is fixed: one row per wall-clock hour of its three years, with the value of every profile.
    shapes = profiles.filter((F.col("classifier") == USAGE) & F.col("value").isNotNull() & ~F.isnan("value")).groupBy("local_ts").agg(
        F.collect_set(F.struct("profile_id", F.col("value").alias("share"))).alias("_shapes"))
    known = assigned.select("meter_id", F.when(F.col("status") == "ok", F.col("profile_id")).alias("assigned_profile"))
    known = meters.select("meter_id", "timezone").join(known, "meter_id")
    d = hourly.join(known, "meter_id", "left").withColumn("local_ts", to_local(F.col("ts"), zone(F.col("timezone"))))
    d = d.join(F.broadcast(shapes), "local_ts").select("meter_id", "assigned_profile", "value", F.inline("_shapes"))
    varies = (F.min("value") < F.max("value")) & (F.min("share") < F.max("share"))
    # F.corr fails on constant input in ANSI mode, before a condition around it can help.
    correlation = F.covar_pop("value", "share") / F.nullif(F.stddev_pop("value") * F.stddev_pop("share"), F.lit(0.0))
    fits = d.groupBy("meter_id", "assigned_profile", "profile_id").agg(F.when(varies, correlation).alias("fit"))
    best = F.min_by(F.struct("profile_id", "fit"), F.struct(-F.round("fit", 12), "profile_id"))
    own = F.max(F.when(F.col("profile_id") == F.col("assigned_profile"), F.col("fit")))
    out = fits.filter(F.col("fit").isNotNull()).groupBy("meter_id", "assigned_profile").agg(own.alias("assigned_fit"), best.alias("_b"))
    return out.select("meter_id", "assigned_profile", "assigned_fit", F.col("_b.profile_id").alias("best_profile"), F.col("_b.fit").alias("best_fit"))
