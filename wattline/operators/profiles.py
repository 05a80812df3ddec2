"""Billing periods and load profiles: period sums, factors, estimation, spreading.

A profile is an hourly load shape on a wall clock.  It is placed once on the
UTC axis of every meter zone in use (``localize_profile``); its running sum
then turns any profile sum P(a, b] into two point look-ups, so billing
periods never need a range join or a per-hour explode.  For interval sums over
billing periods, the boundaries are merged into the meter's ordered reads and
cut them into stretches that are summed once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import tags as T
from wattline.functions.time import HOUR_US, from_local, to_local, zone

USAGE = "Usage"


def billing_periods(scalar_reads: DataFrame) -> DataFrame:
    """One row per (meter_id, start_ts, stop_ts): newest arrival, then greater value."""
    best = F.max_by(F.struct("value", "read_type", "received_ts"),
                    F.struct(F.col("received_ts"), F.col("value").isNotNull(), F.col("value")))
    return scalar_reads.groupBy("meter_id", "start_ts", "stop_ts").agg(best.alias("_b")).select(
        "meter_id", "start_ts", "stop_ts", F.col("_b.value").alias("value"), F.col("_b.read_type").alias("read_type"),
        F.col("_b.received_ts").alias("received_ts"),
    )


# ---------------------------------------------------------------- profiles


def resolve_profile(meters: DataFrame, profiles: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Each meter's profile id from its metadata, with a status.

    profile_id = override, else discocode_profileclass ('ALL_ERCOT' as the
    discocode in ERCOT markets); a missing piece is skipped and a result
    ending in '_' loses its underscores.  status: 'ok', 'missing profile' or
    'no metadata'.
    """
    latest = T.latest_version(F.col("tags"), "metadata")
    m = meters.select(
        "meter_id",
        T.prop(latest, "market").alias("market"),
        T.prop(latest, "discocode").alias("discocode"),
        T.prop(latest, "profileclass").alias("profileclass"),
    )
    disco = F.when(F.coalesce(F.col("market").contains("ERCOT"), F.lit(False)), F.lit("ALL_ERCOT")).otherwise(
        F.col("discocode")
    )
    pieces = F.concat(F.coalesce(disco, F.lit("")), F.lit("_"), F.coalesce(F.col("profileclass"), F.lit("")))
    built = F.when(pieces.endswith("_"), F.regexp_replace(pieces, "_", "")).otherwise(pieces)
    built = F.when(disco.isNull() & F.col("profileclass").isNull(), F.lit(None)).otherwise(built)
    if overrides:
        ov = F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])
        built = F.coalesce(ov[F.col("meter_id")], built)
    m = m.withColumn("profile_id", built)
    known = profiles.filter(F.col("classifier") == USAGE).select("profile_id").distinct().withColumn("_ok", F.lit(True))
    m = m.join(known, "profile_id", "left")
    status = (
        F.when(F.col("profile_id").isNull(), F.lit("no metadata"))
        .when(F.col("_ok"), F.lit("ok"))
        .otherwise(F.lit("missing profile"))
    )
    return m.select("meter_id", "profile_id", status.alias("status"))


# Ways in which a profile's id is made up of a meter's metadata.
PROFILE_TEMPLATES = (("discocode", "profileclass"), ("market", "rateclass"))


def missing_profile_report(meters: DataFrame, profiles: DataFrame, periods: DataFrame,
                           templates: Sequence[Sequence[str]] = PROFILE_TEMPLATES) -> DataFrame:
    """Rate classes with meters that find no load profile, and the billed usage affected.

    A meter is covered if the 'Usage' profiles hold a name that one of the
    ``templates`` gives: its pieces of the meter's latest metadata (market,
    discocode, rateclass or profileclass), joined by '_' and compared ignoring
    case. A template with a missing piece gives no name, and in ERCOT markets the
    discocode in a name is 'ALL_ERCOT'. One row per market, discocode and rate
    class with a meter that isn't covered; unknown values are a group of their own.
    """
    pieces = ["market", "discocode", "rateclass", "profileclass"]
    unknown = {p for t in templates for p in t} - set(pieces)
    if unknown:
        raise ValueError(f"unknown pieces in templates: {sorted(unknown)}")
    latest = T.latest_version(F.col("tags"), "metadata")
    m = meters.select("meter_id", *[F.upper(F.trim(T.prop(latest, p))).alias(p) for p in pieces])
    m = m.select("meter_id", *[F.when(F.col(p) != "", F.col(p)).alias(p) for p in pieces])
    ercot = F.coalesce(F.col("market").contains("ERCOT"), F.lit(False))
    piece = {p: F.col(p) for p in pieces} | {"discocode": F.when(ercot, F.lit("ALL_ERCOT")).otherwise(F.col("discocode"))}
    # Unlike concat_ws, concat gives null if a piece is missing.
    names = [F.concat(*[x for p in t for x in (F.lit("_"), piece[p])][1:]) for t in templates]
    known = profiles.filter(F.col("classifier") == USAGE).select(F.upper("profile_id").alias("name")).distinct()
    named = m.select("meter_id", F.explode(F.array(*names)).alias("name")).join(known, "name").select("meter_id").distinct()
    billed = periods.groupBy("meter_id").agg(F.sum("value").alias("_kwh"))
    m = m.join(named.withColumn("_covered", F.lit(True)), "meter_id", "left").join(billed, "meter_id", "left")
    open_ = F.col("_covered").isNull()
    return m.groupBy("market", "discocode", "rateclass").agg(
        F.count(F.lit(1)).alias("meters"), F.count_if(open_).alias("uncovered"),
        F.coalesce(F.sum(F.when(open_, F.col("_kwh"))), F.lit(0.0)).alias("uncovered_kwh")).filter("uncovered > 0")


def localize_profile(profiles: DataFrame, meters: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Every 'Usage' profile on the UTC hour axis of every meter zone in use.

    value at UTC hour ts = the profile value at the zone's wall time of ts.
    The skipped spring hour is never used; the repeated autumn hour gives two
    UTC rows with the same value.  ``pairs`` (profile_id, timezone) limits
    the work to the combinations meters actually use.
    """
    usage = profiles.filter(F.col("classifier") == USAGE).select("profile_id", "local_ts", "value")
    bounds = usage.groupBy("profile_id").agg(F.min("local_ts").alias("_lo"), F.max("local_ts").alias("_hi"))
    if pairs is not None:
        grid = bounds.join(pairs.select("profile_id", "timezone").distinct(), "profile_id")
    else:
        zones = meters.select(F.col("timezone")).filter(F.col("timezone").isNotNull()).distinct()
        # Zones are IANA names, a list bounded by the tz database (a few
        # hundred at most), so broadcasting them is safe at any scale.
        grid = bounds.withColumn("_k", F.lit(1)).join(F.broadcast(zones.withColumn("_k", F.lit(1))), "_k").drop("_k")
    lo = F.timestamp_micros(
        (F.floor(F.unix_micros(F.col("_lo").cast("timestamp")) / HOUR_US).cast("long") - 48) * HOUR_US
    )
    hi = F.timestamp_micros((F.floor(F.unix_micros(F.col("_hi").cast("timestamp")) / HOUR_US).cast("long") + 48) * HOUR_US)
    # Explode days first and spread them over the cluster, then hours, so
    # that one (profile, zone) pair's three years never sit in one task.
    days = grid.withColumn("_day", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))))
    days = days.repartition("profile_id", "timezone", "_day")
    last = F.least(F.col("_day") + F.expr("INTERVAL 23 HOURS"), hi)
    grid = days.withColumn("ts", F.explode(F.sequence(F.col("_day"), last, F.expr("INTERVAL 1 HOUR")))).drop("_day")
    grid = grid.withColumn("local_ts", to_local(F.col("ts"), F.col("timezone")))
    grid = grid.filter((F.col("local_ts") >= F.col("_lo")) & (F.col("local_ts") <= F.col("_hi")))
    out = grid.join(usage, ["profile_id", "local_ts"], "left")
    return out.select("profile_id", "timezone", "ts", "value")


def meter_profiles(meters: DataFrame, profiles: DataFrame, overrides=None) -> DataFrame:
    """meter_id → (profile_id, tz) for meters whose profile resolves."""
    rp = resolve_profile(meters, profiles, overrides).filter(F.col("status") == "ok")
    z = meters.select("meter_id", zone(F.col("timezone")).alias("timezone"))
    return rp.join(z, "meter_id").select("meter_id", "profile_id", "timezone")


def profile_running(profiles: DataFrame, meters: DataFrame) -> DataFrame:
    """Localised profiles with running sums and running counts of known hours.

    Only the (profile, zone) pairs of meters whose profile resolves are
    placed (a meter without a zone uses UTC).  The result is bounded by the
    profile table times the zones in use, not by the number of meters.
    """
    pairs = meter_profiles(meters, profiles).select("profile_id", "timezone").distinct()
    loc = localize_profile(profiles, meters, pairs)
    rows = Window.partitionBy("profile_id", "timezone").orderBy("ts")
    w = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        loc.withColumn("_cs", F.sum(F.coalesce(F.col("value"), F.lit(0.0))).over(w))
        .withColumn("_cn", F.sum(F.col("value").isNotNull().cast("long")).over(w))
        .withColumn("_bs0", F.coalesce(F.lag("_cs").over(rows), F.lit(0.0)))
        .withColumn("_bn0", F.coalesce(F.lag("_cn").over(rows), F.lit(0)))
    )


def _floor_hour(c: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(c) / HOUR_US).cast("long") * HOUR_US)


def with_profile_sum(periods: DataFrame, running: DataFrame, start: str, stop: str, out: str) -> DataFrame:
    """Add P(start, stop] of each row's (profile_id, timezone) as column ``out``.

    Null if any hour in the range is missing or null, or the range leaves the
    profile.  Rows need profile_id and timezone columns.
    """
    look = running.select("profile_id", "timezone", "ts", "_cs", "_cn", "_bs0", "_bn0")
    # The totals before the range stand with its first hour, so the profile needs no row at ``start`` itself.
    a = look.select("profile_id", "timezone", (F.col("ts") - F.expr("INTERVAL 1 HOUR")).alias("_a"),
                    F.col("_bs0").alias("_as"), F.col("_bn0").alias("_an"))
    b = look.select("profile_id", "timezone", F.col("ts").alias("_b"), F.col("_cs").alias("_bs"),
                    F.col("_cn").alias("_bn"))
    d = periods.withColumn("_a", _floor_hour(F.col(start))).withColumn("_b", _floor_hour(F.col(stop)))
    d = d.join(a, ["profile_id", "timezone", "_a"], "left").join(b, ["profile_id", "timezone", "_b"], "left")
    hours = ((F.unix_micros("_b") - F.unix_micros("_a")) / HOUR_US).cast("long")
    ok = F.col("_as").isNotNull() & F.col("_bs").isNotNull() & ((F.col("_bn") - F.col("_an")) == hours)
    return d.withColumn(out, F.when(ok, F.col("_bs") - F.col("_as"))).drop("_a", "_b", "_as", "_an", "_bs", "_bn")


def profile_factors(periods: DataFrame, meters: DataFrame, profiles: DataFrame, mp: DataFrame | None = None,
                    run: DataFrame | None = None) -> DataFrame:
    """Scale factor of each billing period against its profile, and the meter's correction.

    factor = value / P(start, stop]; correction = Σ(factor·hours) / Σ hours
    over periods with a factor.  Only periods with a value, only meters whose
    profile resolves.
    """
    mp = mp if mp is not None else meter_profiles(meters, profiles)
    run = run if run is not None else profile_running(profiles, meters)
    d = periods.filter(F.col("value").isNotNull()).join(mp, "meter_id")
    d = with_profile_sum(d, run, "start_ts", "stop_ts", "profile_sum")
    d = d.withColumn("hours", (F.unix_micros("stop_ts") - F.unix_micros("start_ts")) / HOUR_US)
    d = d.withColumn("factor", F.when(F.col("profile_sum") != 0, F.col("value") / F.col("profile_sum")))
    w = Window.partitionBy("meter_id")
    num = F.sum(F.when(F.col("factor").isNotNull(), F.col("factor") * F.col("hours"))).over(w)
    den = F.sum(F.when(F.col("factor").isNotNull(), F.col("hours"))).over(w)
    return d.withColumn("correction", F.when(den > 0, num / den))


def estimate_scalar_reads(periods: DataFrame, meters: DataFrame, profiles: DataFrame, mp: DataFrame | None = None,
                          run: DataFrame | None = None) -> DataFrame:
    """Estimates for flagged (read_type 'E') or missing billing reads.

    estimate = correction × P(start, stop], the correction learnt from the
    unflagged periods of the meter only.
    """
    flagged = (F.col("read_type") == "E") | F.col("value").isNull()
    good = periods.filter(~flagged)
    mp = mp if mp is not None else meter_profiles(meters, profiles)
    run = run if run is not None else profile_running(profiles, meters)
    corr = profile_factors(good, meters, profiles, mp, run).select("meter_id", "correction").distinct()
    bad = periods.filter(flagged).join(mp, "meter_id")
    bad = with_profile_sum(bad, run, "start_ts", "stop_ts", "_p").join(corr, "meter_id")
    est = F.col("correction") * F.col("_p")
    return bad.select("meter_id", "start_ts", "stop_ts", est.alias("estimate")).filter(F.col("estimate").isNotNull())


def _local_month_start(ts: Column, tz: Column) -> Column:
    return from_local(F.date_trunc("MONTH", to_local(ts, tz)).cast("timestamp_ntz"), tz)


def complete_partial_months(periods: DataFrame, meters: DataFrame, profiles: DataFrame, mp: DataFrame | None = None,
                            run: DataFrame | None = None) -> DataFrame:
    """Extend each meter's billing history at both ends to whole local months.

    The added head (m, a] is worth first value × P(m, a] / P(a, b]; the tail
    (b, e] last value × P(b, e] / P(a, b].  A null or zero profile sum used
    here rejects the meter.
    """
    mp = mp if mp is not None else meter_profiles(meters, profiles)
    run = run if run is not None else profile_running(profiles, meters)
    d = periods.filter(F.col("value").isNotNull()).join(mp, "meter_id")
    w = Window.partitionBy("meter_id").orderBy("start_ts", "stop_ts")
    wd = Window.partitionBy("meter_id").orderBy(F.col("start_ts").desc(), F.col("stop_ts").desc())
    d = d.withColumn("_first", F.row_number().over(w) == 1).withColumn("_last", F.row_number().over(wd) == 1)
    tz = F.col("timezone")
    m = _local_month_start(F.col("start_ts"), tz)
    e_base = _local_month_start(F.col("stop_ts"), tz)
    e = from_local(F.timestamp_add("MONTH", F.lit(1), to_local(e_base, tz)), tz)
    d = d.withColumn("_head", F.when(F.col("_first") & (m != F.col("start_ts")), m))
    d = d.withColumn("_tail", F.when(F.col("_last") & (e_base != F.col("stop_ts")), e))
    d = with_profile_sum(d, run, "start_ts", "stop_ts", "_p")
    d = with_profile_sum(d.withColumn("_h0", F.coalesce("_head", "start_ts")), run, "_h0", "start_ts", "_ph")
    d = with_profile_sum(d.withColumn("_t1", F.coalesce("_tail", "stop_ts")), run, "stop_ts", "_t1", "_pt")
    bad = (
        (F.col("_first") | F.col("_last")) & (F.col("_p").isNull() | (F.col("_p") == 0))
    ) | (F.col("_head").isNotNull() & (F.col("_ph").isNull() | (F.col("_ph") == 0))) | (
        F.col("_tail").isNotNull() & (F.col("_pt").isNull() | (F.col("_pt") == 0))
    )
    d = d.withColumn("_reject", F.max(bad.cast("int")).over(Window.partitionBy("meter_id")) == 1).filter(
        ~F.col("_reject")
    )
    # Each period becomes itself plus its added head or tail in one explode,
    # so the joined periods are computed once rather than once per branch.
    def period(start: Column, stop: Column, value: Column, added: bool) -> Column:
        return F.struct(start.alias("start_ts"), stop.alias("stop_ts"), value.alias("value"),
                        F.lit(added).alias("added"))

    rows = F.array(
        period(F.col("start_ts"), F.col("stop_ts"), F.col("value"), False),
        F.when(F.col("_head").isNotNull(), period(F.col("_head"), F.col("start_ts"),
                                                  F.col("value") * F.col("_ph") / F.col("_p"), True)),
        F.when(F.col("_tail").isNotNull(), period(F.col("stop_ts"), F.col("_tail"),
                                                  F.col("value") * F.col("_pt") / F.col("_p"), True)),
    )
    out = d.select("meter_id", F.explode(F.filter(rows, lambda x: x.isNotNull())).alias("_r"))
    return out.select("meter_id", "_r.start_ts", "_r.stop_ts", "_r.value", "_r.added")


def _holding_periods(periods: Column) -> Column:
    """Cut a meter's billing periods at all their ends, and name the period that each piece belongs to.

    Of several periods that hold a piece, the one that stops first has it; a
    piece between periods goes to the next one.  ``periods`` is an array of
    structs ordered by stop_ts and start_ts, one meter's bills.
    """
    cuts = F.array_sort(F.array_distinct(F.concat(F.transform(periods, lambda p: p["start_ts"]), F.transform(periods, lambda p: p["stop_ts"]))))

    def piece(begin: Column, i: Column) -> Column:
        end = F.get(cuts, i + 1)
        inside = F.filter(periods, lambda p: (p["start_ts"] <= begin) & (p["stop_ts"] >= end))
        later = F.array_min(F.transform(F.filter(periods, lambda p: p["start_ts"] >= end), lambda p: F.struct(
            p["start_ts"].alias("start_ts"), p["stop_ts"].alias("stop_ts"), p["factor"].alias("factor"))))
        held = F.get(F.transform(inside, lambda p: F.struct(
            p["start_ts"].alias("start_ts"), p["stop_ts"].alias("stop_ts"), p["factor"].alias("factor"))), F.lit(0))
        return F.struct(begin.alias("begin"), end.alias("end"), F.coalesce(held, later).alias("period"))

    return F.filter(F.transform(cuts, piece), lambda x: x["end"].isNotNull() & x["period"].isNotNull())


def scalar_to_interval(completed: DataFrame, meters: DataFrame, profiles: DataFrame, mp: DataFrame | None = None,
                       run: DataFrame | None = None) -> DataFrame:
    """Spread billing totals over hours along the meter's profile.

    value(ts) = profile(ts) × value / P(start, stop] of the period holding ts;
    an hour between two periods takes the next one, and one held by several
    takes the one that stops first.  A null or zero profile sum rejects the
    meter.  The profile is joined as one row a day, and days become hours
    only afterwards.
    """
    mp = mp if mp is not None else meter_profiles(meters, profiles)
    run = run if run is not None else profile_running(profiles, meters)
    d = completed.join(mp, "meter_id")
    d = with_profile_sum(d, run, "start_ts", "stop_ts", "_p")
    # One row a meter: its bills, a few dozen a year at most.
    d = d.groupBy("meter_id", "profile_id", "timezone").agg(
        F.max(F.coalesce(F.col("_p"), F.lit(0.0)) == 0).alias("_reject"),
        F.sort_array(F.collect_list(F.struct("stop_ts", "start_ts", (F.col("value") / F.nullif("_p", F.lit(0.0))).alias("factor")))).alias("_periods"))
    d = d.filter(~F.col("_reject")).select("meter_id", "profile_id", "timezone", F.explode(_holding_periods(F.col("_periods"))).alias("_x"))
    first = _floor_hour(F.col("_x.begin")) + F.expr("INTERVAL 1 HOUR")
    d = d.withColumn("_first", first).withColumn("_last", _floor_hour(F.col("_x.end"))).filter("_first <= _last")
    d = d.select("*", F.explode(F.sequence(F.to_date("_first"), F.to_date("_last"))).alias("_day"))

    shapes = run.groupBy("profile_id", "timezone", F.to_date("ts").alias("_day")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.hour("ts"), "value"))).alias("_shape"))  # 24 entries
    d = d.join(shapes, ["profile_id", "timezone", "_day"], "left")
    begin = F.greatest(F.col("_first"), F.col("_day").cast("timestamp"))
    end = F.least(F.col("_last"), F.col("_day").cast("timestamp") + F.expr("INTERVAL 23 HOURS"))
    d = d.select("meter_id", "_x.period.*", "_shape", F.explode(F.sequence(begin, end, F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    d = d.withColumn("profile_value", F.try_element_at("_shape", F.hour("ts")))
    return d.select("meter_id", "ts", (F.col("profile_value") * F.col("factor")).alias("value"), F.col("start_ts").alias("period_start"),
                    F.col("stop_ts").alias("period_stop"), "profile_value")


def load_factor_scalar(hourly: DataFrame, load_factor_threshold: float = 0.4,
                       peak_threshold: float = 1000.0) -> DataFrame:
    """Load factor and peak of profiled billing data, whose values are hourly already."""
    g = hourly.filter(F.col("value").isNotNull()).groupBy("meter_id").agg(
        F.max("value").alias("peak"), F.count("value").alias("count"), F.sum("value").alias("_s")
    )
    factor = F.when(F.col("peak") != 0, F.col("_s") / (F.col("peak") * F.col("count")))
    flagged = F.coalesce((F.col("factor") < load_factor_threshold) & (F.col("peak") > peak_threshold), F.lit(False))
    return g.withColumn("factor", factor).withColumn("flagged", flagged).select(
        "meter_id", "peak", "count", "factor", "flagged"
    )


def hourly_factors(spread: DataFrame) -> DataFrame:
    """Per meter and hour: the spread value over the profile value (null at a zero profile)."""
    return spread.select(
        "meter_id", "ts",
        F.when(F.col("profile_value") != 0, F.col("value") / F.col("profile_value")).alias("factor"),
    )


def shift_factors(factors: DataFrame, until: str = "2025-12-31 23:00:00") -> DataFrame:
    """Repeat the last year of hourly factors over the horizon by calendar position.

    A horizon hour after the last factor hour Z takes the factor with the same
    UTC month, day and hour in (Z − 1 year, Z]; 29 February takes 1 March 00:00.
    """
    z = factors.groupBy("meter_id").agg(F.max("ts").alias("_z"))
    d = factors.join(z, "meter_id")
    year = d.filter(
        (F.col("ts") > F.timestamp_add("YEAR", F.lit(-1), F.col("_z"))) & (F.col("ts") <= F.col("_z"))
    )
    year = year.select("meter_id", F.month("ts").alias("_mo"), F.dayofmonth("ts").alias("_dd"),
                       F.hour("ts").alias("_hh"), "factor")
    stop = F.lit(until).cast("timestamp")
    first = F.col("_z") + F.expr("INTERVAL 1 HOUR")
    hz = z.filter(first <= stop).select("meter_id", F.explode(F.sequence(first, stop, F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    leap = (F.month("ts") == 2) & (F.dayofmonth("ts") == 29)
    hz = hz.select(
        "meter_id", "ts",
        F.when(leap, F.lit(3)).otherwise(F.month("ts")).alias("_mo"),
        F.when(leap, F.lit(1)).otherwise(F.dayofmonth("ts")).alias("_dd"),
        F.when(leap, F.lit(0)).otherwise(F.hour("ts")).alias("_hh"),
    )
    return hz.join(year, ["meter_id", "_mo", "_dd", "_hh"], "left").select("meter_id", "ts", "factor")


def _us(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def extend_profile_371(profiles: DataFrame, start: str = "2021-01-01 01:00:00",
                       until: str = "2026-01-01 00:00:00") -> DataFrame:
    """Extend each 'Usage' profile past both ends with the value 371 days away.

    After the last hour, t takes t − 371·k days for the smallest k reaching
    the profile; before the first hour, t + 371·k days.  Only new hours are
    returned.
    """
    usage = profiles.filter(F.col("classifier") == USAGE).select("profile_id", "local_ts", "value")
    b = usage.groupBy("profile_id").agg(F.min("local_ts").alias("_lo"), F.max("local_ts").alias("_hi"))
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(until).cast("timestamp_ntz")
    one_h = F.expr("INTERVAL 1 HOUR")
    after = b.filter(F.col("_hi") < hi).select(
        "profile_id", "_lo", "_hi", F.explode(F.sequence(F.col("_hi") + one_h, hi, one_h)).alias("local_ts")
    )
    before = b.filter(F.col("_lo") > lo).select(
        "profile_id", "_lo", "_hi", F.explode(F.sequence(lo, F.col("_lo") - one_h, one_h)).alias("local_ts")
    )
    period_us = 371 * 24 * HOUR_US
    k_after = F.ceil((_us(F.col("local_ts")) - _us(F.col("_hi"))) / F.lit(period_us))
    k_before = F.ceil((_us(F.col("_lo")) - _us(F.col("local_ts"))) / F.lit(period_us))
    after = after.withColumn("src", F.col("local_ts") - F.make_dt_interval(days=(k_after * 371).cast("int")))
    before = before.withColumn("src", F.col("local_ts") + F.make_dt_interval(days=(k_before * 371).cast("int")))
    src = usage.select("profile_id", F.col("local_ts").alias("src"), "value")
    return after.unionByName(before).join(src, ["profile_id", "src"], "left").select("profile_id", "local_ts",
                                                                                   "value")


# ------------------------------------------------------- interval sums


def period_sums(series: DataFrame, periods: DataFrame) -> DataFrame:
    """Σ, count, last ts and last heartbeat of non-null reads inside each (start, stop].

    The period boundaries cut each meter's ordered reads into stretches, whose
    sums are added up per period.  Nothing is ever subtracted, so a huge or
    infinite read changes only the periods that it is in.  A read on a shared
    boundary belongs to the earlier period only, and periods without reads
    give no row.
    """
    keys = ["meter_id", "start_ts", "stop_ts"]
    none = F.lit(None).cast("timestamp")
    reads = series.filter(F.col("value").isNotNull()).select(
        "meter_id", "ts", F.lit(0).alias("_mark"), "value", "heartbeat_s", none.alias("start_ts"), none.alias("stop_ts"))
    marks = periods.select("meter_id", F.explode(F.array("start_ts", "stop_ts")).alias("ts"), F.lit(1).alias("_mark"),
                           F.lit(None).cast("double").alias("value"), F.lit(None).cast("long").alias("heartbeat_s"), "start_ts", "stop_ts")
    # The stretch of a read is the number of boundaries before it; boundaries at one instant share a number.
    w = Window.partitionBy("meter_id").orderBy("ts", "_mark")
    d = reads.unionByName(marks).withColumn("_stretch", F.sum("_mark").over(w))
    parts = d.filter("_mark = 0").groupBy("meter_id", "_stretch").agg(
        F.sum("value").alias("_s"), F.count("value").alias("_n"), F.max(F.struct("ts", "heartbeat_s")).alias("_l"))
    spans = d.filter("_mark = 1").groupBy(*keys).agg(F.min("_stretch").alias("_a"), F.max("_stretch").alias("_b")).filter("_a < _b")
    return spans.select(*keys, F.explode(F.sequence(F.col("_a"), F.col("_b") - 1)).alias("_stretch")).join(parts, ["meter_id", "_stretch"]).groupBy(*keys).agg(
        F.sum("_s").alias("sum"), F.sum("_n").alias("count"), F.max("_l.ts").alias("last_ts"), F.max("_l").getField("heartbeat_s").alias("last_heartbeat_s"))


def sum_over_periods(series: DataFrame, periods: DataFrame) -> DataFrame:
    """Interval sums inside every billing period; a period without reads, or one that stops before it starts, has count 0."""
    p = periods.select("meter_id", "start_ts", "stop_ts").distinct()
    s = period_sums(series, p.where("stop_ts >= start_ts"))
    return p.join(s, ["meter_id", "start_ts", "stop_ts"], "left").select(
        "meter_id", "start_ts", "stop_ts", "sum", F.coalesce(F.col("count"), F.lit(0)).alias("count"), "last_ts"
    )


def energy_sum_check(series: DataFrame, periods: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Billing periods whose interval reads miss the billed amount by over ``threshold`` percent.

    Only periods overlapping the meter's interval data are checked; the row is
    stamped with the period's last interval ts and counts the missing reads.
    """
    if threshold < 0:
        raise ValueError("threshold must be >= 0")
    good = series.filter(F.col("value").isNotNull())
    span = good.groupBy("meter_id").agg(F.min("ts").alias("_f"), F.max("ts").alias("_l"))
    p = periods.filter(F.col("value").isNotNull()).select("meter_id", "start_ts", "stop_ts", F.col("value").alias("read"))
    p = p.join(span, "meter_id").filter((F.col("stop_ts") > F.col("_f")) & (F.col("start_ts") < F.col("_l")))
    s = period_sums(good, p.select("meter_id", "start_ts", "stop_ts"))
    d = p.join(s, ["meter_id", "start_ts", "stop_ts"], "left")
    dur = (F.unix_micros("stop_ts") - F.unix_micros("start_ts")) / 1e6
    missing = dur / F.col("last_heartbeat_s") - F.col("count")
    off = F.when(F.col("read") == 0, F.col("sum") != 0).otherwise(
        F.abs(F.col("sum") - F.col("read")) / F.col("read") * 100.0 > threshold
    )
    return d.select(
        "meter_id", "start_ts", "stop_ts", F.col("last_ts").alias("ts"), "read", "sum",
        F.coalesce(F.col("count"), F.lit(0)).alias("count"), missing.alias("missing"),
        F.coalesce(off, F.lit(False)).alias("flagged"),
    )


# ------------------------------------------------------------ forecasting


def monthly_horizon(meters: DataFrame, as_of: str = "2024-03-10", months_forward: int = 12,
                    reset_month_day: int = 15) -> DataFrame:
    """meter_id → end_ts: local midnight on the first of as_of's month plus the months forward.

    One month more from ``reset_month_day`` on; billing forecasts end on a
    month boundary.
    """
    import datetime as dt

    d = dt.date.fromisoformat(as_of)
    months = months_forward + (1 if d.day >= reset_month_day else 0)
    first = F.make_timestamp_ntz(F.lit(d.year), F.lit(d.month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    tz = zone(F.col("timezone"))
    return meters.select("meter_id", from_local(F.timestamp_add("MONTH", F.lit(months), first), tz).alias("end_ts"))


def profile_forecast(factors: DataFrame, run: DataFrame, mp: DataFrame, horizon: DataFrame) -> DataFrame:
    """Hourly forecast = the meter's profile × its calendar-shifted correction factor.

    ``factors`` holds (meter_id, ts, factor) of the billed past; the last
    year of factors is repeated by calendar position up to each meter's
    end_ts, and the localised profile is extended in weekday-aligned blocks
    to the same horizon.  Nulls are back-filled from the next value and
    values at or below zero become 0.01.
    """
    from wattline.operators.forecast import extend_series

    last_end = horizon.agg(F.max("end_ts")).first()[0]
    until = str(last_end) if last_end is not None else "1970-01-01 00:00:00"
    shifted = shift_factors(factors, until).join(horizon, "meter_id").filter(F.col("ts") <= F.col("end_ts"))
    prof = run.select("profile_id", "timezone", "ts", "value")
    ext = extend_series(prof, until, keys=("profile_id", "timezone")).select("profile_id", "timezone", "ts",
                                                                            F.col("value").alias("_pv"))
    d = shifted.join(mp, "meter_id").join(ext, ["profile_id", "timezone", "ts"], "left")
    d = d.select("meter_id", "ts", (F.col("_pv") * F.col("factor")).alias("value"))
    return finalize_forecast(d)


def finalize_forecast(d: DataFrame) -> DataFrame:
    """Back-fill nulls from the next non-null value of the meter, then lift values <= 0 to 0.01."""
    from pyspark.sql import Window as W

    back = W.partitionBy("meter_id").orderBy(F.col("ts").desc()).rowsBetween(W.unboundedPreceding, W.currentRow)
    filled = F.coalesce(F.col("value"), F.last("value", ignorenulls=True).over(back))
    d = d.withColumn("value", filled)
    return d.withColumn("value", F.when(F.col("value") <= 0, F.lit(0.01)).otherwise(F.col("value")))
