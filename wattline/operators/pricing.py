"""Pricing queue: service-level figures, the open-request report, meter counts, usage checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.capacity import CAPACITY
from wattline.operators.catalog import run_property
from wattline.functions.time import parse_iso
from wattline.functions.values import to_double

INITIAL_PRICING = "Perform Initial Pricing"
# Tracked activity types of the queue report and their column prefixes.
TRACKED_ACTIVITIES = [
    ("Gather Usage Data", "gud"),
    ("Perform Initial Pricing", "pip"),
    ("Load Data and Perform VEE", "vee"),
    ("Escalation Request", "esc"),
    ("Load Analytic", "la"),
    ("Pending Sales Response", "psr"),
]


def _flag(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def initial_pricing(activities: DataFrame) -> DataFrame:
    """Each request's latest initial-pricing activity (greatest created_ts, then activity_id)."""
    a = activities.filter(F.col("activity_type") == INITIAL_PRICING)
    best = F.max_by(F.struct("status", "completed_ts"), F.struct("created_ts", "activity_id"))
    return a.groupBy("request_id").agg(best.alias("_pip")).select(
        "request_id", F.col("_pip.status").alias("pip_status_latest"),
        F.col("_pip.completed_ts").alias("pip_completed_latest"))


def sla_columns(requests: DataFrame, activities: DataFrame, as_of: str = "2024-03-07") -> DataFrame:
    """Add work_days, met_due, lead_time, days_to_due and tracker to every request.

    All figures are on dates; weekdays count Sunday as 1 and Saturday as 7.
    """
    today = F.lit(as_of).cast("date")
    d = requests.join(initial_pricing(activities), "request_id", "left")
    due, receipt = F.col("due_date"), F.col("receipt_date")
    done = F.to_date("pip_completed_latest")
    started = F.coalesce(F.col("pip_status_latest") != "Not Started", F.lit(False))
    days = F.datediff(due, receipt)
    wd_due, wd_rec = F.dayofweek(due), F.dayofweek(receipt)
    work = (days - 2 * F.floor(days / 7) - 2 * _flag(wd_due < wd_rec) + _flag(wd_rec == 7) - _flag(wd_due == 7) + 1)
    met = (
        F.when(due < done, F.lit("N"))
        .when(done.isNull() & (F.col("active") == "Y") & (due < today), F.lit("N"))
        .when(done.isNotNull(), F.lit("Y"))
    )
    to_due = F.when(done.isNull(), F.datediff(due, today)).otherwise(F.lit(0))
    tracker = 10 * _flag(started | F.col("validated_date").isNotNull()) + 10 * _flag(started) + 10 * _flag(
        done.isNotNull())
    return d.select(
        requests["*"],
        work.cast("int").alias("work_days"), met.alias("met_due"),
        F.datediff(due, F.to_date("created_ts")).cast("int").alias("lead_time"),
        to_due.cast("int").alias("days_to_due"), tracker.cast("int").alias("tracker"),
    )


def queue_sla_metrics(requests: DataFrame, activities: DataFrame, as_of: str = "2024-03-07") -> DataFrame:
    return sla_columns(requests, activities, as_of).select(
        "request_id", "work_days", "met_due", "lead_time", "days_to_due", "tracker")


def pricing_queue_report(requests: DataFrame, activities: DataFrame, as_of: str = "2024-03-07") -> DataFrame:
    """This year's requests (not EXP-flagged) with owners, SLA figures and six tracked activities.

    A request's activities of one type are gathered into one array, so the
    requests meet the activities in a single join; exploding the six arrays
    gives the product of the matches, and nulls where a type is missing.
    """
    year_start = dt.date.fromisoformat(as_of).replace(month=1, day=1).isoformat()
    r = requests.filter((F.col("receipt_date") >= F.lit(year_start).cast("date")) & ~F.coalesce(
        F.col("exp_flag") == "Y", F.lit(False)))
    r = sla_columns(r, activities, as_of)
    types = [t for t, _ in TRACKED_ACTIVITIES]
    act = activities.filter(F.col("activity_type").isin(types)).join(r.select("request_id"), "request_id", "left_semi")
    item = F.struct("status", F.col("created_ts").alias("created"), F.col("completed_ts").alias("completed"))
    piv = act.groupBy("request_id").pivot("activity_type", types).agg(F.collect_list(item))
    d = r.join(piv, "request_id", "left")
    for t, abbr in TRACKED_ACTIVITIES:
        d = d.withColumn(f"_{abbr}", F.explode_outer(F.col(f"`{t}`"))).drop(t)
    cols = [
        "request_id", "quote_num", "revision", "sales_stage", "legal_entity", "partner", "sales_rep", "analyst",
        F.when(F.col("key_account") == "Y", F.col("account_rep")).alias("account_rep"),
        "work_days", "met_due", "lead_time", "days_to_due", "tracker",
    ]
    for _, abbr in TRACKED_ACTIVITIES:
        cols += [F.col(f"_{abbr}.status").alias(f"{abbr}_status"), F.col(f"_{abbr}.created").alias(f"{abbr}_created"),
                 F.col(f"_{abbr}.completed").alias(f"{abbr}_completed")]
    return d.select(*cols)


def request_meter_counts(requests: DataFrame, items: DataFrame, reads: DataFrame, scalar_reads: DataFrame) -> DataFrame:
    """Per request: utilities, meter count and meters with interval or only billing usage received.

    Received meters are found with partial distinct aggregates over the
    reads, so only one small row per meter crosses the network.
    """
    meters = items.select(F.col("contract_id").alias("quote_num"), "meter_id").distinct()
    with_interval = reads.filter(F.col("value").isNotNull()).select("meter_id").distinct().withColumn(
        "_i", F.lit(True))
    with_scalar = scalar_reads.filter(F.col("value").isNotNull()).select("meter_id").distinct().withColumn(
        "_s", F.lit(True))
    m = meters.join(with_interval, "meter_id", "left").join(with_scalar, "meter_id", "left")
    per = m.groupBy("quote_num").agg(
        F.sort_array(F.collect_set(F.split("meter_id", "_").getItem(1))).alias("utilities"),
        F.count("meter_id").alias("meters"),
        F.count_if(F.coalesce(F.col("_i"), F.lit(False))).alias("interval_received"),
        F.count_if(F.coalesce(F.col("_s"), F.lit(False)) & ~F.coalesce(F.col("_i"), F.lit(False))).alias(
            "scalar_received"),
    )
    d = requests.select("request_id", "quote_num").join(per, "quote_num", "left")
    return d.select(
        "request_id",
        F.coalesce(F.col("utilities"), F.array().cast("array<string>")).alias("utilities"),
        F.coalesce(F.col("meters"), F.lit(0)).cast("long").alias("meters"),
        F.coalesce(F.col("interval_received"), F.lit(0)).cast("long").alias("interval_received"),
        F.coalesce(F.col("scalar_received"), F.lit(0)).cast("long").alias("scalar_received"),
    )


# Markets in which a price needs the meter's capacity tag.
TAGGED_MARKETS = ("PJM", "NEPOOL", "NYISO", "MISO")


def pricing_blockers(requests: DataFrame, items: DataFrame, reads: DataFrame, scalar_reads: DataFrame, resolved: DataFrame,
                     tags: DataFrame, as_of: str = "2024-03-07") -> DataFrame:
    """The meters of each active request, each with what keeps it from being priced.

    ``no_usage``: neither an interval nor a billing value is known. ``no_profile``:
    only bills are known, and the meter finds no load profile to spread them over
    (``resolved`` is the result of ``resolve_profile``). ``no_tag``: its market
    needs a capacity tag, and none is in force at ``as_of``. A request without
    meters has one row with a null meter.
    """
    known = lambda d, name: d.filter(F.col("value").isNotNull() & ~F.isnan("value")).select("meter_id").distinct().withColumn(name, F.lit(True))
    now = F.lit(as_of).cast("timestamp")
    tagged = tags.filter((F.col("tag_type") == CAPACITY) & F.col("tag").isNotNull() & now.between(F.col("start_ts"), F.col("stop_ts")))
    m = items.select("meter_id").filter(F.col("meter_id").isNotNull()).distinct()
    m = m.join(known(reads, "_interval"), "meter_id", "left").join(known(scalar_reads, "_bill"), "meter_id", "left")
    m = m.join(resolved.filter(F.col("status") == "ok").select("meter_id", F.lit(True).alias("_profile")), "meter_id", "left")
    m = m.join(tagged.select("meter_id", F.lit(True).alias("_tag")).distinct(), "meter_id", "left")
    needs_tag = F.substring_index("meter_id", "_", 1).isin(*TAGGED_MARKETS)
    m = m.select(
        "meter_id",
        (F.col("_interval").isNull() & F.col("_bill").isNull()).alias("no_usage"),
        (F.col("_interval").isNull() & F.col("_bill").isNotNull() & F.col("_profile").isNull()).alias("no_profile"),
        (needs_tag & F.col("_tag").isNull()).alias("no_tag"))
    m = items.select(F.col("contract_id").alias("quote_num"), "meter_id").distinct().join(m, "meter_id")
    return requests.filter(F.col("active") == "Y").select("request_id", "quote_num").distinct().join(m, "quote_num", "left").drop("quote_num")


def pricing_readiness(blockers: DataFrame) -> DataFrame:
    """Per active request: its meters, those ready to price, and those held up by each blocker of ``pricing_blockers``."""
    held = F.col("no_usage") | F.col("no_profile") | F.col("no_tag")
    d = blockers.groupBy("request_id").agg(
        F.count("meter_id").alias("meters"), F.count_if(~held).alias("ready"),
        *[F.count_if(F.col(b)).alias(b) for b in ("no_usage", "no_profile", "no_tag")])
    status = F.when(F.col("meters") == 0, "no meters").when(F.col("ready") == F.col("meters"), "ready").otherwise("blocked")
    return d.withColumn("status", status)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den.isNotNull() & (den != 0) & num.isNotNull(), num / den)


def reconcile_annual_usage(periods: DataFrame, series: DataFrame, flow_runs: DataFrame, top: int = 500) -> DataFrame:
    """Billed (r), metered (f) and vendor-reported (b) annual usage per meter; the ``top`` largest f-vs-r gaps.

    r = Σ billed × 12 / reads; f = Σ metered × 8760 / covered hours; b = the
    RAW usage × 365 / RAW days of the meter's latest run.  This is a top-k
    report, so the limit is the feature.
    """
    billed = periods.filter(F.col("value").isNotNull()).groupBy("meter_id").agg(
        (F.sum("value") * 12 / F.count("value")).alias("r"))
    good = series.filter((F.col("channel") == "1") & F.col("value").isNotNull())
    metered = good.groupBy("meter_id").agg(
        F.sum("value").alias("_s"), (F.sum("heartbeat_s") / 3600.0).alias("_h")).select(
        "meter_id", _ratio(F.col("_s") * 8760, F.col("_h")).alias("f"))
    runs = flow_runs.withColumn("_pr", run_property(F.col("properties"), "prnumber")).filter(F.col("_pr").isNotNull())
    latest = runs.groupBy("meter_id").agg(F.max_by("properties", F.struct("flow_ts", "flow_id")).alias("_p"))
    start = parse_iso(run_property(F.col("_p"), "datasetMetadata.RAW.startDate"))
    end = parse_iso(run_property(F.col("_p"), "datasetMetadata.RAW.endDate"))
    usage = to_double(run_property(F.col("_p"), "datasetMetadata.RAW.usage"))
    days = F.bround((F.unix_micros(end) - F.unix_micros(start)) / 1e6 / 86400.0, 8)
    vendor = latest.select("meter_id", _ratio(usage * 365, days).alias("b"))
    d = billed.join(metered, "meter_id").join(vendor, "meter_id", "left")
    d = d.select(
        "meter_id", "r", "f", "b",
        _ratio(F.abs(F.col("f") - F.col("r")), F.col("r")).alias("f_vs_r"),
        _ratio(F.abs(F.col("f") - F.col("b")), F.col("f")).alias("f_vs_b"),
        _ratio(F.abs(F.col("b") - F.col("r")), F.col("r")).alias("b_vs_r"),
    ).filter(F.col("r").isNotNull() & F.col("f").isNotNull())
    return d.orderBy(F.col("f_vs_r").desc_nulls_last(), "meter_id").limit(top)
