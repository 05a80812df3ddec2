"""Capacity and transmission tags of contract meters: report, audit, peaks.

A contract revision lists meters (``contract_items``); every meter carries an
effective-dated history of capacity (planning year 1 June – 31 May) and
transmission (calendar year) tags in MW (``capacity_tags``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAPACITY = "CAPACITY_TAG_OVRD"
TRANSMISSION = "TRANSMISSION_TAG_OVRD"
# Markets whose contracts carry capacity and transmission obligations.
TAG_MARKETS = ("PJM", "NEPOOL", "NYISO", "MISO")

REPORT_COLUMNS = [
    "customer_name", "customer_id", "account_name", "meter_id", "market", "contract_id", "revision",
    "start_date", "stop_date", "tag_type", "start_ts", "stop_ts", "tag", "source_type", "updated_ts",
]


def requested_items(items: DataFrame, requested: Iterable[tuple[str, int]] | None = None) -> DataFrame:
    """Contract items of the requested (contract_id, revision) pairs; all when None."""
    if requested is None:
        return items
    pairs = list(requested)
    if not pairs:
        return items.limit(0)
    cond = None
    for cid, rev in pairs:
        c = (F.col("contract_id") == cid) & (F.col("revision") == rev)
        cond = c if cond is None else cond | c
    return items.filter(cond)


def capacity_tag_report(items: DataFrame, tags: DataFrame,
                        requested: Iterable[tuple[str, int]] | None = None) -> DataFrame:
    """Every capacity and transmission tag held by the meters of the requested revisions.

    Distinct rows of the 15 report columns, ordered by customer, tag type,
    meter and tag start.  Re-issued tags stay as separate rows.
    """
    it = requested_items(items, requested).filter(F.col("market").isin(*TAG_MARKETS))
    tg = tags.filter(F.col("tag_type").isin(CAPACITY, TRANSMISSION))
    rep = it.join(tg, "meter_id", "inner").select(*REPORT_COLUMNS).distinct()
    return rep.orderBy("customer_name", "tag_type", "meter_id", "start_ts")


def write_report(report: DataFrame, out_dir: str, mode: str = "overwrite", version: str | None = None) -> str:
    """Write one CSV folder per contract revision under ``out_dir``.

    ``mode``: ``overwrite`` replaces the revisions present in this report only
    (dynamic partition overwrite), ``skip`` leaves revisions already written
    untouched, ``version`` writes below ``version=<version>`` so earlier
    versions stay.
    """
    parts = ["contract_id", "revision"]
    w = report.repartition(*parts).sortWithinPartitions("customer_name", "tag_type", "meter_id", "start_ts")
    if mode == "overwrite":
        spark = report.sparkSession
        prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            w.write.mode("overwrite").partitionBy(*parts).option("header", True).csv(out_dir)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    elif mode == "skip":
        spark = report.sparkSession
        try:
            done = spark.read.option("header", True).csv(out_dir).select("contract_id", "revision").distinct()
            done = done.withColumn("revision", F.col("revision").cast("int"))
            w = w.join(done, parts, "left_anti")
        except Exception as exc:  # nothing written yet
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        w.write.mode("append").partitionBy(*parts).option("header", True).csv(out_dir)
    elif mode == "version":
        if not version:
            raise ValueError("mode 'version' needs a version label")
        w.write.mode("errorifexists").partitionBy(*parts).option("header", True).csv(f"{out_dir}/version={version}")
    else:
        raise ValueError("mode must be overwrite, skip or version")
    return out_dir


def audit_tags(report: DataFrame) -> DataFrame:
    """Tag problems per contract meter and tag type, one row per true issue.

    missing start / missing stop: the tags do not reach the contract dates;
    estimated tag: any source_type 'E'; zero tag: any tag of 0; bad date: a
    capacity tag not running 1 June – 31 May, or a transmission tag not 1
    January – 31 December (UTC dates).
    """
    sd, ed = F.to_date("start_ts"), F.to_date("stop_ts")
    cap_bad = (F.col("tag_type") == CAPACITY) & (
        (F.month(sd) != 6) | (F.dayofmonth(sd) != 1) | (F.month(ed) != 5) | (F.dayofmonth(ed) != 31)
    )
    trn_bad = (F.col("tag_type") == TRANSMISSION) & (
        (F.month(sd) != 1) | (F.dayofmonth(sd) != 1) | (F.month(ed) != 12) | (F.dayofmonth(ed) != 31)
    )
    g = report.groupBy("contract_id", "revision", "meter_id", "tag_type").agg(
        (F.min(sd) > F.min("start_date")).alias("missing start"),
        (F.max(ed) < F.max("stop_date")).alias("missing stop"),
        F.coalesce(F.bool_or(F.col("source_type") == "E"), F.lit(False)).alias("estimated tag"),
        F.coalesce(F.bool_or(F.col("tag") == 0), F.lit(False)).alias("zero tag"),
        F.coalesce(F.bool_or(cap_bad | trn_bad), F.lit(False)).alias("bad date"),
    )
    issues = ["missing start", "missing stop", "estimated tag", "zero tag", "bad date"]
    long = g.unpivot(["contract_id", "revision", "meter_id", "tag_type"], issues, "issue", "hit")
    return long.filter(F.col("hit")).drop("hit")


def audit_issue_lists(audit: DataFrame) -> DataFrame:
    """The affected meters of each issue, sorted, with their number."""
    return (
        audit.groupBy("contract_id", "revision", "tag_type", "issue")
        .agg(F.sort_array(F.collect_set("meter_id")).alias("meters"))
        .withColumn("count", F.size("meters").cast("long"))
    )


def tag_gaps(tags: DataFrame) -> DataFrame:
    """Years between successive tag stops; flags broken tag histories.

    step = round(days between this and the previous stop / 365), 1 on the
    first row.  ``last_step_not_10y``: the last step is not 10.
    ``interior_gap``: a step other than the first and the last is not 1.
    """
    d = tags.select("meter_id", "tag_type", "start_ts", "stop_ts").distinct()
    w = Window.partitionBy("meter_id", "tag_type").orderBy("stop_ts", "start_ts")
    days = F.datediff(F.to_date("stop_ts"), F.to_date(F.lag("stop_ts").over(w)))
    d = d.withColumn("step", F.coalesce(F.bround(days / 365.0, 0).cast("int"), F.lit(1)))
    g = d.groupBy("meter_id", "tag_type").agg(
        F.sort_array(F.collect_list(F.struct("stop_ts", "start_ts", "step"))).alias("_rows")
    )
    steps = F.transform("_rows", lambda r: r["step"])
    g = g.withColumn("steps", steps)
    n = F.size("steps")
    inner = F.slice("steps", F.lit(2), F.greatest(n - 2, F.lit(0)))
    return g.select(
        "meter_id",
        "tag_type",
        "steps",
        (F.element_at("steps", -1) != 10).alias("last_step_not_10y"),
        F.when(n > 2, F.exists(inner, lambda s: s != 1)).otherwise(F.lit(False)).alias("interior_gap"),
    )


def tag_for_year(tags: DataFrame, year: int, tag_type: str = CAPACITY, non_null: bool = False) -> DataFrame:
    """Per meter, the tag of ``tag_type`` starting in UTC ``year``.

    Re-issued tags: greatest updated_ts wins, then the greater tag.
    """
    # A range on start_ts (not year(start_ts)) so the filter reaches the Parquet scan.
    lo, hi = F.lit(f"{year}-01-01 00:00:00").cast("timestamp"), F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp")
    t = tags.filter((F.col("tag_type") == tag_type) & (F.col("start_ts") >= lo) & (F.col("start_ts") < hi))
    if non_null:
        t = t.filter(F.col("tag").isNotNull())
    best = F.max_by("tag", F.struct(F.col("updated_ts"), F.col("tag")))
    return t.groupBy("meter_id").agg(best.alias("tag"))


def offer_summary(items: DataFrame, series: DataFrame, tags: DataFrame, year: int = 2023,
                  cp_ts: str = "2023-08-29 21:00:00", period: tuple[str, str] = ("2023-03-01", "2024-03-01"),
                  tag_type: str = CAPACITY) -> DataFrame:
    """Each contract meter's energy, peak and coincident-peak load against its tag.

    ``series`` holds one channel-1 read per (meter, ts).  mwh = Σ / 1000,
    peak = max, cp = the read at ``cp_ts`` (0 if absent), tag in kW; each
    rounded half-even to 3 places.  Differences are in percent of the tag.
    """
    meters = items.select("contract_id", "revision", "meter_id").distinct()
    lo, hi = F.lit(period[0]).cast("timestamp"), F.lit(period[1]).cast("timestamp")
    cp = F.lit(cp_ts).cast("timestamp")
    r = series.filter((F.col("ts") > lo) & (F.col("ts") <= hi) & F.col("value").isNotNull())
    r = r.join(meters.select("meter_id").distinct(), "meter_id", "left_semi")
    usage = r.groupBy("meter_id").agg(
        F.sum("value").alias("_sum"),
        F.max("value").alias("_peak"),
        F.coalesce(F.max(F.when(F.col("ts") == cp, F.col("value"))), F.lit(0.0)).alias("_cp"),
    )
    tag = tag_for_year(tags, year, tag_type).withColumn("_tag", F.col("tag") * 1000.0).drop("tag")
    d = meters.join(usage, "meter_id", "left").join(tag, "meter_id", "left")
    d = d.select(
        "contract_id",
        "revision",
        "meter_id",
        F.bround(F.col("_sum") / 1000.0, 3).alias("mwh"),
        F.bround("_peak", 3).alias("peak"),
        F.bround("_cp", 3).alias("cp"),
        F.bround("_tag", 3).alias("tag"),
    )
    t = F.col("tag")
    ok = t.isNotNull() & (t != 0)
    return d.withColumn("peak_diff", F.when(ok, 100.0 * (F.col("peak") - t) / t)).withColumn(
        "cp_diff", F.when(ok, 100.0 * (F.col("cp") - t) / t)
    )


def portfolio_totals(summary: DataFrame) -> DataFrame:
    """Per contract revision: summed energy, peaks, coincident peaks and tags."""
    return summary.groupBy("contract_id", "revision").agg(
        F.bround(F.sum("mwh"), 4).alias("mwh"),
        F.bround(F.sum("peak"), 4).alias("peak"),
        F.bround(F.sum("cp"), 4).alias("cp"),
        F.bround(F.sum("tag"), 4).alias("tag"),
        F.count(F.lit(1)).alias("meters"),
    )


def problem_meters(summary: DataFrame, min_cp: float = 10.0, min_diff: float = 20.0) -> DataFrame:
    """Meters with a material tag whose peak differs from it by more than ``min_diff`` percent."""
    pd_ = F.col("peak_diff")
    finite = pd_.isNotNull() & ~F.isnan(pd_) & (F.abs(pd_) != float("inf"))
    return summary.filter((F.col("tag") > min_cp) & finite & (F.abs(pd_) > min_diff))


def align_meters(items: DataFrame, series: DataFrame, fill: float | None = None) -> DataFrame:
    """All meters of each contract on the shared axis of their read times.

    The axis of a contract is the distinct ts of its meters' reads; a meter
    without a read at an axis ts gets ``fill``.
    """
    meters = items.select("contract_uid", "meter_id").distinct()
    reads = series.select("meter_id", "ts", "value")
    axis = meters.join(reads.select("meter_id", "ts"), "meter_id").select("contract_uid", "ts").distinct()
    grid = axis.join(meters, "contract_uid")
    out = grid.join(reads, ["meter_id", "ts"], "left")
    value = F.col("value") if fill is None else F.coalesce(F.col("value"), F.lit(float(fill)))
    return out.select("contract_uid", "meter_id", "ts", value.alias("value"))


def stage_tag_upload(tags: DataFrame, meters: DataFrame, year: int = 2024) -> DataFrame:
    """(meter key, tag) rows of next year's capacity tags for the tag table.

    The meter key is market_discocode_accountnumber from the latest metadata;
    meters lacking a piece are left out.  Two meters sharing a key keep the
    tag of the greater meter_id.
    """
    from wattline.operators.catalog import meter_key

    t = tag_for_year(tags, year, CAPACITY, non_null=True)
    k = meter_key(meters).filter(F.col("meter_key").isNotNull())
    j = t.join(k, "meter_id")
    return j.groupBy("meter_key").agg(F.max_by("tag", "meter_id").alias("tag"))
