"""User rules over meter series, and configured sequences of rules.

A *meter rule* is plain pandas code that sees one meter channel's ordered
series (and, when given, that meter's rows of a side table); Spark groups
the reads by meter and channel and runs the rule in ``applyInPandas`` (or
``cogroup`` with the side table), so a rule never sees another meter.

A *rule sequence* is a list of steps; each step reads a source column,
runs its rules (DataFrame functions returning ``result`` per read) and
merges them into a destination column, where a non-null result replaces
the source value.  The whole sequence is one lazy plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.session import ship_code

ship_code()

KEYS = ["meter_id", "channel"]
MeterRule = Callable[..., pd.DataFrame]


def apply_meter_rule(series: DataFrame, rule: MeterRule, schema: str, mask: Column | None = None,
                     side: DataFrame | None = None, **params) -> DataFrame:
    """Run ``rule(frame, side_frame, **params)`` on every meter channel's ordered series.

    ``frame`` holds the series sorted by ts with a boolean ``data_filter``
    column (``mask``, true everywhere when None); ``side_frame`` holds the
    meter's rows of ``side`` (empty frame when None).  ``schema`` is the
    rule's output schema.
    """
    d = series.withColumn("data_filter", F.coalesce(mask, F.lit(True)) if mask is not None else F.lit(True))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return rule(pdf.sort_values("ts").reset_index(drop=True), pd.DataFrame(), **params)

    if side is None:
        return d.groupBy(*KEYS).applyInPandas(run, schema)

    def run_side(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.drop(columns=["_meter", "_channel"])
        if left.empty:
            return rule(left, right, **params).iloc[0:0]
        return rule(left.sort_values("ts").reset_index(drop=True), right, **params)

    # Each channel gets the meter's side rows.
    channels = d.select(F.col("meter_id").alias("_meter"), F.col("channel").alias("_channel")).distinct()
    rows = side.select(*[F.col(c).alias(c) for c in side.columns]).join(channels, F.col("meter_id") == F.col("_meter"))
    return d.groupBy(*KEYS).cogroup(rows.groupBy("_meter", "_channel")).applyInPandas(run_side, schema)


def zero_read_rule(frame: pd.DataFrame, side: pd.DataFrame, margin: float = 0.01) -> pd.DataFrame:
    """Example meter rule: flag masked reads at or below ``margin``, noting the meter's zone."""
    if margin < 0:
        raise ValueError("margin must be >= 0")
    tz = side["timezone"].iloc[0] if not side.empty and "timezone" in side else None
    flagged = frame["data_filter"] & (frame["value"] <= margin)
    out = frame.loc[flagged.fillna(False), ["meter_id", "channel", "ts", "value"]].copy()
    out["timezone"] = tz if tz is not None else "UTC"
    return out


ZERO_RULE_SCHEMA = "meter_id string, channel string, ts timestamp, value double, timezone string"


@dataclass
class Step:
    """One step of a rule sequence: rules applied to ``source``, merged into ``destination``.

    Rules ``in_place`` return every row of their input, with all its columns and
    ``result``. They are merged without a join, so the series stay in their tasks.
    """

    source: str
    destination: str
    rules: Sequence[Callable[[DataFrame, str], DataFrame]] = field(default_factory=list)
    in_place: bool = False


def apply_rule_sequence(series: DataFrame, steps: Sequence[Step], keys: Sequence[str] = ("meter_id", "channel"),
                        ) -> DataFrame:
    """Fold the steps over the series; each rule returns (keys, ts, result).

    Rules run in order within a step, each on the destination as merged so
    far; a rule may add rows (a forecast), which join the series by a full
    outer join on keys and ts.
    """
    keys = list(keys)
    d = series
    for step in steps:
        d = d.withColumn(step.destination, F.col(step.source))
        for rule in step.rules:
            res = rule(d, step.destination)
            if step.in_place:
                d = res.select(*d.columns, F.col("result").alias("_result"))
            else:
                d = d.join(res.select(*keys, "ts", F.col("result").alias("_result")), [*keys, "ts"], "full_outer")
            d = d.withColumn(step.destination, F.coalesce(F.col("_result"), F.col(step.destination))).drop("_result")
    return d
