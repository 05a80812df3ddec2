"""Rule jobs: a user rule per meter with a side table, and a configured rule sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import forecast as FC
from wattline.operators import rules as R
from wattline.operators import series as S
from wattline.operators import validation as V
from wattline.plans.inputs import energy_series, table


def apply_meter_rule(spark: SparkSession, folder: str, margin: float = 0.01) -> DataFrame:
    """The zero-read rule as user code, masked to non-null reads, with each meter's zone as side table."""
    reads = energy_series(spark, folder).select("meter_id", "channel", "ts", "value")
    side = table(spark, folder, "meters").select("meter_id", "timezone")
    return R.apply_meter_rule(reads, R.zero_read_rule, R.ZERO_RULE_SCHEMA, mask=F.col("value").isNotNull(),
                              side=side, margin=margin)


def _repair_bad(d: DataFrame, col: str) -> DataFrame:
    """Cleansing: interpolate negative, rollover and missing reads."""
    bad = F.col(col).isNull() | (F.col(col) < 0) | (F.col(col) >= 999999)
    return S.interpolate(d, col, ~bad, "result").withColumn("result", F.when(bad, F.col("result")))


def _repair_spikes(d: DataFrame, col: str) -> DataFrame:
    """Validation: interpolate reads outside the detrended rolling band."""
    x = d.withColumnRenamed("value", "_value").withColumn("value", F.col(col))
    flagged = V.rolling_spike_dip(x).withColumn("_bad", F.col("spike") | F.col("dip"))
    r = S.interpolate(flagged, "value", ~F.col("_bad"), "result").withColumn("result", F.when(F.col("_bad"), F.col("result")))
    return r.drop("value").withColumnRenamed("_value", "value")


def _seasonal(d: DataFrame, col: str) -> DataFrame:
    """Forecast: one 364-day block of seasonal means after the last read."""
    x = d.select("meter_id", "channel", "ts", F.col(col).alias("lin"))
    f = FC.seasonal_mean_forecast(x, years=0).filter(~F.col("is_history"))
    return f.select("meter_id", "channel", "ts", F.col("value").alias("result"))


DEFAULT_SEQUENCE = [
    R.Step("value", "cleansed", [_repair_bad], in_place=True),
    R.Step("cleansed", "validated", [_repair_spikes], in_place=True),
    R.Step("validated", "forecast", [_seasonal]),
]


def apply_rule_sequence(spark: SparkSession, folder: str) -> DataFrame:
    reads = energy_series(spark, folder).select("meter_id", "channel", "ts", "value")
    return R.apply_rule_sequence(reads, DEFAULT_SEQUENCE)
