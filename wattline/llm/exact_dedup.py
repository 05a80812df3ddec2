"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import SPACE, stored


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; null becomes the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", " ")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", prefix: int = 256, digest: str | None = None) -> DataFrame:
    """Group rows whose texts are equal but for the amount of white space.

    Rows are compared by length first. Only where a length repeats does the hash
    of the first ``prefix`` characters count, and only where both repeat is the
    whole text hashed (SHA-256), so most of a varied corpus is never hashed in full.

    Returns one row per input row: the key, ``keep_id`` (smallest key of the
    group), ``group_size`` and ``kept``; with ``digest``, also a column of that name
    with the SHA-256 of the row's text in normal white space. Null texts equal empty ones. A repeated
    row counts as a copy of itself and is kept under the same key. Rows without a
    key are grouped too but are never the one that stays, unless all lack one.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("k"), normalised(F.col(text)).alias("t"))
    measured = rows.select("k", F.length("t").alias("n"), F.xxhash64(F.substring("t", 1, prefix)).alias("p"), "t")

    lengths = measured.groupBy("n").count().where("count > 1").select("n")
    starts = stored(measured.select("n", "p").join(lengths, "n").groupBy("n", "p").count().where("count > 1")
                    .select("n", "p", F.lit(True).alias("again")), "exact-starts")
    # Rows whose beginning repeats get the hash of their whole text, the others none.
    refined = stored(measured.join(starts, ["n", "p"], "left")
                     .select("k", F.when(F.col("again"), F.unhex(F.sha2("t", 256))).alias("h"),
                             *([F.sha2("t", 256).alias("d")] if digest else [])), "exact-hashes")

    groups = refined.where("h is not null").groupBy("h").agg(F.min("k").alias("keep"), F.count("*").alias("size"))
    return refined.join(groups.where("size > 1"), "h", "left").select(
        F.col("k").alias(key),
        F.when(F.col("size") > 1, F.col("keep")).otherwise(F.col("k")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | F.col("k").eqNullSafe(F.col("keep"))).alias("kept"),
        *([F.col("d").alias(digest)] if digest else []),
    )
