"""How quality filters overlap: what each one removes at its place in every possible order.

A document falls out at the first step whose filter it fails. With its failures
as a row of a mask matrix (0 for a failed filter, infinite for a passed one) and
each order's positions as a row of another matrix, that step is the minimum over
the filters of the sum of both: a product of the two matrices in which adding
takes the place of multiplying, and the minimum that of summing. Documents enter
only as counts per combination of failures, so the orders cost nothing per document.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import SPACE
from wattline.session import ship_code

# Filters of web text by the letters under which they are reported.
TEXT_FILTERS = "ABCD"
COPY_FILTER = "E"


def failed_text_filters(text: Column) -> dict[str, Column]:
    """Whether a text is short (A: under 50 words), repetitive (B: under 65 % distinct words), loud (C: over 5 %
    capitals) or holds code signs (D). Null counts as empty."""
    t = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(t, SPACE + "+"), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(t, F.lit("[A-Z]")) > 5 * F.length(t),
        "D": t.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, failed: Mapping[str, Column], marks: DataFrame, key: str = "doc_id", text: str = "text",
                   part: str = "source") -> DataFrame:
    """Number of documents for each part and combination of failed filters.

    ``failed`` maps filters to conditions on the columns of ``docs``. One more
    filter comes last: of the documents with the same text, all but the one with
    the smallest key fail it, whatever else they fail. Rows repeated as a whole
    count as copies too, and rows without a key as those with the largest.
    ``marks`` has flags (0 or 1) by key; its columns are carried as counts of the
    documents that have them set.

    Returns (part, fails: array<boolean>, n, one count for each mark). A null part
    counts as an empty one.
    """
    flags = [c for c in marks.columns if c != key]
    marks = marks.groupBy(F.col(key).alias("k")).agg(*[F.max(F.coalesce((F.col(c) == 1).cast("int"), F.lit(0))).alias(f"m_{c}") for c in flags])
    rows = docs.select(F.col(key).alias("k"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.array(*[F.coalesce(c, F.lit(False)) for c in failed.values()]).alias("f"),
                       F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("h"))
    # Copies are alike in all but key, part and marks, so they meet as a few counts and never as rows.
    alike = ["part", "f", *[f"m_{c}" for c in flags]]
    groups = rows.join(marks, "k", "left").fillna(0, [f"m_{c}" for c in flags]).groupBy("h", *alike).agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("k").isNull().alias("none"), "k")).alias("first"))
    # One row for each text: its groups, at most as many as there are parts and marks.
    texts = groups.groupBy("h").agg(F.min(F.struct("first", *alike)).alias("stays"))
    texts = texts.select("stays.*").select(*alike, F.lit(False).alias("copy"), F.lit(1).alias("n"))
    every = groups.groupBy(*alike).agg(F.sum("n").alias("n")).select(*alike, F.lit(True).alias("copy"), "n")
    # All rows fail the copy filter but one for each text.
    both = texts.unionByName(every).unionByName(texts.select(*alike, F.lit(True).alias("copy"), (-F.col("n")).alias("n")))
    return both.groupBy("part", F.concat("f", F.array("copy")).alias("fails")).agg(
        F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(f"m_{c}")).alias(c) for c in flags]).where("n > 0")


def removal_steps(fails: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Step (from 1) at which each row of ``fails`` falls out in each order; filters + 1 if it never does."""
    passed = np.where(fails, 0, fails.shape[1] + 1)
    return np.minimum((passed[:, None, :] + places[None]).min(2), fails.shape[1] + 1)


def _audit(names: str, flags: list[str]):
    orders = np.array(list(permutations(range(len(names)))))
    places = np.argsort(orders, 1) + 1  # where each filter stands in each order

    def run(table: pa.Table) -> pa.Table:
        fails = np.array(table["fails"].to_pylist(), bool)
        weights = {c: np.asarray(table[c]).astype(np.int64) for c in ("n", *flags)}
        steps = removal_steps(fails, places)

        def scattered(weight: np.ndarray) -> np.ndarray:
            out = np.zeros((len(orders), len(names) + 2), np.int64)
            np.add.at(out, (np.arange(len(orders))[None], steps), weight[:, None])
            return out[:, 1:-1]

        removed = scattered(weights["n"])
        # A failing document that is gone before the filter's own step.
        late = fails[:, None, :] & (steps[:, :, None] < places[None])
        redundant = np.take_along_axis((late * weights["n"][:, None, None]).sum(0), orders, 1)
        alone = np.array([weights["n"][fails[:, i] & (fails.sum(1) == 1)].sum() for i in range(len(names))])
        shares = np.take_along_axis(removed, places - 1, 1).sum(0)
        columns = {
            "part": np.repeat(table["part"][0].as_py(), removed.size).astype(object),
            "filter_order": np.repeat(["".join(names[i] for i in o) for o in orders], len(names)).astype(object),
            "step": np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)),
            "kept": (weights["n"].sum() - removed.cumsum(1)).ravel(), "removed": removed.ravel(), "redundant": redundant.ravel(),
            "unique_fails": alone[orders].ravel(), **{f"{c}_lost": scattered(weights[c]).ravel() for c in flags}, "shapley": shares[orders].ravel()}
        return pa.table({k: pa.array(v) for k, v in columns.items()})
    return run


def audit_filters(counts: DataFrame, names: str) -> DataFrame:
    """What each filter does at each step of every order of the filters, for each part.

    ``counts`` comes from :func:`failure_counts`, ``names`` has a letter for each
    filter. Returns one row per part, order and step: documents ``kept`` after the
    step, ``removed`` in it, ``redundant`` (failing its filter but removed before),
    ``unique_fails`` (failing its filter only), those removed with each mark
    (``.._lost``) and ``shapley`` (removed by its filter, summed over all orders).
    An empty table gives an empty result.
    """
    ship_code()
    flags = [c for c in counts.columns if c not in ("part", "fails", "n")]
    kinds = ["kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in flags], "shapley"]
    # A part has a row for each combination of failures at most.
    return counts.groupBy("part").applyInArrow(_audit(names, flags), "part string, filter_order string, step int, " + ", ".join(f"{k} long" for k in kinds))
