"""Benchmark decontamination: a size-partitioned MinHash index of test items, searched by containment.

Test items are short and documents long, so a document's own MinHash signature
says nothing about one item inside it. The index therefore holds the items:
each item's signature is the smallest of its shingle hashes, and a document is a
candidate for an item if it holds any of them. Items are partitioned by size,
and each partition's signatures are long enough that an item of any size in it
with the wanted share of its shingles in a document cannot be missed.
Candidates are then verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import SPACE, lower_ascii, stored, word_count

# Signature entries up to which the index is sent to all executors (16 bytes each).
BROADCAST_ENTRIES = 1_000_000


def shingles(text: Column, n: int, short: Sequence[int] = ()) -> Column:
    """Array of hashes of each run of ``n`` words; a shorter text is one shingle, an empty one has none.

    For each length in ``short``, all under ``n``, the runs of so many words come too, as if they were texts.
    """
    found = F.filter(F.split(lower_ascii(text), SPACE + "+"), lambda w: w != "")
    # The words stand in a one-element array, so that they are split once and not for each shingle.
    none = F.array().cast("array<bigint>")

    def runs(w: Column) -> Column:
        whole = F.when(F.size(w) == 0, none).when(F.size(w) < n, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(w) - n), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(n)])))
        piece = lambda m: F.transform(F.sequence(F.lit(1), F.size(w) - m + 1), lambda i: F.xxhash64(F.array_join(F.slice(w, i, F.lit(m)), " ")))
        pieces = [F.when(F.size(w) < m, none).otherwise(piece(m)) for m in short]
        return F.concat(whole, *pieces) if pieces else whole

    return F.flatten(F.transform(F.array(found), runs))


def item_index(items: DataFrame, key: str, text: str, n: int, containment: float) -> tuple[DataFrame, DataFrame]:
    """Shingle sets of the items (item, size, shingles), and their signatures (item, size, h)."""
    sets = items.select(F.col(key).alias("item"), word_count(F.col(text)).alias("words"), F.array_distinct(shingles(F.col(text), n)).alias("shingles"))
    sets = stored(sets.withColumn("size", F.size("shingles")).where("size > 0").distinct(), "test-items")
    # Partition k has the sizes from 2^k to 2^(k+1) - 1. An item of its largest size may lack this
    # many shingles, so one entry more always leaves one that the document has.
    largest = F.pow(F.lit(2), F.floor(F.log2("size")) + 1) - 1
    length = F.floor(largest * (1 - containment) + 1e-9).cast("int") + 1
    return sets, sets.select("item", "size", F.explode(F.slice(F.sort_array("shingles"), F.lit(1), length)).alias("h"))


def find_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                      item_text: str = "text", n: int = 5, containment: float = 0.75) -> DataFrame:
    """Documents that contain at least ``containment`` of a test item's distinct ``n``-word shingles.

    Returns (key, item_key, ``shared``, ``size``), one row per document and item.
    Words are compared with A-Z in lower case. Items without words match
    nothing, and an item shorter than ``n`` words matches every document in which
    its words follow each other. Repeated documents or items count once by their key; null
    keys count as one key. Empty tables give an empty result, and other columns
    are ignored.
    """
    sets, signatures = item_index(items, item_key, item_text, n, containment)
    signatures = stored(signatures.select("h").distinct(), "test-signatures")
    short = sorted(r["words"] for r in sets.where(F.col("words") < n).select("words").distinct().collect())  # fewer than n
    full = sets.select("item", "size", F.explode("shingles").alias("h"))
    if signatures.count() <= BROADCAST_ENTRIES:
        signatures = F.broadcast(signatures)
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("t"))
    candidates = stored(rows.select("doc", F.explode(shingles(F.col("t"), n, short)).alias("h")).join(signatures, "h", "left_semi")
                        .select(F.col("doc").alias("candidate")).distinct(), "test-candidates")
    # Few documents are candidates; only their whole shingle sets are compared.
    shared = (rows.join(candidates, F.col("doc").eqNullSafe(F.col("candidate")), "left_semi")
              .select("doc", F.explode(F.array_distinct(shingles(F.col("t"), n, short))).alias("h")).distinct().join(full, "h"))
    return (shared.groupBy("doc", "item", "size").agg(F.count("*").alias("shared"))
            .where(F.col("shared") >= containment * F.col("size"))
            .select(F.col("doc").alias(key), F.col("item").alias(item_key), "shared", "size"))
