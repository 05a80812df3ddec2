"""Words, hashes, stored intermediate tables and connected components, shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.session import read_table, run_dir, ship_code

# One character that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Rows that Spark hands to a Python worker at once; texts can be long, so few.
BATCH_ROWS = 512


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``, with the session ready for Python workers."""
    prepare(spark)
    return read_table(spark, folder, "documents")


def prepare(spark: SparkSession) -> None:
    """Keep Arrow batches small and make this package known to Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    ship_code()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then survive lost executors without repeating earlier ones,
    and the planner knows the table's size, so it broadcasts small tables only.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a few short columns that are sent to all executors at most, some 100 MB.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """A stored table as the side of a join: sent to all executors if it has few rows, so that the texts on
    the other side stay where they are; beyond ``BROADCAST_ROWS`` both sides are shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


_MULTIPLIER = 0x9E3779B97F4A7C15
# A random number for each byte of a word; 0 for white space.
_EXACT = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_EXACT[[9, 10, 11, 12, 13, 32]] = 0
# The same with A-Z as a-z.
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2^64."""
    base = np.array([_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)], np.uint64)
    up, down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.repeat(x, n - 1)])) for x in base)
    return up, down


# For most texts; longer ones get their own.
_UP, _DOWN = _powers(1 << 13)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def hashed_words(data: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in UTF-8 bytes, in order, and the places where they start."""
    value = (_FOLDED if fold_case else _EXACT)[data]
    inside = value != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(inside) and inside[0]:
        starts = np.concatenate([[0], starts])
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    # A word's hash is a polynomial in its bytes: summed in place, then moved to the text's start.
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else _powers(len(data))
    return mixed(np.add.reduceat(value * up[:len(data)], starts) * down[starts]), starts


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each word of a text in order; A-Z count as a-z, other letters keep their case."""
    return hashed_words(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8))[0]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its key as text, modulo ``folds``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """Smallest node reachable from each node of the undirected ``edges`` (a, b: long).

    Returns (node, component) for every node that has an edge. In each round a
    node hangs its larger neighbours, then itself, below the smallest node it
    knows; the rounds end when every node hangs below its component's root.
    Rounds grow with the logarithm of the longest path. Each round's edges are
    stored, so a lost executor costs one round.
    """
    a, b = F.col("a"), F.col("b")
    both = lambda e: e.select("a", "b").union(e.select(b.alias("a"), a.alias("b")))
    now, mark = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), job), None
    while True:
        # Large star: larger neighbours are hung below the smallest neighbour.
        around = both(now)
        root = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = around.where(b > a).join(root, "a").select(b.alias("a"), F.col("m").alias("b"))
        # Small star: a node and its smaller neighbours are hung below the smallest of them.
        large = large.where(a != b).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        now = stored(small.where(a != b).distinct(), job)
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return now.select(a.alias("node"), b.alias("component")).union(now.select(b, b)).distinct()


def text_rows(batches: Iterable, columns: int) -> Iterator[tuple]:
    """Rows of Arrow batches as Python tuples of the first ``columns`` columns."""
    for batch in batches:
        yield from zip(*(batch.column(i).to_pylist() for i in range(columns)))
