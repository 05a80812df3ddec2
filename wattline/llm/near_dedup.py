"""MinHash near-duplicates with tensored banding.

A document's signature is cut into a few short bands. Table keys are pairs of
bands, so m bands give m(m-1)/2 tables for the hash functions of m: far fewer
minhashes than a table with hashes of its own would need. Rows that share a key
form families of possible copies; within a family every pair that is not yet
connected is compared on its full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import connected_components, mixed, small_side, stored, text_rows, word_hashes

# 18 bands of 3 hashes: a pair as similar as the limit of 0.75 shares two bands, and so a
# table key, with a chance of 0.9992.
BANDS, ROWS = 18, 3

# Shingles in a tile of a family; a task holds two tiles.
TILE_SHINGLES = 400_000

_ODD = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``n`` words; a shorter text is one shingle."""
    h = word_hashes(text)
    out = np.zeros(max(len(h) - n + 1, min(len(h), 1)), np.uint64)
    for i in range(min(n, len(h))):
        out += h[i:i + len(out)] * _ODD[i]
    out = np.sort(mixed(out))
    return out[np.concatenate([[True], out[1:] != out[:-1]])] if len(out) else out


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the MinHash signature."""
    low = np.full(len(_ODD), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[at:at + 2048] * _ODD[:, None]).min(1), out=low)
    return mixed((mixed(low).reshape(BANDS, ROWS) * _ODD[:ROWS]).sum(1))


def _mark(shingles: np.ndarray) -> bytes | None:
    """Two sums over well-mixed hashes that name a whole set; None for an empty one."""
    return np.array([shingles.sum(), mixed(shingles + _ODD[0]).sum()], np.uint64).tobytes() if len(shingles) else None


def _signatures(n: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts, marks, bands = [], [], [], []
            for key, text in text_rows([batch], 2):
                s = shingle_set(text, n)
                keys.append(key)
                counts.append(len(s))
                marks.append(_mark(s))
                bands.append(band_hashes(s).view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array(marks, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["doc", "n", "mark", "bands"])
    return run


def _sets(n: int):
    """Shingle sets of the texts (doc, family, tiles, mark, text) that have the marked set."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*r[:3], s.tobytes()) for r in text_rows([batch], 5) if _mark(s := shingle_set(r[4], n)) == r[3]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
                + [pa.array([r[3] for r in rows], pa.binary())], ["doc", "family", "tiles", "shingles"])
    return run


def linked_groups(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each set of ``left`` and ``right``, joined by the links between the two lists.

    Sets are linked if 100 * intersection >= percent * union. For each set, one
    count over the postings of its shingles gives its intersections with all
    others at once. Sets that are in one group already need no further look.
    """
    every = left + right
    sizes = np.array([len(s) for s in every])
    targets = np.arange(len(left) if right else 0, len(every))
    flat, owner = np.concatenate(right or left), np.repeat(targets, sizes[targets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    group = np.arange(len(every))
    for i, s in enumerate(left):
        if (group[targets] == group[i]).all():
            continue
        lo, hi = np.searchsorted(flat, s, "left"), np.searchsorted(flat, s, "right")
        runs = hi - lo
        at = np.repeat(lo - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        shared = np.bincount(owner[at], minlength=len(every))
        links = np.flatnonzero((shared > 0) & (100 * shared >= percent * (sizes + len(s) - shared)))
        groups = np.unique(np.append(group[links], group[i]))
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return group


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        docs, side = np.asarray(table["doc"]), np.asarray(table["side"])
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        order = np.argsort(side, kind="stable")
        docs, sets, ones = docs[order], [sets[i] for i in order], int((side == 0).sum())
        if ones == 0:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        group = linked_groups(sets[:ones], sets[ones:], percent)
        # A group becomes a star around its first member.
        heads = docs[group]
        far = heads != docs
        return pa.table({"a": docs[far], "b": heads[far]})
    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are compared with A-Z in lower case. Returns one row per input row: the
    key, ``n_shingles``, ``component_id`` (smallest key reachable over links) and
    ``kept`` (the key is its component's). A text of fewer than ``n`` words is
    one shingle; texts without words and null texts have none and are linked
    with nothing. Rows with a repeated key are judged each by its own text. Rows
    without a key link others but lend no key, and are kept only if their
    component has none. An empty table gives an empty result.

    Equal sets are folded into one before any comparison, so exact copies never
    meet in a task. A family of more than ``TILE_SHINGLES`` shingles is compared
    tile by tile, each pair of tiles a task of its own.
    """
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("t"))
    signed = stored(source.mapInArrow(_signatures(n), "doc long, n long, mark binary, bands array<long>"), "near-signatures")
    heads = signed.where("n > 0").groupBy("mark").agg(F.min("doc").alias("holder"), F.first("bands").alias("bands"), F.first("n").alias("n"))
    heads = stored(heads.withColumn("head", F.monotonically_increasing_id()), "near-heads")

    # A band that no other set shares can't be part of a shared pair of bands.
    bands = heads.select("head", F.posexplode("bands").alias("i", "h"))
    shared = bands.groupBy("i", "h").count().where("count > 1").select("i", "h")
    left = bands.join(shared, ["i", "h"]).groupBy("head").agg(F.sort_array(F.collect_list(F.xxhash64("i", "h"))).alias("hs"))  # at most BANDS
    pairs = F.flatten(F.transform("hs", lambda x, i: F.transform(F.slice("hs", i + 2, BANDS), lambda y: F.xxhash64(x, y))))
    tables = stored(left.where(F.size("hs") > 1).select("head", F.explode(pairs).alias("table")), "near-tables")
    firsts = tables.groupBy("table").agg(F.min("head").alias("first"), F.max("head").alias("last")).where("first < last").select("table", "first")
    families = connected_components(tables.join(firsts, "table").select(F.col("head").alias("a"), F.col("first").alias("b")), "near-families")

    known = families.join(heads.select("head", "n", "mark", "holder"), F.col("node") == F.col("head"))
    sizes = known.groupBy("component").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("tiles"))
    members = stored(known.join(sizes, "component").select("node", F.col("component").alias("family"), "tiles", "mark", "holder"), "near-members")
    # A text of each set, found by its key; other texts under that key are told apart by the mark.
    sets = source.join(small_side(members), F.col("doc").eqNullSafe(F.col("holder"))).select(F.col("node").alias("doc"), "family", "tiles", "mark", "t")
    sets = sets.mapInArrow(_sets(n), "doc long, family long, tiles long, shingles binary")
    # Tile i meets every tile j >= i; side 0 is looked up in side 1, or in itself if i = j.
    own = F.pmod(F.xxhash64("doc"), F.col("tiles"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda j: F.struct(
        F.least(own, j).alias("i"), F.greatest(own, j).alias("j"), F.when(own <= j, 0).otherwise(1).alias("side")))
    tiles = sets.select("doc", "family", "shingles", F.explode(meets).alias("m")).select("doc", "family", "shingles", "m.*")
    links = tiles.groupBy("family", "i", "j").applyInArrow(_compare(percent), "a long, b long")
    components = connected_components(links, "near-components")

    # The smallest key of each component, for every set that occurs.
    classes = heads.select("mark", "holder", "head").join(components, F.col("head") == F.col("node"), "left").withColumn("class", F.coalesce("component", "head"))
    least = classes.groupBy("class").agg(F.min("holder").alias("c"))
    classes = stored(classes.join(least, "class").select("mark", "c"), "near-classes")
    return signed.join(classes, "mark", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("c", "doc").alias("component_id"), F.col("doc").eqNullSafe(F.coalesce("c", "doc")).alias("kept"))
