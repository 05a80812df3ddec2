"""Jaccard similarity join of word n-gram sets by adaptive multi-match prefixes.

Put all shingles in one order. Two sets that are similar enough share so many that
the first shingles of both, a little more than the share they may differ in, have
one in common; with prefixes that are k - 1 shingles longer they have k in common.
Longer prefixes cost more but leave fewer chance meetings, so sets begin with a
short prefix, and only those that would cost many comparisons get a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import connected_components, mixed, small_side, stored, text_rows
from wattline.llm.near_dedup import shingle_set

# By how much a prefix exceeds the shortest one, in percent of its set; the last level is the whole set.
LEVELS = (10, 35, 100)
# Shingles of sets that a task compares with as many others. A family with more is costly.
TILE_SHINGLES = 400_000


def least_overlap(n, percent: int):
    """Fewest shingles that a set of ``n`` shares with one that is similar enough."""
    return -(-percent * n // 100)


def matches(n, more: int, percent: int):
    """Shingles that the prefixes of two similar sets share if the smaller set has ``n``."""
    return np.minimum(1 + more * n // 100, least_overlap(n, percent))


def prefix_length(n, more: int, percent: int):
    """All shingles but the last ones that a similar set may still share once the wanted matches are found."""
    return n - least_overlap(n, percent) + matches(n, more, percent)


def set_mark(shingles: np.ndarray) -> bytes | None:
    """16 bytes that name a whole set: two sums over well-mixed hashes. None for an empty set."""
    return np.array([shingles.sum(), mixed(shingles ^ np.uint64(0x5555555555555555)).sum()], np.uint64).tobytes() if len(shingles) else None


def _signed(n: int, percent: int):
    """Size, name and shortest prefix of each text's set, with the matches that any similar set has in it."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, n) for _, t in text_rows([batch], 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_mark, sets), pa.binary()), *_prefixes(sets, LEVELS[0], percent)],
                ["doc", "n", "mark", "need", "prefix"])
    return run


def _prefixes(sets: list[np.ndarray], more: int, percent: int) -> tuple[pa.Array, pa.Array]:
    """Needed matches and prefix of each set. A similar set may be smaller, which lowers the number of matches."""
    return (pa.array([int(matches(least_overlap(len(s), percent), more, percent)) for s in sets], pa.int64()),
            pa.array([s[:prefix_length(len(s), more, percent)].view(np.int64) for s in sets], pa.list_(pa.int64())))


def _full_sets(n: int):
    """Full set of each wanted text (text, mark, id, family, cost); texts with another set than the marked one are left out."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {i: (len(s), family, cost, s.tobytes()) for text, mark, i, family, cost in text_rows([batch], 5) if set_mark(s := shingle_set(text, n)) == mark}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.int64()), *[pa.array([r[k] for r in rows.values()], pa.int64()) for k in range(3)],
                 pa.array([r[3] for r in rows.values()], pa.binary())], ["id", "n", "family", "cost", "shingles"])
    return run


def _lengthened(more: int, percent: int):
    """The same sets (id, n, family, shingles) with longer prefixes."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(s, np.uint64) for s in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *_prefixes(sets, more, percent)], ["id", "n", "family", "need", "prefix"])
    return run


def _families(sets: DataFrame) -> DataFrame:
    """Groups that hold all similar pairs of the sets (id, family, n, need, prefix): (id, family, n, cost).

    A set with fewer shared shingles in its prefix than it needs matches has no
    partner. Of the shared ones it posts the rarest, leaving out one less than
    it needs: two sets with enough matches then still share a posted one.
    """
    tokens = sets.select("id", "family", F.explode("prefix").alias("t")).select("id", F.xxhash64("family", "t").alias("t"))
    shared = tokens.groupBy("t").agg(F.count("*").alias("df")).where("df > 1")
    posted = (tokens.join(shared, "t").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "t"))).alias("ts"))  # at most a prefix
              .join(sets.select("id", "n", "need"), "id").where(F.size("ts") >= F.col("need")))
    posted = stored(posted.select("id", "n", F.explode(F.slice("ts", F.lit(1), F.size("ts") - F.col("need").cast("int") + 1)).alias("x")).select("id", "n", "x.t"), "join-postings")
    first = posted.groupBy("t").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("t", "first")
    found = connected_components(posted.join(first, "t").select(F.col("id").alias("a"), F.col("first").alias("b")), "join-families")
    found = found.join(posted.select("id", "n").distinct(), F.col("node") == F.col("id")).select("id", F.col("component").alias("family"), "n")
    return found.join(found.groupBy("family").agg(F.sum("n").alias("cost")), "family")


class Postings:
    """Which of some sorted sets hold a shingle."""

    def __init__(self, sets: list[np.ndarray]):
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(flat, kind="stable")
        self.flat, self.owner, self.size = flat[order], owner[order], len(sets)

    def shared(self, s: np.ndarray) -> np.ndarray:
        """Number of shingles that each set shares with ``s``."""
        low, high = np.searchsorted(self.flat, s, "left"), np.searchsorted(self.flat, s, "right")
        runs = high - low
        at = np.repeat(low - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
        return np.bincount(self.owner[at], minlength=self.size)


def linked_groups(left: list[np.ndarray], right: list[np.ndarray], percent: int, more: int = LEVELS[0]) -> np.ndarray:
    """Group number of each set of ``left`` and ``right``, joined by the links between both lists (within ``left`` if ``right`` is empty).

    Only pairs whose prefixes share enough are verified on the full sets, and
    sets that are in one group already need no further look.
    """
    every, start = left + right, len(left) if right else 0
    sizes = np.array([len(s) for s in every])
    asked, targets = matches(sizes, more, percent), slice(start, None)
    prefixes = [s[:k] for s, k in zip(every, prefix_length(sizes, more, percent))]
    short, whole = Postings(prefixes[targets]), None
    group = np.arange(len(every))
    for i, s in enumerate(left):
        apart = group[targets] != group[i]
        if not apart.any():
            continue
        likely = apart & (short.shared(prefixes[i]) >= np.minimum(asked[targets], asked[i]))
        if not likely.any():
            continue
        whole = whole or Postings(every[targets])
        both = whole.shared(s)
        links = start + np.flatnonzero(likely & (100 * both >= percent * (sizes[targets] + len(s) - both)))
        groups = np.unique(np.append(group[links], group[i]))
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return group


def _linked(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, side = np.asarray(table["id"]), np.asarray(table["side"])
        # A set may come more than once if keys repeat.
        order = np.unique(np.stack([side, ids]), axis=1, return_index=True)[1]
        ids, sets, ones = ids[order], [np.frombuffer(table["shingles"][i].as_buffer(), np.uint64) for i in order.tolist()], int((side[order] == 0).sum())
        group = linked_groups(sets[:ones], sets[ones:], percent) if ones else np.arange(len(ids))
        # A group becomes a star around its first member.
        far = group != np.arange(len(ids))
        return pa.table({"a": ids[far], "b": ids[group][far]})
    return run


def similarity_join(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 4, percent: int = 85) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``percent`` or more of their ``n``-word shingles.

    Words are compared with A-Z in lower case. Returns one row per input row: the
    key, ``n_shingles`` and ``component_id``, the smallest key reachable over
    links. A text of fewer than ``n`` words is one shingle; texts without words
    and null texts have none and are linked with nothing. Repeated keys and rows
    are judged each for itself, and rows without a key link others but lend no
    key. Other columns are ignored; an empty table gives an empty result.

    Equal sets are folded into one before any comparison. A family of more than
    ``TILE_SHINGLES`` shingles gets longer prefixes, which cut it into smaller
    ones; what stays large is compared tile by tile, each pair of tiles a task.
    """
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("t"))
    signed = stored(source.mapInArrow(_signed(n, percent), "doc long, n long, mark binary, need long, prefix array<long>"), "join-signatures")
    heads = signed.where("n > 0").groupBy("mark").agg(F.min("doc").alias("doc"), *[F.first(c).alias(c) for c in ("n", "need", "prefix")])
    heads = stored(heads.select("*", F.monotonically_increasing_id().alias("id"), F.lit(None).cast("long").alias("family")), "join-heads")
    members = _families(heads)

    # The sets with possible partners, from a text of each, found by its key.
    wanted = stored(members.join(heads.select("id", "mark", F.col("doc").alias("holder")), "id"), "join-wanted")
    texts = source.join(small_side(wanted), F.col("doc").eqNullSafe(F.col("holder"))).select("t", "mark", "id", "family", "cost")
    sets = stored(texts.mapInArrow(_full_sets(n), "id long, n long, family long, cost long, shingles binary"), "join-sets")
    for more in LEVELS[1:]:
        costly = sets.where(F.col("cost") > TILE_SHINGLES)
        if costly.isEmpty():
            break
        longer = costly.select("id", "n", "family", "shingles").dropDuplicates(["id"]).mapInArrow(
            _lengthened(more, percent), "id long, n long, family long, need long, prefix array<long>")
        found = _families(stored(longer, "join-prefixes")).select("id", "family", "cost")
        sets = stored(sets.where(F.col("cost") <= TILE_SHINGLES).unionByName(costly.drop("family", "cost").join(found, "id")), "join-sets")
    sets = sets.withColumn("tiles", F.ceil(F.col("cost") / TILE_SHINGLES).cast("long"))
    # Tile i meets every tile j >= i; side 0 is looked up in side 1, or in itself if i = j.
    own = F.pmod(F.xxhash64("id"), F.col("tiles"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda j: F.struct(
        F.least(own, j).alias("i"), F.greatest(own, j).alias("j"), F.when(own <= j, 0).otherwise(1).alias("side")))
    tiles = sets.select("id", "family", "shingles", F.explode(meets).alias("m")).select("id", "family", "shingles", "m.*")
    links = connected_components(tiles.groupBy("family", "i", "j").applyInArrow(_linked(percent), "a long, b long"), "join-links")

    # The smallest key of each class of sets, for every set that occurs.
    classes = heads.select("id", "mark", "doc").join(links, F.col("id") == F.col("node"), "left").select("mark", "doc", F.coalesce("component", "id").alias("class"))
    least = classes.groupBy("class").agg(F.min("doc").alias("component_id"))
    classes = stored(classes.join(least, "class").select("mark", "component_id"), "join-classes")
    return signed.join(classes, "mark", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
