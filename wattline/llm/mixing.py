"""Mix sources to target weights: exact block quotas are dealt to output shards down a splitting tree.

Each source's documents fall into blocks of about equal size, in random order.
A source's share of the mix is a number of blocks, drawn in whole passes over
the source and a part of one more pass. A binary tree over the output shards
then splits these quotas: at each node every block goes left with the chance
that is left for it, which draws from the multivariate hypergeometric
distribution exactly. So shards are alike in composition, the quotas hold
exactly, and no block is drawn twice in a pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.common import stored, word_count

# Sends each block of a node left or right, source by source. State: blocks the
# left side still takes (l), blocks still to be dealt (n), quotas of the left side (q).
SPLIT = """
aggregate(transform(quotas, (k, j) -> struct(k, j)), struct(go AS l, total AS n, cast(array() AS array<bigint>) AS q),
  (s, x) -> aggregate(
    array(if(x.k = 0, struct(s.l AS l, s.n AS n, 0L AS took),
      aggregate(sequence(1L, greatest(x.k, 1L)), struct(s.l AS l, s.n AS n, 0L AS took),
        (d, i) -> if((xxhash64({seed}, depth, node, x.j, i) & 9007199254740991L) / 9007199254740992D * d.n < d.l,
                     struct(d.l - 1 AS l, d.n - 1 AS n, d.took + 1 AS took),
                     struct(d.l AS l, d.n - 1 AS n, d.took AS took))))),
    s, (z, r) -> struct(r.l AS l, r.n AS n, concat(s.q, array(r.took)) AS q)),
  s -> s.q)
"""


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per source (``s``, ``words``). Sources in the order of
    their code points, null last, take the ``weights`` in turn and share the
    total. A target stops at ``most`` times its source's size; what is above
    goes to the others by weight until none is above. Sources are few against
    documents, so one task orders them.
    """
    rank = F.row_number().over(Window.orderBy(F.col("s").isNull(), F.encode("s", "UTF-8"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    # In the order in which sources reach their limit, the first k are limited if the
    # level that the others would then share lies above their own.
    limit, level = F.col("words") * most, F.col("words") * most / F.col("weight")
    before = Window.orderBy("level", F.col("s").isNull(), "s").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("level", F.col("s").isNull(), "s").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.orderBy("level", F.col("s").isNull(), "s").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (sizes.withColumn("weight", weight).withColumn("level", level)
            .withColumn("share", (F.sum("words").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after))
            .withColumn("open", F.col("share") <= F.col("level")))
    # The first source below its limit sets the level for all after it, also for those that tie with it.
    shared = F.first(F.when(F.col("open"), F.col("share")), ignorenulls=True).over(every)
    return rows.select("s", "words", F.when(F.col("open"), F.col("weight") * shared).otherwise(limit.cast("double")).alias("target"))


def _shard_of_draws(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal the ``draws`` (s, block, pass) to ``shards``; returns them with ``shard``."""
    w = Window.partitionBy("s").orderBy(F.xxhash64(F.lit(seed), "s", "block", "pass"), "block", "pass")
    draws = stored(draws.withColumn("at", F.row_number().over(w)), "mix-draws")
    quotas = draws.groupBy("s").count()
    # One row holds the quotas of all sources; shard 0 of `shards` is the root's first leaf.
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct(F.col("s").isNull().alias("last"), "s", "count"))).alias("x")).select(
        F.col("x.s").alias("sources"), F.col("x.count").alias("quotas"), F.lit(0).alias("depth"), F.lit(0).alias("node"), F.lit(shards).alias("width"))
    for depth in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, k: a + k)
        left = F.floor(F.col("width") / 2).cast("int")
        # A node's blocks go to its sides in proportion to their shards.
        split = nodes.withColumn("total", total).withColumn("go", F.round(F.col("total") * left / F.col("width")).cast("long"))
        split = split.withColumn("gone", F.expr(SPLIT.format(seed=seed)))
        nodes = split.select("sources", F.lit(depth + 1).alias("depth"), F.explode(F.array(
            F.struct(F.col("gone").alias("quotas"), F.col("node"), left.alias("width")),
            F.struct(F.zip_with("quotas", "gone", lambda k, g: k - g).alias("quotas"), (F.col("node") + left).alias("node"), (F.col("width") - left).alias("width"))
        )).alias("x")).select("sources", "x.quotas", "depth", "x.node", "x.width").where("width > 0")
        if depth % 4 == 3:
            nodes = stored(nodes, "mix-tree")
    dealt = nodes.select(F.col("node").alias("shard"), F.explode(F.arrays_zip("sources", "quotas")).alias("x")).select("shard", "x.sources", "x.quotas")
    upto = F.sum("quotas").over(Window.partitionBy("sources").orderBy("shard"))
    places = (dealt.withColumn("upto", upto).where("quotas > 0")
              .select("shard", F.col("sources").alias("src"), F.explode(F.sequence(F.col("upto") - F.col("quotas") + 1, "upto")).alias("place")))
    return draws.join(places, F.col("s").eqNullSafe(F.col("src")) & (F.col("at") == F.col("place"))).select("s", "block", "pass", "shard")


def plan_mixture(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                 weights: tuple[float, ...] = (5, 2, 1), most: int = 3, block_words: int = 1 << 18,
                 blocks_per_shard: int = 16, seed: int = 17) -> DataFrame:
    """Decide how often, and into which output shards, each document goes.

    Returns the input rows with ``_mix``: ``size`` (words), ``source_size``,
    ``target`` (see :func:`source_targets`), ``shards`` (one entry for each time
    the document is taken, at most ``most``) and ``at`` (its place in a shard).

    Words taken from a source differ from its target by less than one document.
    The draw depends only on keys, texts and ``seed``, so reruns agree. Null
    texts have size 0 and the null source is a source of its own. Repeated rows
    are taken each for itself. An empty table gives an empty result. All input
    columns stay, whatever their names; only ``_mix`` is reserved.

    ``block_words`` sets the blocks; the tree's root deals all of them in one
    task, so keep the corpus below some ten million blocks.
    """
    size = word_count(F.col(text))
    mark = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    sized = stored(docs.select(F.col(source).cast("string").alias("s"), size.alias("size"), mark.alias("h")), "mix-sizes")
    sources = stored(source_targets(sized.groupBy("s").agg(F.sum("size").alias("words")), weights, most)
                     .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("words") / block_words)).cast("long"))
                     .withColumn("passes", F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words") + 1e-9)).otherwise(0).cast("int"))
                     .withColumn("rest", F.col("target") - F.col("passes") * F.col("words")), "mix-sources")

    def in_block(rows: DataFrame, s: Column, h: Column) -> DataFrame:
        known = sources.select(F.struct("s", "words", "target", "blocks", "passes", "rest").alias("_source"))
        return rows.join(known, s.eqNullSafe(F.col("_source.s"))).withColumn("_block", F.pmod(h, F.col("_source.blocks")))

    # The part pass takes blocks in random order until the rest of the target is reached.
    blocks = in_block(sized, F.col("s"), F.col("h")).groupBy("s", F.col("_block").alias("block"), F.col("_source.passes").alias("passes"), F.col("_source.rest").alias("rest")).agg(F.sum("size").alias("words"))
    order = Window.partitionBy("s").orderBy(F.xxhash64(F.lit(seed + 1), "s", "block"), "block")
    blocks = stored(blocks.withColumn("start", F.sum("words").over(order) - F.col("words"))
                    .withColumn("part", F.col("start") < F.col("rest")), "mix-blocks")
    # In the block where the rest ends, documents are taken in the order of their hashes up to the nearest one.
    cut = blocks.where(F.col("part") & (F.col("start") + F.col("words") > F.col("rest"))).select(
        F.col("s").alias("cs"), F.col("block").alias("cb"), (F.col("rest") - F.col("start")).alias("left"))
    last = (in_block(sized, F.col("s"), F.col("h")).join(cut, F.col("s").eqNullSafe(F.col("cs")) & (F.col("_block") == F.col("cb")))
            .groupBy("s", "_block", "left", "h").agg(F.sum("size").alias("size"))
            .withColumn("upto", F.sum("size").over(Window.partitionBy("s", "_block").orderBy("h")))
            .where(F.col("upto") - F.col("size") / 2 <= F.col("left"))
            .groupBy("s", "_block").agg(F.max("h").alias("to")))

    draws = blocks.select("s", "block", F.explode(F.sequence(F.lit(1), F.col("passes") + 1)).alias("pass"), "passes", "part")
    draws = stored(draws.where((F.col("pass") <= F.col("passes")) | F.col("part")).select("s", "block", "pass"), "mix-passes")
    shards = max(1, math.ceil(draws.count() / blocks_per_shard))
    dealt = (_shard_of_draws(draws, shards, seed).groupBy("s", "block")
             .agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("draws")))  # at most most + 1 entries
    dealt = stored(dealt.alias("d").join(last.alias("l"), F.col("d.s").eqNullSafe(F.col("l.s")) & (F.col("d.block") == F.col("l._block")), "left")
                   .join(cut, F.col("d.s").eqNullSafe(F.col("cs")) & (F.col("d.block") == F.col("cb")), "left")
                   .select(F.struct("d.s", "d.block", "draws", "to", F.col("cb").isNotNull().alias("cut")).alias("_dealt")), "mix-shards")

    # The input row travels as one column, so that its names can't clash with those used here.
    rows = docs.select(F.struct("*").alias("_row"), F.col(source).cast("string").alias("_s"), mark.alias("_h"), size.alias("_size"))
    rows = in_block(rows, F.col("_s"), F.col("_h"))
    rows = rows.join(dealt, F.col("_source.s").eqNullSafe(F.col("_dealt.s")) & (F.col("_block") == F.col("_dealt.block")), "left")
    beyond = F.coalesce(F.col("_dealt.cut"), F.lit(False)) & ~F.coalesce(F.col("_h") <= F.col("_dealt.to"), F.lit(False))
    taken = F.filter(F.coalesce("_dealt.draws", F.expr("cast(array() as array<struct<pass:int,shard:int>>)")),
                     lambda d: ~beyond | (d["pass"] <= F.col("_source.passes")))
    mix = F.struct(F.col("_size").alias("size"), F.col("_source.words").alias("source_size"), F.col("_source.target").alias("target"),
                   F.transform(taken, lambda d: d["shard"]).alias("shards"), F.xxhash64(F.lit(seed + 2), "_h").alias("at"))
    return rows.select("_row", mix.alias("_mix")).select("_row.*", "_mix")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: input columns, one row for each time a document is taken, by shard and shuffled within it."""
    drawn = plan_mixture(docs, **options).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("_mix.at").alias("at"), F.explode("_mix.shards").alias("shard"))
    return drawn.repartition("shard").sortWithinPartitions("shard", F.xxhash64("shard", "at")).select("row.*")
