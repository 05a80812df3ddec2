"""Brown class-based bigram language model.

Exchange clustering puts words into classes. The probability of a text is that of
its sequence of classes, each given the one before, times that of each word in its
class. The most frequent words are clustered first, beside groups of the others
with equal endings. Then every other word of the training texts moves to the class
that its own neighbours speak for, however large the vocabulary is. Only words that
training didn't see take the class of their ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import hashed_words, stored

# Words clustered first, endings of the others, and classes; the last class is the end of a text.
OWN_WORDS, ENDINGS, CLASSES = 8192, 2048, 64
UNITS = OWN_WORDS + ENDINGS + 1
END = UNITS - 1

# Counts and classes of so many frequent words go to every task; the others are joined.
LOCAL_WORDS = 1 << 17
# In texts, a frequent word is its rank, another one its ending after all ranks.
END_ID = LOCAL_WORDS + ENDINGS

# Words that a task counts before it passes the counts on.
BUFFER = 1 << 22
# The same for words with their neighbours.
CONTEXT_BUFFER = 1 << 20


class Lexicon(NamedTuple):
    words: np.ndarray    # hashes of the frequent words, ascending
    counts: np.ndarray
    ranks: np.ndarray    # the rank of each by its count


def _text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def words_and_endings(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the unit of its ending (its last three bytes)."""
    data = _text_bytes(text)
    words, starts = hashed_words(data)
    if not len(words):
        return words, np.zeros(0, np.int64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.flatnonzero(np.append(~space[:-1] & space[1:], ~space[-1]))
    low = np.concatenate([np.zeros(2, np.int64), data | np.where((data >= 65) & (data <= 90), 32, 0)])
    letters = [low[ends + 2], np.where(ends - 1 >= starts, low[ends + 1], 0), np.where(ends - 2 >= starts, low[ends], 0)]
    h = (letters[0] * 0x9E3779B1 + letters[1] * 0x85EBCA6B + letters[2] * 0xC2B2AE35) & 0xFFFFFFFF
    return words, OWN_WORDS + (h >> 7) % ENDINGS


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """Count of every word (``word``: hash, ``ending``: unit, ``n``) over all rows of ``docs``."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            words, endings = (np.concatenate(x) for x in zip(*held))
            words, first, n = np.unique(words, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[first]), pa.array(n)], ["word", "ending", "n"])

        for batch in batches:
            for t in batch.column(0).to_pylist():
                held.append(words_and_endings(t))
                size += len(held[-1][0])
                if size >= BUFFER:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return docs.select(text).mapInArrow(run, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def code_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each text as ``ids`` (its end too), with the log counts of its frequent words and the hashes of the others."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, logs, known, rare = [], [], [], []
            for t in batch.column(2).to_pylist():
                words, unit = words_and_endings(t)
                at = np.minimum(np.searchsorted(lexicon.words, words), max(len(lexicon.words) - 1, 0))
                found = lexicon.words[at] == words if len(lexicon.words) else np.zeros(len(words), bool)
                at = at[found]
                unit += LOCAL_WORDS - OWN_WORDS
                unit[found] = lexicon.ranks[at]
                ids.append(np.append(unit, END_ID).astype(np.int32))
                logs.append(float(np.log10(lexicon.counts[at] + 0.5).sum()))
                known.append(len(at))
                rare.append(words[~found].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int32())), pa.array(logs, pa.float64()),
                                              pa.array(known, pa.int64()), pa.array(rare, pa.list_(pa.int64()))], ["key", "learn", "ids", "log_counts", "known", "rare"])

    kind = docs.schema["key"].dataType.simpleString()
    coded = docs.mapInArrow(run, f"key {kind}, learn boolean, ids array<int>, log_counts double, known long, rare array<long>")
    return coded.withColumn("row", F.monotonically_increasing_id())


def class_contexts(coded: DataFrame, unit_of: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each unit stands before (0) and after (1) each class: 2 x units x classes, over all learned texts."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * UNITS * CLASSES, np.int64)
        for batch in batches:
            units = unit_of[np.asarray(batch.column(0).flatten())].astype(np.int64)
            # Texts follow one another: the end of one is the start of the next.
            kind = classes[units]
            before = np.concatenate([[END], units[:-1]])
            total += np.bincount(np.concatenate([before * CLASSES + kind, (UNITS + units) * CLASSES + classes[before]]), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    # Tables of one fixed size are added up in a tree; the driver gets one.
    tables = coded.where("learn").select("ids").mapInArrow(run, "total binary")
    total = tables.rdd.map(lambda r: np.frombuffer(r[0], np.int64)).treeReduce(lambda a, b: a + b, depth=3) if tables.rdd.getNumPartitions() else np.zeros(2 * UNITS * CLASSES, np.int64)
    return total.reshape(2, UNITS, CLASSES)


def class_gains(pairs: np.ndarray) -> np.ndarray:
    """What each pair of classes tells, against independent classes; a rare pair counts as independent."""
    return np.log((pairs + 1) / (pairs.sum(1)[:, None] * pairs.sum(0) / max(pairs.sum(), 1) + 1))


def exchange(classes: np.ndarray, contexts: np.ndarray, block: int = 128) -> np.ndarray:
    """Move each unit to the class that explains its contexts best; the most frequent units move first.

    The gain is that in mutual information between neighbouring classes. The
    counts of the classes are brought up to date after each block of units.
    """
    classes, (after, before) = classes.copy(), contexts.astype(np.float64)
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs, classes, after)
    order = np.argsort(-after.sum(1), kind="stable")
    order = order[(order != END) & (after.sum(1)[order] > 0)]
    for i in range(0, len(order), block):
        units = order[i:i + block]
        gain = class_gains(pairs)
        best = (after[units] @ gain.T + before[units] @ gain)[:, :-1].argmax(1)
        np.subtract.at(pairs, classes[units], after[units])
        np.subtract.at(pairs.T, classes[units], before[units])
        np.add.at(pairs, best, after[units])
        np.add.at(pairs.T, best, before[units])
        np.maximum(pairs, 0, out=pairs)
        classes[units] = best
    return classes


def place_words(coded: DataFrame, hashes: np.ndarray, kinds: np.ndarray, gain: np.ndarray) -> DataFrame:
    """The class of every learned word that isn't among the first ``OWN_WORDS``: word, rank (-1 beyond ``LOCAL_WORDS``), n, class.

    hashes: of the words by rank; kinds: the present class of each id. A word's
    neighbours are counted by class over all texts.
    """
    def count(batches) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            words, ranks, after, before = (np.concatenate(x) for x in zip(*held))
            words, first, at = np.unique(words, return_index=True, return_inverse=True)
            slots, n = np.unique(np.concatenate([at * 2 * CLASSES + after, (at * 2 + 1) * CLASSES + before]), return_counts=True)
            starts = np.searchsorted(slots, np.arange(len(words) + 1) * 2 * CLASSES)
            contexts = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(n * 2 * CLASSES + slots % (2 * CLASSES)))
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(ranks[first], pa.int32()), contexts], ["word", "rank", "contexts"])

        for batch in batches:
            ids = np.asarray(batch.column(0).flatten())
            kind = kinds[ids].astype(np.int64)
            at = np.flatnonzero((ids >= OWN_WORDS) & (ids != END_ID))
            if not len(at):
                continue
            ranks = np.where(ids[at] < LOCAL_WORDS, ids[at], -1)
            words = np.zeros(len(at), np.uint64)
            words[ranks >= 0] = hashes[ranks[ranks >= 0]]
            words[ranks < 0] = np.asarray(batch.column(1).flatten()).view(np.uint64)
            # Each text ends with its end, which is also the start of the next.
            held.append((words, ranks, kind[at + 1], np.where(at > 0, kind[at - 1], CLASSES - 1)))
            size += len(at)
            if size >= CONTEXT_BUFFER:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    def choose(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts = batch.column(2)
            value = np.asarray(contexts.flatten())
            row = np.repeat(np.arange(len(contexts)), np.diff(np.asarray(contexts.offsets)))
            total = np.bincount(row * 2 * CLASSES + value % (2 * CLASSES), value // (2 * CLASSES), len(contexts) * 2 * CLASSES).reshape(-1, 2, CLASSES)
            best = (total[:, 0] @ gain.T + total[:, 1] @ gain)[:, :-1].argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(total[:, 0].sum(1).astype(np.int64)), pa.array(best, pa.int32())], ["word", "rank", "n", "class"])

    counts = coded.where("learn").select("ids", "rare").mapInArrow(count, "word long, rank int, contexts array<long>")
    return (counts.groupBy("word", "rank").agg(F.flatten(F.collect_list("contexts")).alias("contexts"))
            .mapInArrow(choose, "word long, rank int, n long, class int"))


def classes_of_texts(coded: DataFrame, placed: DataFrame, kinds: np.ndarray) -> DataFrame:
    """Each text as the classes of its words (``kinds``: a byte each), with the log counts and number of its known words."""
    rare = (coded.select("row", F.posexplode("rare").alias("at", "word")).join(placed.where("rank < 0").select("word", "n", "class"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("rare_known"),
                                F.collect_list(F.col("at").cast("long") * CLASSES + F.col("class")).alias("moved")))

    def draft(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Words beyond the ranks are marked, as their own class is still to come.
            texts = [(kinds[i] + CLASSES * ((i >= LOCAL_WORDS) & (i != END_ID))).astype(np.uint8).tobytes() for i in batch.column(0).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), *batch.columns[1:]], ["kinds", *batch.schema.names[1:]])

    def final(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, moved in zip(batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False)):
                kind = np.frombuffer(text, np.uint8)
                marked = np.flatnonzero(kind >= CLASSES)
                kind = kind % CLASSES
                if moved is not None:
                    kind[marked[moved // CLASSES]] = moved % CLASSES
                texts.append(kind.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), *batch.columns[2:]], ["kinds", *batch.schema.names[2:]])

    rest = f"key {coded.schema['key'].dataType.simpleString()}, learn boolean, log_counts double, known long"
    drafts = coded.select("ids", "row", "key", "learn", "log_counts", "known").mapInArrow(draft, f"kinds binary, row long, {rest}")
    return drafts.join(rare, "row", "left").select(
        "kinds", "moved", "key", "learn", (F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))).alias("log_counts"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("known")).mapInArrow(final, f"kinds binary, {rest}")


def class_pairs(texts: DataFrame) -> np.ndarray:
    """How often each class follows each other one in the learned texts."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            kind = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).astype(np.int64)
            total += np.bincount(np.append(CLASSES - 1, kind[:-1]) * CLASSES + kind, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    # At most one row for each pair of classes comes back.
    rows = texts.where("learn").select("kinds").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[rows["pair"]] = rows["n"]
    return pairs.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", passes: int = 5) -> DataFrame:
    """Train on the rows where ``learn`` holds and score every row.

    Returns one row per input row: the key, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``unigram`` and
    ``score``, both log10 probabilities of the whole text, and ``perplexity`` per
    token. A-Z count as a-z. Null texts are empty: they consist of their end.
    Repeated rows count each time. Without any training text all tokens are
    unseen. An empty table gives an empty result; other columns are ignored.
    """
    keyed = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    vocabulary = stored(count_words(keyed.where("learn"), "text"), "lm-words")
    top = vocabulary.orderBy(F.desc("n"), "word").limit(LOCAL_WORDS).toPandas()
    order = np.argsort(top["word"].to_numpy().view(np.uint64))
    lexicon = Lexicon(top["word"].to_numpy().view(np.uint64)[order], top["n"].to_numpy(np.int64)[order], order)
    coded = stored(code_texts(keyed, lexicon), "lm-texts")

    unit_of = np.concatenate([np.arange(OWN_WORDS), np.full(LOCAL_WORDS - OWN_WORDS, END), np.arange(OWN_WORDS, UNITS)]).astype(np.int32)
    unit_of[OWN_WORDS:len(top)] = top["ending"].iloc[OWN_WORDS:]

    # At first the most frequent words have a class each, and all others share one.
    classes = np.append(np.minimum(np.arange(UNITS - 1), CLASSES - 2), CLASSES - 1)
    for _ in range(passes):
        classes = exchange(classes, class_contexts(coded, unit_of, classes))
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs, classes, class_contexts(coded, unit_of, classes)[0])

    # Every other word gets a class of its own choice.
    kinds = classes[unit_of].astype(np.uint8)
    placed = stored(place_words(coded, top["word"].to_numpy().view(np.uint64), kinds, class_gains(pairs)), "lm-classes")
    local = placed.where("rank >= 0").select("rank", "class").toPandas()
    kinds[local["rank"]] = local["class"]
    texts = stored(classes_of_texts(coded, placed, kinds), "lm-class-texts")
    pairs = class_pairs(texts)

    # Training tokens and distinct words of each class.
    sizes = placed.groupBy("class").agg(F.count("*").alias("types"), F.sum("n").alias("n")).toPandas()
    types, tokens = np.zeros(CLASSES), np.zeros(CLASSES)
    types[sizes["class"]], tokens[sizes["class"]] = sizes["types"], sizes["n"]
    own = top["n"].to_numpy(np.int64)[:OWN_WORDS]
    types += np.bincount(kinds[:len(own)], minlength=CLASSES)
    tokens += np.bincount(kinds[:len(own)], own, CLASSES)
    ends = texts.where("learn").count()
    types[-1], tokens[-1] = int(ends > 0), ends
    n, v = tokens.sum(), types.sum()
    class_tokens = tokens + 0.5 * (types + 1)
    share = class_tokens / class_tokens.sum()
    # A class followed by many different classes leaves more to their overall shares.
    spare = (pairs > 0).sum(1, keepdims=True) + 1
    step = np.log10((pairs + spare * share) / (pairs.sum(1, keepdims=True) + spare)) - np.log10(class_tokens)

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = [np.frombuffer(t, np.uint8) for t in batch.column(0).to_pylist()]
            score = [float(step[np.append(CLASSES - 1, k[:-1]), k].sum()) for k in kind]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([len(k) for k in kind], pa.int64()), pa.array(score, pa.float64())],
                                             ["key", "log_counts", "known", "tokens", "steps"])

    steps = texts.select("kinds", "key", "log_counts", "known").mapInArrow(
        run, f"key {docs.schema[key].dataType.simpleString()}, log_counts double, known long, tokens long, steps double")
    logs = F.col("log_counts") + F.lit(float(np.log10(ends + 0.5)))
    known = F.col("known") + F.lit(int(ends > 0))
    score = logs + F.col("steps")
    return steps.select(
        F.col("key").alias(key), F.col("tokens").alias("n_tokens"), known.alias("n_known"), F.lit(int(n)).cast("long").alias("train_tokens"),
        (logs - F.col("tokens") * float(np.log10(n + 0.5 * (v + 1)))).alias("unigram"), score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("tokens")).alias("perplexity"))
