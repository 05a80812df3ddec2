"""Spelling variants: words one edit apart, each led to its commonest form.

Two words one edit apart share their first or their last half, so they meet in
groups by halves. Within a group the words are sorted, and one scan compares a
word with all others: the rows of the edit matrix, three cells wide, belong to
prefixes and are kept for the next word as far as it begins alike. Once a prefix
is more than one edit away, all words that begin with it are skipped.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import lower_ascii, stored, text_rows
from wattline.session import ship_code

# Latin letters with the accents of Western Europe.
LETTERS = "[A-Za-zÀ-ÿ]+"
# Words of a group that a task holds of either side.
TILE_WORDS = 50_000
FAR = 9


def words_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of letters of the whole texts, A-Z in lower case: one row (key, word) for each time it occurs."""
    return docs.select(key, F.explode(F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(LETTERS), 0)).alias("word"))


def shared_beginnings(words: list[str]) -> list[int]:
    """Length of the common prefix of each word with the one before it."""
    out = [0] * len(words)
    for i in range(1, len(words)):
        a, b, n = words[i - 1], words[i], 0
        while n < len(a) and n < len(b) and a[n] == b[n]:
            n += 1
        out[i] = n
    return out


def one_edit_away(query: str, words: list[str], shared: list[int], start: int = 0) -> Iterator[int]:
    """Places, from ``start`` on, of the words in a sorted list that one inserted, deleted or replaced character turns into ``query``."""
    size = len(query)
    # rows[d]: edits between the first d characters of the word and the first d - 1, d and d + 1 of the query.
    rows = [(FAR, 0, 1 if size else FAR)]
    i = start
    while i < len(words):
        word = words[i]
        d = min(shared[i], len(rows) - 1)
        del rows[d + 1:]
        while d < len(word):
            less, same, more = rows[d]
            c = word[d]
            first = min(less + (query[d - 1] != c), same + 1) if 0 < d <= size else same + 1 if d == 0 else FAR
            second = min(same + (query[d] != c), first + 1, more + 1) if d < size else FAR
            third = min(more + (query[d + 1] != c), second + 1) if d + 1 < size else FAR
            d += 1
            rows.append((first, second, third))
            if first > 1 and second > 1 and third > 1:
                # No word that begins like this can be near.
                i = bisect_right(words, word[:d] + "\U0010FFFF", i + 1)
                break
        else:
            if abs(size - d) <= 1 and rows[d][size - d + 1] == 1:
                yield i
            i += 1


def _near_pairs(batches) -> Iterator[pa.RecordBatch]:
    """Near words in both directions, from rows sorted by group and word."""
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("n", pa.int64())])
    out: list[tuple] = []
    for (size, backwards, _, i, j), group in groupby(text_rows(batches, 8), key=itemgetter(0, 1, 2, 3, 4)):
        sides: tuple[list, list] = ([], [])
        for row in group:
            sides[row[5]].append(row[6:])
        queries, others = sides[0], sides[0] if i == j else sides[1]
        words = [w for w, _ in others]
        shared = shared_beginnings(words)
        for at, (query, n) in enumerate(queries):
            # Within one list each pair is looked up once, from its first word.
            for place in one_edit_away(query, words, shared, at + 1 if i == j else 0):
                word, m = others[place]
                if len(query) > size and len(word) > size:
                    continue  # these meet in the groups of the next size
                if backwards:
                    half = size // 2
                    if query[::-1][:half] == word[::-1][:half]:
                        continue  # these meet in a group by their first half
                    out += [(query[::-1], word[::-1], m), (word[::-1], query[::-1], n)]
                else:
                    out += [(query, word, m), (word, query, n)]
        if len(out) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)


def near_words(vocabulary: DataFrame, min_length: int, tile_words: int = TILE_WORDS) -> DataFrame:
    """All (word, near, n) of a ``vocabulary`` (word, n) whose words are exactly one edit apart; n is that of ``near``."""
    # A word of k letters meets those of k and k - 1 letters, in groups named by the smaller size.
    length = F.length("word")
    sizes = F.filter(F.array(length, length - 1), lambda m: m >= min_length)
    d = vocabulary.select("word", "n", F.explode(sizes).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    sides = F.array(F.struct(F.lit(False).alias("backwards"), F.substring("word", F.lit(1), half).alias("half"), F.col("word").alias("w")),
                    F.struct(F.lit(True).alias("backwards"), F.right("word", F.col("size") - half).alias("half"), F.reverse("word").alias("w")))
    d = d.select("n", "size", F.explode(sides).alias("x")).select("n", "size", "x.*")
    group = ["size", "backwards", "half"]
    groups = d.groupBy(*group).count().where("count > 1").select(*group, F.ceil(F.col("count") / tile_words).cast("int").alias("tiles"))
    # Tile i of a large group meets every tile j >= i: side 0 is looked up in side 1, or in itself if i = j.
    own = F.pmod(F.xxhash64("w"), F.col("tiles")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda j: F.struct(
        F.least(own, j).alias("i"), F.greatest(own, j).alias("j"), F.when(own <= j, 0).otherwise(1).alias("side")))
    d = d.join(groups, group).select(*group, "w", "n", F.explode(meets).alias("m")).select(*group, "m.*", "w", "n")
    keys = [*group, "i", "j"]
    return d.repartition(*keys).sortWithinPartitions(*keys, "w").mapInArrow(_near_pairs, "word string, near string, n long")


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Group the words of a text corpus with the commoner words one edit away.

    ``words`` has a row for each time a word occurs. Words of fewer than
    ``min_length`` characters or ``min_count`` occurrences and null words are left
    out. A word's form is its commonest near word (of equals the first in
    code-point order), if that is at least twice as common; its root is the last
    form that following forms leads to, or the word itself.

    Returns word, form, root, n (occurrences), n_near (near words) and form_n.
    Other columns are ignored, and an empty table gives an empty result.
    """
    ship_code()
    vocabulary = stored(words.where(F.length(word) >= min_length).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
                        .where(F.col("n") >= min_count), "vocabulary")
    near = near_words(vocabulary, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), F.col("near").alias("form"))).alias("x"))
    leads = F.coalesce(-F.col("x.n") >= 2 * F.col("n"), F.lit(False))
    formed = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("x.form")).alias("form"),
        F.when(leads, -F.col("x.n")).alias("form_n")), "word-forms")

    # Each round doubles the steps taken at once; forms at least double in n, so the chains are short.
    roots = stored(formed.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return formed.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
