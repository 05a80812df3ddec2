"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Training follows the regularised leader (FTRL-proximal) with an elastic-net
penalty, so weights of n-grams that tell nothing stay exactly zero. A temperature
fitted on rows that training did not see then calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import stored

# Buckets into which n-grams of 1 to LONGEST letters are hashed.
BUCKETS = 1 << 16
LONGEST = 3
UNKNOWN = "und"
# Share of the labelled documents that must hold an n-gram for it to count as familiar.
FAMILIAR = 0.01


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    weights: np.ndarray      # buckets x languages, with the inverse document frequency worked in
    bias: np.ndarray
    temperature: float
    familiar: np.ndarray     # buckets that FAMILIAR of the labelled documents hold


# For each code point of the basic plane whether it is a letter.
_LETTERS = np.fromiter(map(str.isalpha, map(chr, range(1 << 16))), bool, 1 << 16)


def ngram_buckets(text: str | None) -> np.ndarray:
    """Bucket of each character n-gram; letters in lower case, anything else as a space. Empty without letters."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTERS[codes & 0xFFFF]
    far = np.flatnonzero(codes >> 16)
    letter[far] = [chr(c).isalpha() for c in codes[far]]
    if not letter.any():
        return np.zeros(0, np.int64)
    codes = np.where(letter, codes, np.uint32(32))
    out, h = [], np.zeros(len(codes), np.uint32)
    for n in range(min(LONGEST, len(codes))):
        h = (h[:len(codes) - n] + codes[n:]) * np.uint32(0x9E3779B1) + np.uint32(n)
        out.append(h >> np.uint32(16))
    return np.concatenate(out).astype(np.int64)


def document_frequencies(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that hold an n-gram of each bucket, over all rows of ``docs``."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        count = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for t in batch.column(0).to_pylist():
                seen = np.zeros(BUCKETS, bool)
                seen[ngram_buckets(t)] = True
                count[:-1] += seen
            count[-1] += batch.num_rows
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(count[at])], ["bucket", "n"])

    # At most one row a bucket comes back.
    rows = docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    count = np.zeros(BUCKETS + 1, np.int64)
    count[rows["bucket"]] = rows["n"]
    return int(count[-1]), count[:-1]


def labelled_sample(docs: DataFrame, key: str, text: str, lang: str, rows_per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """About ``rows_per_language`` rows of each language, the same at each run, with their n-gram buckets and counts."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(ngram_buckets(t), return_counts=True) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b.astype(np.int32) for b, _ in found], pa.list_(pa.int32())),
                                              pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32()))], ["lang", "buckets", "counts"])

    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).cast("string").alias("l"))
    # Stored, so that the planner knows how few languages there are and doesn't shuffle the texts by language.
    sizes = stored(rows.groupBy("l").count().select("l", (F.lit(float(rows_per_language)) / F.col("count")).alias("share")), "language-sizes")
    draw = F.pmod(F.xxhash64(F.lit(7), "k"), F.lit(1 << 30)) / float(1 << 30)
    # The order of the rows must not depend on tasks, as training goes through them one by one.
    table = (rows.join(sizes, "l").where(draw < F.col("share")).orderBy(F.xxhash64(F.lit(8), "k", "t")).select("l", "t").mapInArrow(run, "lang string, buckets array<int>, counts array<int>").toArrow())
    return [(l.as_py(), np.asarray(b.values), np.asarray(c.values)) for l, b, c in zip(*table.columns) if len(b)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, features: int, epochs: int,
               rate: float = 0.5, l1: float = 0.002, l2: float = 0.01) -> np.ndarray:
    """Weights (features x classes) by FTRL-proximal over sparse ``rows`` of (feature numbers, values)."""
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(at):
        lead = z[at]
        return np.where(np.abs(lead) <= l1, 0.0, -(lead - np.sign(lead) * l1) / ((1 + np.sqrt(n[at])) / rate + l2))

    for _ in range(epochs):
        for (at, x), y in zip(rows, labels):
            w = weights(at)
            p = _softmax(x @ w)
            p[y] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(np.arange(features))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least log loss."""
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 200), key=loss)) if len(labels) else 1.0


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rows_per_language: int = 1000, epochs: int = 3) -> LanguageModel:
    """Learn the languages of labelled documents.

    Document frequencies cover all rows of ``docs``; the weights are fitted on a
    sample of about ``rows_per_language`` rows of each language. Every fifth row
    of it sets the temperature only. Rows without a language or letters are left
    out. If no row is left, no language is known, and every text is ``und``.
    """
    docs = docs.where(F.col(lang).isNotNull())
    total, having = document_frequencies(docs, text)
    idf = np.log((1 + total) / (1 + having)) + 1
    sample = labelled_sample(docs, key, text, lang, rows_per_language)
    if not sample:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0, np.zeros(BUCKETS, bool))
    languages = tuple(sorted({row[0] for row in sample}))
    labels = np.array([languages.index(row[0]) for row in sample])
    # Term frequencies are shares of a text's n-grams; the last feature is the bias.
    rows = [(np.append(b, BUCKETS), np.append(30 * c / c.sum() * idf[b], 1.0)) for _, b, c in sample]
    test = np.arange(len(rows)) % 5 == 4
    learn = np.flatnonzero(~test)
    w = train_ftrl([rows[i] for i in learn], labels[learn], len(languages), BUCKETS + 1, epochs)
    logits = np.array([x @ w[at] for (at, x), t in zip(rows, test) if t]).reshape(-1, len(languages))
    return LanguageModel(languages, (30 * idf[:, None] * w[:-1]).astype(np.float32), w[-1].astype(np.float32),
                         fit_temperature(logits, labels[test]), having >= FAMILIAR * total)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "_language") -> DataFrame:
    """Add ``into``: a struct of ``lang``, ``score`` and ``familiar``.

    ``score`` is the calibrated probability of the language (0 to 1), ``familiar``
    the share of the text's n-grams that are usual in the learned languages. Text
    in another language has few of these, however sure the choice among the known
    ones is. Only the text counts. Null texts and texts without letters get
    ``und`` with 0 and 0. Whole texts are read, however long, and every row is kept.
    """
    def languages(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            lang, score, familiar = [], [], []
            for t in series:
                at = ngram_buckets(t)
                if len(at) and model.languages:
                    p = _softmax((model.weights[at].sum(0, dtype=np.float64) / len(at) + model.bias) / model.temperature)
                    lang.append(model.languages[int(p.argmax())])
                    score.append(float(p.max()))
                    familiar.append(float(model.familiar[at].mean()))
                else:
                    lang.append(UNKNOWN)
                    score.append(0.0)
                    familiar.append(0.0)
            yield pd.DataFrame({"lang": lang, "score": score, "familiar": familiar})

    return docs.withColumn(into, F.pandas_udf(languages, "lang string, score double, familiar double")(F.col(text)))
