"""Toxicity scores from a bidirectional gated recurrent network over words and their characters.

A word enters as the embedding of its hash plus those of the character n-grams at
every place in it, so unseen forms and compounds of a known stem are understood.
Two gated recurrent layers read a window of words forwards and backwards,
attention pools their states, and a logistic unit scores the window. A document's score is that of its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import hashed_words, stored

WINDOW, STRIDE = 32, 24
WIDTH, STATE = 12, 8
WORD_BUCKETS, CHAR_BUCKETS = 1 << 13, 1 << 16
# Lengths of the character n-grams that begin at every character of a word.
GRAMS = (2, 3, 4, 5)
# Longer runs without white space, as in scripts that don't separate words, are read as overlapping pieces.
LONGEST_WORD, PIECE, PIECE_STRIDE = 24, 12, 8

Params = dict[str, np.ndarray]


class Words(NamedTuple):
    """Words of texts in order: the bucket of each, and the n-grams of their characters one word after the other."""
    buckets: np.ndarray
    grams: np.ndarray    # characters x lengths
    starts: np.ndarray   # each word's first character in ``grams``, and the end of the last word

    def take(self, words: np.ndarray | slice) -> Words:
        """Some of the words, in the order given."""
        first, size = self.starts[:-1][words], np.diff(self.starts)[words]
        if isinstance(words, slice):
            low, high = (first[0], first[-1] + size[-1]) if len(first) else (0, 0)
            return Words(self.buckets[words], self.grams[low:high], np.append(first, high) - low)
        return Words(self.buckets[words], self.grams[_ranges(first, size)], np.append(0, np.cumsum(size)))


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them, one range after the other."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def word_features(texts: list[str | None]) -> tuple[Words, np.ndarray]:
    """Words of all texts, and the number of words of each text; a long run counts as one word for each piece."""
    joined = "\n" + "\n".join(t or "" for t in texts) + "\n" * max(GRAMS)
    words, _ = hashed_words(np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8))
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # A word's characters begin with the white space before it, which marks n-grams at its start.
    first, size = edges[::2], edges[1::2] - edges[::2] + 1
    codes = np.where(inside, codes | np.where((codes >= 65) & (codes <= 90), np.uint32(32), np.uint32(0)), np.uint32(0))

    # N-grams end with their word: what follows it counts as zeros.
    n = len(codes) - max(GRAMS) + 1
    h, alive, grams = codes[:n] * np.uint32(0x9E3779B1), np.ones(n, bool), []
    for i in range(1, max(GRAMS)):
        alive = alive & inside[i:n + i]
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[i:n + i] * alive
        if i + 1 in GRAMS:
            grams.append(WORD_BUCKETS + ((h * np.uint32(0xC2B2AE35)) >> np.uint32(8)) % np.uint32(CHAR_BUCKETS))
    grams = np.stack(grams, 1).astype(np.int32)

    pieces = np.where(size > LONGEST_WORD, -(-(size - PIECE) // PIECE_STRIDE) + 1, 1)
    ends = np.repeat(first + size, pieces)
    first = np.repeat(first, pieces) + _ranges(np.zeros_like(pieces), pieces) * PIECE_STRIDE
    size = np.where(np.repeat(pieces, pieces) > 1, np.minimum(PIECE, ends - first), ends - first)
    texts_end = np.cumsum([len(t or "") + 1 for t in texts])
    counts = np.diff(np.searchsorted(first, texts_end), prepend=0)
    buckets = np.repeat(words.astype(np.int64) & (WORD_BUCKETS - 1), pieces)
    return Words(buckets, grams[_ranges(first, size)], np.append(0, np.cumsum(size))), counts


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of each overlapping window; a text without words has one empty window."""
    first = np.cumsum(counts) - counts
    number = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(counts)), number)
    inside = (np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    return first[text] + inside, np.minimum(WINDOW, counts[text] - inside), text


def new_params(seed: int = 3) -> Params:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    p = {"embed": 0.3 * rng.normal(size=(WORD_BUCKETS + CHAR_BUCKETS, WIDTH)).astype(np.float32)}
    p["embed"][WORD_BUCKETS:] *= 0.2  # n-grams that training doesn't see say little
    for side in "fb":  # forwards, backwards
        p |= {f"w{side}": draw(WIDTH, 3 * STATE), f"u{side}": draw(STATE, 3 * STATE), f"b{side}": np.zeros(3 * STATE, np.float32)}
    return p | {"attend": draw(2 * STATE, 1), "out": draw(2 * STATE, 1), "bias": np.full(1, -2, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _gru(x: np.ndarray, at: np.ndarray, there: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step (steps x state x windows).

    x: words x 3 gates; at: the word of each step and window; where ``there`` is 0, the state stays.
    """
    h, states, trace, ut = np.zeros((STATE, at.shape[1]), x.dtype), [], [], np.ascontiguousarray(u.T)
    for words, mask in zip(at, there):
        step, a = np.ascontiguousarray(x.take(words, 0).T), ut @ h
        gates = _sigmoid(step[:2 * STATE] + a[:2 * STATE])
        z, r = gates[:STATE], gates[STATE:]
        c = np.tanh(step[2 * STATE:] + r * a[2 * STATE:])
        trace.append((h, z, r, c, a[2 * STATE:]))
        h = h + mask * z * (c - h)
        states.append(h)
    return np.stack(states), trace


def _gru_back(d_states: np.ndarray, there: np.ndarray, u: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates' inputs (steps x windows x 3 gates) and of ``u``."""
    dx, du, dh = [], np.zeros_like(u), np.zeros_like(trace[0][0])
    for t in range(len(trace) - 1, -1, -1):
        h, z, r, c, a = trace[t]
        dh = dh + d_states[t]
        m = there[t] * dh
        dc = m * z * (1 - c * c)
        da = np.concatenate([m * (c - h) * z * (1 - z), dc * a * r * (1 - r), dc * r])
        dx.append(np.concatenate([da[:2 * STATE], dc]).T)
        du += h @ da.T
        dh = dh - m * z + u @ da
    return np.stack(dx[::-1]), du


def forward(p: Params, features: Words, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Logit of each window, and what the backward pass needs."""
    steps = np.arange(max(1, int(size.max(initial=1))))[:, None]
    there = (steps < size).astype(p["out"].dtype)
    words = len(features.buckets)
    at = np.minimum(first + steps, words)
    embed = np.zeros((words + 1, WIDTH), p["embed"].dtype)
    if words:
        letters = sum(p["embed"].take(column, 0) for column in features.grams.T)
        embed[:-1] = p["embed"].take(features.buckets, 0) + np.add.reduceat(letters, features.starts[:-1], 0)
    hf, tf = _gru(embed @ p["wf"] + p["bf"], at, there, p["uf"])
    hb, tb = _gru(embed @ p["wb"] + p["bb"], at[::-1], there[::-1], p["ub"])
    h = np.concatenate([hf, hb[::-1]], 1)
    ask = np.where(there > 0, (p["attend"].T @ h)[:, 0], -1e9)
    share = np.exp(ask - ask.max(0))
    share = (share / share.sum(0) * (size > 0)).astype(h.dtype)
    pooled = (share[:, None] * h).sum(0)
    return (p["out"].T @ pooled)[0] + p["bias"], (there, at, embed, tf, tb, h, share, pooled)


def backward(p: Params, features: Words, kept: tuple, d_logit: np.ndarray) -> Params:
    """Gradient of every parameter for the gradient of the windows' logits."""
    there, at, embed, tf, tb, h, share, pooled = kept
    g = {"out": pooled @ d_logit[:, None], "bias": d_logit.sum(keepdims=True)}
    d_pooled = p["out"] * d_logit
    d_share = (h * d_pooled).sum(1)
    d_ask = share * (d_share - (share * d_share).sum(0))
    g["attend"] = (h * d_ask[:, None]).sum((0, 2))[:, None]
    dh = share[:, None] * d_pooled + d_ask[:, None] * p["attend"]
    d_embed = np.zeros_like(embed)
    for side, states, trace, turn in (("f", dh[:, :STATE], tf, 1), ("b", dh[::-1, STATE:], tb, -1)):
        dx, g[f"u{side}"] = _gru_back(states, there[::turn], p[f"u{side}"], trace)
        dx, where = dx.reshape(-1, 3 * STATE), at[::turn].reshape(-1)
        g[f"w{side}"], g[f"b{side}"] = embed[where].T @ dx, dx.sum(0)
        np.add.at(d_embed, where, dx @ p[f"w{side}"].T)
    g["embed"] = np.zeros_like(p["embed"])
    np.add.at(g["embed"], features.buckets, d_embed[:-1])
    np.add.at(g["embed"], features.grams, np.repeat(d_embed[:-1], np.diff(features.starts), 0)[:, None])
    return g


def text_logits(p: Params, texts: list[str | None], most: int = 512) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Highest window logit of each text and that window's number; all windows are scored, ``most`` at a time."""
    features, counts = word_features(texts)
    first, size, text = windows_of(counts)
    logit = np.concatenate([_scored(p, features, first[i:i + most], size[i:i + most]) for i in range(0, len(first), most)] or [np.zeros(0)])
    starts = np.searchsorted(text, np.arange(len(texts)))
    best = np.maximum.reduceat(logit, starts) if len(texts) else np.zeros(0)
    order = np.lexsort((-logit, text))
    return best, order[starts] if len(texts) else order, (features, first, size)


def _scored(p: Params, features: Words, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    low, high = int(first.min()), int((first + size).max())
    return forward(p, features.take(slice(low, high)), first - low, size)[0]


def train(texts: list[str], toxic: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.01, seed: int = 3) -> Params:
    """Fit the network with Adam on texts that are toxic (1) or not (0) as a whole.

    Which window of a toxic text is toxic isn't known: the first third of the steps uses a
    random window of each text, the others the window that the network finds worst.
    """
    p, rng = new_params(seed), np.random.default_rng(seed)
    m, v, t = {k: np.zeros_like(x) for k, x in p.items()}, {k: np.zeros_like(x) for k, x in p.items()}, 0
    while t < steps:
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            if t < steps / 3:
                features, counts = word_features([texts[j] for j in chosen])
                first, size, text = windows_of(counts)
                lead = np.searchsorted(text, np.arange(len(chosen)))
                worst = lead + (rng.random(len(chosen)) * np.diff(np.append(lead, len(text)))).astype(np.int64)
            else:
                _, worst, (features, first, size) = text_logits(p, [texts[j] for j in chosen])
            # Only the words of these windows are learned from.
            first, size = first[worst], size[worst]
            features, first = features.take(_ranges(first, size)), np.cumsum(size) - size
            logit, kept = forward(p, features, first, size)
            g = backward(p, features, kept, ((_sigmoid(logit) - toxic[chosen]) / len(chosen)).astype(np.float32))
            t += 1
            for k in p:
                m[k] = 0.9 * m[k] + 0.1 * g[k]
                v[k] = 0.99 * v[k] + 0.01 * g[k] * g[k]
                p[k] = p[k] - (rate * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(v[k] / (1 - 0.99 ** t)) + 1e-8)).astype(np.float32)
    return p


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
        texts_per_label: int = 1500, longest: int = 20_000) -> Params:
    """Train on a sample of labelled documents: about ``texts_per_label`` of either label.

    Of a text with more than ``longest`` characters, ten pieces spread evenly
    over it are read, ``longest`` characters in all, which bounds the sample;
    scores cover whole texts of any length. Labels other than 0 and 1 are left
    out. Unless both labels occur, nothing can be learned, and every text gets
    the same low score.
    """
    marks = labels.where(F.col(toxic).isin(0, 1)).groupBy(F.col(key).alias("k")).agg(F.max(toxic).cast("int").alias("y"))
    sizes = marks.groupBy("y").count().toPandas().set_index("y")["count"].to_dict()
    if set(sizes) != {0, 1}:
        return new_params() | {"out": np.zeros((2 * STATE, 1), np.float32)}
    draw = F.pmod(F.xxhash64(F.lit(9), "k"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("y") == 1, texts_per_label / sizes[1]).otherwise(texts_per_label / sizes[0])
    # Stored, so that the planner knows how few keys were drawn and sends them to the texts, not the texts to them.
    drawn = stored(marks.where(draw < share), "toxicity-sample")
    piece = longest // 10
    starts = F.sequence(F.lit(0), F.lit(9))
    pieces = F.transform(starts, lambda i: F.substring("t", F.floor(i * (F.length("t") - piece) / 9).cast("int") + 1, F.lit(piece)))
    sample = (docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(drawn, "k")
              .select("k", F.when(F.length("t") > longest, F.array_join(pieces, " ")).otherwise(F.coalesce("t", F.lit(""))).alias("t"), "y")
              .toPandas().sort_values(["k", "t"]))
    return train(sample["t"].tolist(), sample["y"].to_numpy(np.float32))


def score(docs: DataFrame, params: Params, text: str = "text", into: str = "_toxicity") -> DataFrame:
    """Add ``into``: the probability (0 to 1) that a text is toxic, by its worst window of ``WINDOW`` words.

    All overlapping windows of the whole text are scored. Texts without words
    and null texts get the score of an empty window. Every row is kept.
    """
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            parts = [text_logits(params, series.iloc[i:i + 128].tolist())[0] for i in range(0, len(series), 128)]
            yield pd.Series(_sigmoid(np.concatenate([np.zeros(0), *parts])).astype(np.float64))

    return docs.withColumn(into, F.pandas_udf(scores, "double")(F.col(text)))
