"""Token ids of a corpus in compressed blocks, in the order of the documents' keys."""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm import range_coder
from wattline.llm.common import hashed_words

# Ids after which a block is closed; a document stays whole in one block.
BLOCK_IDS = 1 << 20

# Distinct words whose ids a Python worker keeps; the table starts anew beyond it.
KEPT_WORDS = 1_500_000

BLOCKS = "part int, block int, documents long, ids long, data binary"
_HEAD = "<III"  # documents, bytes of their list, its checksum


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that drop white space and never join words, the ids of a text
    are those of its words in a row.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = b"\n".join(raw) + b"\n"
        hashes, places = hashed_words(np.frombuffer(data, np.uint8), fold_case=False)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KEPT_WORDS:
            self.clear()
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            ends = np.append(places, len(data))[first[new] + 1]
            found = [data[p:q].rstrip().decode("utf-8", "surrogatepass") for p, q in zip(places[first[new]].tolist(), ends.tolist())]
            codes = [e.ids for e in self.tokenizer.encode_batch_fast(found, add_special_tokens=False)]
            sizes = np.fromiter(map(len, codes), np.int64, len(codes))
            self.start = np.insert(self.start, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.size = np.insert(self.size, at[new], sizes)
            self.known = np.insert(self.known, at[new], distinct[new])
            self.ids = np.concatenate([self.ids, np.fromiter((i for c in codes for i in c), np.uint32, sizes.sum())])
            at = np.searchsorted(self.known, distinct)
        start, size = self.start[at][which], self.size[at][which]
        upto = np.cumsum(size)
        ids = self.ids[np.repeat(start - upto + size, size) + np.arange(size.sum())]
        # A text ends where the words of the next begin.
        ends = np.cumsum([len(r) + 1 for r in raw])
        total = np.concatenate([[0], upto])[np.searchsorted(places, ends)]
        return ids, np.diff(total, prepend=0)


def worker_tokenizer(tokenizer: str) -> WordTokenizer:
    """The tokenizer of this Python worker, so that a task finds the words that earlier ones encoded.

    This module reaches a worker anew with each task; the tokenizers library
    stays loaded in it, and so holds what outlives a task.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_kept_words", {})
    if tokenizer not in kept:
        kept.clear()
        kept[tokenizer] = WordTokenizer(tokenizer)
    return kept[tokenizer]


def pack(keys: list[int | None], sizes: np.ndarray, ids: np.ndarray, alphabet: int) -> bytes:
    """A block: the documents' keys and lengths, then the coded ids. A null key is stored as absent."""
    head = zlib.compress(np.array([k is not None for k in keys], np.uint8).tobytes()
                         + np.array([k or 0 for k in keys], "<i8").tobytes() + np.asarray(sizes, "<u4").tobytes())
    return struct.pack(_HEAD, len(keys), len(head), zlib.crc32(head)) + head + range_coder.encode(ids, alphabet)


def unpack(block: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Keys, lengths and ids of a block; raises ValueError if it is damaged."""
    count, size, check = struct.unpack_from(_HEAD, block)
    head = block[12:12 + size]
    if zlib.crc32(head) != check:
        raise ValueError("the block's list of documents is damaged")
    raw = zlib.decompress(head)
    keys = np.frombuffer(raw, "<i8", count, count).tolist()
    keys = [k if there else None for k, there in zip(keys, raw[:count])]
    return keys, np.frombuffer(raw, "<u4", count, 9 * count).astype(np.int64), range_coder.decode(block[12 + size:])


def write_blocks(docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append the id ``end`` to each, and write blocks in the order of the keys.

    ``tokenizer`` is the definition of a word-wise tokenizer of the tokenizers
    library (JSON), ``path`` a new folder on shared storage. Null texts have the
    end id only. Rows without a key come first; repeated keys are written each
    time. An empty table gives no blocks. Spark commits each task's files whole,
    so a lost executor leaves no part of a block.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        words, part, number = worker_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        alphabet = max(words.tokenizer.get_vocab_size(), end + 1)
        keys, sizes, ids = [], [], []

        def block() -> pa.RecordBatch:
            data = pack(keys, np.concatenate(sizes), np.concatenate(ids), alphabet)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()), "documents": [len(keys)],
                "ids": [sum(map(len, ids))], "data": pa.array([data], pa.binary())})

        for batch in batches:
            codes, size = words.encode(batch.column(1).to_pylist())
            ids.append(np.insert(codes, np.cumsum(size), end))
            sizes.append(size + 1)
            keys += batch.column(0).to_pylist()
            if sum(map(len, ids)) >= BLOCK_IDS:
                yield block()
                keys, sizes, ids, number = [], [], [], number + 1
        if keys:
            yield block()

    rows = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    rows.repartitionByRange("k").sortWithinPartitions("k").mapInArrow(run, BLOCKS).write.parquet(path)


def read_blocks(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Documents in written blocks: ``key``, ``start`` (ids of all documents before it), ``n_tokens``, ``tokens``.

    With ``checksums`` the ids themselves stay behind, and ``ids_crc32`` (CRC-32
    of the ids as little-endian 32-bit numbers) takes the place of ``tokens``.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # Ids before each part, then before each block of its part; a part is one task of the writer.
    parts = blocks.groupBy("part").agg(F.sum("ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inner = F.sum("ids").over(Window.partitionBy("part").orderBy("block")) - F.col("ids")
    starts = blocks.select("part", "block", inner.alias("inner")).join(parts, "part").select("part", "block", (F.col("before") + F.col("inner")).alias("first"))
    last = "ids_crc32 long" if checksums else "tokens array<int>"

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first, (keys, sizes, ids) = batch.column(0)[i].as_py(), unpack(batch.column(1)[i].as_py())
                edges = np.concatenate([[0], np.cumsum(sizes)])
                for at in range(0, len(keys), 256):
                    cut = edges[at:at + 257]
                    if checksums:
                        tokens = pa.array([zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(cut[:-1], cut[1:])], pa.int64())
                    else:
                        tokens = pa.ListArray.from_arrays(pa.array(cut - cut[0], pa.int32()), pa.array(ids[cut[0]:cut[-1]], pa.int32()))
                    yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 256], pa.int64()), pa.array(first + cut[:-1]),
                                                      pa.array(sizes[at:at + 256]), tokens], ["key", "start", "n_tokens", last.split()[0]])

    return (blocks.join(starts, ["part", "block"]).select("first", "data")
            .mapInArrow(run, f"key long, start long, n_tokens long, {last}"))
