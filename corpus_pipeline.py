"""Corpus pipeline: from raw documents to files of token ids.

``STAGES`` lists the stages in order. Each is a function of the session, the
documents that the stage before it kept, and the folder of the standard tables.
``run`` applies them all to the ``documents`` table; every stage's result is
written to the shared folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import decontamination, language_id, mixing, near_dedup, token_blocks
from wattline.llm.common import documents, prepare, stored
from wattline.llm.jobs import END_ID, word_tokenizer
from wattline.session import read_table, run_dir

# Least share of a text's character n-grams that are usual in the known languages. Text in them has
# over 0.9, also beside numbers and code, and text in another script next to nothing.
LEAST_FAMILIAR = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that labelled documents are in.

    Null and empty texts, texts without letters and those in other languages go.
    If no document has a label, no language is known and all stay. Repeated rows
    are judged alike.
    """
    prepare(spark)
    model = language_id.train(docs)
    if not model.languages:
        return docs
    return language_id.predict(docs, model).where(F.col("_language.familiar") >= LEAST_FAMILIAR).drop("_language")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Null and empty texts are copies of nothing and stay, as do documents without
    an id. Rows that repeat an id stay or go together.
    """
    prepare(spark)
    copies = stored(near_dedup.near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_copy")), "copies")
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts contain none. Rows that repeat an id go together."""
    prepare(spark)
    leaks = decontamination.find_contaminated(docs, read_table(spark, folder, "benchmark"))
    leaks = stored(leaks.select(F.col("doc_id").alias("_leak")).distinct(), "leaks")
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_leak")), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix sources to their target weights; a document comes as often as the mix takes it.

    Null and empty texts have no words to take; they come as often as their block
    of documents does. Documents without a source are a source of their own, and
    repeated rows are taken each for itself.
    """
    prepare(spark)
    return mixing.mix_sources(docs)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as compressed blocks of token ids and list them from these files.

    Null and empty texts have an end id only, and repeated rows are written each time.
    """
    prepare(spark)
    path = run_dir(spark, "token-blocks")
    token_blocks.write_blocks(docs, path, word_tokenizer(), END_ID)
    return token_blocks.read_blocks(spark, path, checksums=True).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
