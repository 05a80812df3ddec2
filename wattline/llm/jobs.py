"""The text operators applied to the standard tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (class_lm, decontamination, exact_dedup, filter_audit, language_id, line_dedup, mixing, near_dedup,
                          ngram_join, secrets, token_blocks, toxicity)
from wattline.llm.common import documents, fold
from wattline.session import read_table, run_dir

# The id that ends each document in token files.
END_ID = 2


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the class-based and a unigram model, learned from four of five folds."""
    docs, held_out = documents(spark, folder), fold(F.col("doc_id"), 5) == 1
    return class_lm.score_texts(docs, ~held_out).withColumnRenamed("unigram", "base_score").withColumn("held_out", held_out)


def word_tokenizer() -> str:
    """Definition of the word-wise tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as blocks of token ids, and list from these files where each one lies, with a checksum."""
    path = run_dir(spark, "token-blocks")
    token_blocks.write_blocks(documents(spark, folder), path, word_tokenizer(), END_ID)
    return token_blocks.read_blocks(spark, path, checksums=True).withColumnRenamed("key", "doc_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the three basic kinds, and the spans of all kinds."""
    found = secrets.find_secrets(documents(spark, folder))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(basic), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones of two of three folds."""
    docs, held_out = documents(spark, folder), fold(F.col("doc_id"), 3) == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), F.col("_language.lang").alias("lang_pred"), "_language.score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_dedup.near_duplicates(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three of four folds."""
    docs, held_out = documents(spark, folder), fold(F.col("doc_id"), 4) == 2
    params = toxicity.fit(docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, params).select("doc_id", held_out.alias("held_out"), F.col("_toxicity").alias("score"), (F.col("_toxicity") >= 0.3).cast("int").alias("predicted"))


def page_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines its site repeats."""
    pages = read_table(spark, folder, "pages")
    pages = pages.select("page_id", line_dedup.host_of(F.col("url")).alias("host"), line_dedup.text_of_html(F.col("html")).alias("text"))
    return line_dedup.drop_site_boilerplate(pages)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources are mixed to their target weights."""
    plan = mixing.plan_mixture(documents(spark, folder))
    return plan.select("doc_id", "_mix.size", "_mix.source_size", "_mix.target",
                       (F.col("_mix.size") * F.size("_mix.shards")).alias("taken"), F.col("_mix.shards").alias("shards"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the shared and total shingles of each item."""
    return decontamination.find_contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-copy group of every document, with the SHA-256 of its text in normal white space."""
    return exact_dedup.exact_copies(documents(spark, folder), digest="text_sha256")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document under links of 85 % or more shared four-word shingles."""
    return ngram_join.similarity_join(documents(spark, folder))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order, and how many good and toxic documents that takes."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"), "toxic")
    docs = documents(spark, folder)
    counts = filter_audit.failure_counts(docs, filter_audit.failed_text_filters(F.col("text")), labels)
    return filter_audit.audit_filters(counts, filter_audit.TEXT_FILTERS + filter_audit.COPY_FILTER)
