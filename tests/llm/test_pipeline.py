"""The corpus pipeline, stage by stage, on a small table."""

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from wattline.llm.common import documents, stored


def test_stages_keep_columns_and_only_remove_rows(spark, small):
    docs, sizes = documents(spark, small), []
    columns = docs.columns
    for name, stage in pipeline.STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, small), "test-stage")
        assert docs.columns == columns, name
        assert docs.select("doc_id").exceptAll(before.select("doc_id").distinct()).distinct().join(before, "doc_id", "left_anti").count() == 0
        sizes.append(docs.count())
    assert sizes[0] > 0.95 * documents(spark, small).count() and sizes[0] > sizes[1] > sizes[2] > 0
    last = pipeline.STAGES[-1][1](spark, docs, small)
    assert last.count() == sizes[-1]


def test_stages_accept_no_documents(spark, small):
    empty = stored(documents(spark, small).limit(0), "test-empty")
    for name, stage in pipeline.STAGES:
        assert stage(spark, empty, small).count() == 0, name


def test_language_stage_without_labels_and_with_foreign_text(spark, small):
    docs = documents(spark, small)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert pipeline.known_language(spark, unlabelled, small).count() == docs.count()
    # One language is labelled; text in another script is in none that is known.
    english = docs.where("lang = 'en'")
    foreign = english.limit(3).withColumn("text", F.lit("это придуманный текст для проверки языка")).withColumn("lang", F.lit(None).cast("string"))
    kept = stored(pipeline.known_language(spark, english.unionByName(foreign), small), "test-language")
    assert kept.where("lang is null").count() == 0 and kept.count() > 0.95 * english.count()
