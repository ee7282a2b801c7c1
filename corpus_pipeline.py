"""Cleaning a corpus for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept, and its result is
stored before the next one starts, so a lost executor costs only a stage's tasks.
All stages but the last return the columns of ``documents``; the last adds the
token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import bpe, decontaminate, language, ngram_join, surrogates
from pulseboard.llm.scratch import Scratch
from pulseboard.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters; set ``lang`` where it is missing.

    It stays null where no language can be told, as in a corpus without any labels.
    """
    model = language.train(docs.select("doc_id", "text", "lang"))
    found = language.identify(docs, model).where(
        (F.col("lang_pred") != "und") | F.col("text").rlike(r"\p{L}"))
    told = F.nullif("lang_pred", F.lit("und"))
    return found.withColumn("lang", F.coalesce("lang", told)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of similar ones."""
    linked = ngram_join.link_documents(docs, Scratch(spark, "pipeline-similar"))
    extra = linked.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a noticeable share of benchmark passages."""
    # The key stands in for the id, so that documents without an id are dropped too.
    keyed = docs.select(decontaminate.row_key().alias("doc_id"), "text")
    found = decontaminate.judge(decontaminate.find_passages(
        keyed, read_table(spark, sf_dir, "benchmark"), Scratch(spark, "pipeline-benchmark")))
    spoiled = found.where("contaminated").select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", decontaminate.row_key()).join(
        spoiled, "_key", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates under the key in ``SURROGATE_KEY``."""
    key = os.environ.get("SURROGATE_KEY", "example-key")
    private = surrogates.replace_entities(docs, key, Scratch(spark, "pipeline-surrogates"))
    return private.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{place}")
        if place:
            scratch.drop(f"stage-{place - 1}")
    return docs
