"""The corpus operators applied to the tables of a folder, each to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm import (bpe, centroids, decontaminate, language, ngram_join, quality,
                            resample, sharding, surrogates, token_files, warc)
from pulseboard.llm.scratch import Scratch
from pulseboard.sources.tables import read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of them."""
    documents = read_table(spark, folder, "documents")
    held_out = language.held_out(F.col("doc_id"))
    model = language.train(documents.where(~held_out).select("doc_id", "text", "lang"))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                        "letters_by_language")


def private_documents(spark: SparkSession, folder: str, key: str = "example-key") -> DataFrame:
    """All documents with personal data replaced; pass a secret ``key`` for real data."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_entities(documents, key, Scratch(spark, "surrogates"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Join all documents whose five-word shingles are at least 75 % alike into components."""
    return ngram_join.link_documents(read_table(spark, folder, "documents"),
                                     Scratch(spark, "similar"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the passages of all benchmark items in every document."""
    found = decontaminate.find_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
        Scratch(spark, "benchmark"))
    return decontaminate.judge(found)


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score the quality of every document, learning from the labels of four fifths of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = language.held_out(F.col("doc_id"))
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = quality.train(documents, labels.select("doc_id", F.col("quality").alias("label")))
    scored = quality.add_score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and return the count and both digests."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.round_trip_digests(documents, keep_text=False)


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files, read them back, and return their places."""
    scratch = Scratch(spark, "tokens")
    documents = read_table(spark, folder, "documents")
    manifest = token_files.write_token_files(documents, scratch.path("files"))
    return token_files.read_documents(scratch.save(manifest, "manifest"))


def page_archive(spark: SparkSession, folder: str,
                 captured_at: str = "2025-07-15T00:00:00Z") -> DataFrame:
    """Write every page to WARC archives and return what a reader finds in them."""
    scratch = Scratch(spark, "warc")
    pages = warc.mark_revisits(read_table(spark, folder, "pages"))
    manifest = warc.write_archives(pages, scratch.path("archives"), captured_at)
    records = warc.read_archives(scratch.save(manifest, "manifest"), with_html=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type",
                          "refers_to")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal every document to one of 16 shards of nearly equal bytes."""
    dealt = sharding.assign_shards(read_table(spark, folder, "documents"), Scratch(spark, "shards"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of all long enough documents, those like the benchmark's texts above all."""
    return resample.resample(read_table(spark, folder, "documents"),
                             read_table(spark, folder, "benchmark"), Scratch(spark, "resample"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings around eight centroids."""
    found = centroids.cluster_vectors(read_table(spark, folder, "embeddings"),
                                      Scratch(spark, "clusters"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        centroids.centroid_digest(F.col("centroid")).alias("centroid_sha256"))
