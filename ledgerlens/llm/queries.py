"""Corpus jobs: each operator applied to a whole table of a folder, returning digests of what
it made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import workspace
from . import (decontaminate, host_reputation, packing, page_text, pivot_clusters, quality_trees, sentence_spans,
               shingle_join, source_divergence, token_counts, token_files, toxicity, vector_links)
from .frames import table
from .tokens import vocabulary_path

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item's shingles."""
    return decontaminate.contaminated_documents(table(spark, base, "documents"), table(spark, base, "benchmark"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the passages that stand earlier in the corpus."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    return sentence_spans.without_repeats(documents)


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_texts(table(spark, base, "pages"))


def token_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus to token files, read them back, and give each document's place,
    length and checksum there."""
    path = workspace(spark, "token_files")
    token_files.write_token_files(table(spark, base, "documents"), path, vocabulary_path())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by rules for its URL, else by its host's reputation.

    A page's URL names the document it shows, whose quality label is the page's outcome.
    """
    pages = table(spark, base, "pages")
    shown = F.regexp_extract(host_reputation.url_path(F.col("url")), r"/(\d{1,18})(?:[/.]|$)", 1)
    outcomes = pages.select("url", F.when(shown != "", shown).cast("long").alias("doc_id"))
    labelled = outcomes.join(table(spark, base, "labels"), "doc_id").select("url", (1 - F.col("quality")).alias("bad"))
    return host_reputation.judge_urls(pages, labelled, URL_RULES)


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.9."""
    return vector_links.near_duplicate_vectors(table(spark, base, "embeddings"))


def _remainder(parts: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's quality; a quarter of the labels is held out from learning."""
    documents, held_out = table(spark, base, "documents"), _remainder(4) == 2
    model = quality_trees.fit_quality(documents, table(spark, base, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), quality_trees.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality_trees.KEEP_SCORE).cast("int")))


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents whose five-word shingles overlap by at least 80 per cent."""
    return shingle_join.similar_documents(table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's toxicity; a third of the labels is held out from learning."""
    documents, held_out = table(spark, base, "documents"), _remainder(3) == 1
    network = toxicity.fit_toxicity(documents, table(spark, base, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), network).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int")))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, base, "documents"), vocabulary_path())


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """How far each language's sources differ in their words, and by which ones."""
    return source_divergence.source_divergence(table(spark, base, "documents"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Assign every embedding to one of eight clusters."""
    return pivot_clusters.cluster_vectors(table(spark, base, "embeddings"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count the tokens of every document's whole text."""
    return token_counts.with_token_counts(table(spark, base, "documents"), vocabulary_path(name="word_bpe_49k.json"))
