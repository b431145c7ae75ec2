"""The corpus operators applied to a store's tables, one function ``(spark, root)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm import (decontaminate, fertility, infilling, jaccard, language_model, lines, mixture, phrases, products,
                        quality, toxicity, warc)
from pomona.session import scratch_path
from pomona.sources.tables import table_location


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(root, name))


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the document id as text, modulo ``divisor``: a fixed split of the documents."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a class bigram model learnt from six sevenths
    of the documents; ``held_out`` marks the others."""
    return language_model.class_bigram_scores(read(spark, root, "documents"), id_remainder(7) == 2)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word sequences."""
    return jaccard.jaccard_components(read(spark, root, "documents"), words=4, percent=85)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3 by source takes of each document."""
    return mixture.mix_sources(read(spark, root, "documents")).drop("copies")


def tokeniser_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and tokeniser measures of every document, and whether it is kept."""
    return fertility.fertility_rules(read(spark, root, "documents"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to WARC archives, equal pages once, and reports what they hold."""
    warc.register(spark)
    path = scratch_path(spark, "archive")
    records = warc.with_revisits(read(spark, root, "pages"), F.col("html").cast("binary"))
    records.write.format("warc").mode("append").save(path)
    page = {name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long") for name in ("record_id", "refers_to")}
    return (spark.read.format("warc").load(path).where(F.col("record_type").isin("response", "revisit"))
            .select(page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page["refers_to"].alias("refers_to"), F.col("target_uri").alias("url"), "intact"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by its toxic passages, learnt from three quarters of the labels."""
    return toxicity.toxicity_scores(read(spark, root, "documents"), read(spark, root, "labels"), id_remainder(4) == 2)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is good, from its text, its source and its language there."""
    return quality.quality_posteriors(read(spark, root, "documents"), read(spark, root, "labels"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the passages that an earlier document, or the same one further up, holds already."""
    return lines.remove_repeated_passages(read(spark, root, "documents"))


def template_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the lines whose template recurs across different documents."""
    return lines.drop_template_lines(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row per document and benchmark item that it holds."""
    found = decontaminate.find_leaks(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hang together most."""
    return phrases.collocations(read(spark, root, "documents"))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged for infilling, with digests of the result and of the text restored from it."""
    moved = infilling.fill_in_middle(read(spark, root, "documents").select("doc_id", "text"))
    original = infilling.restored(F.col("text"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *[
        F.sha2(text.cast("binary"), 256).alias(name) for text, name in ((F.col("text"), "output_sha256"), (original, "restored_sha256"))])


def closest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the largest inner product with every hundredth one."""
    vectors = read(spark, root, "embeddings")
    return products.top_products(vectors.where("vec_id % 100 = 0"), vectors)
