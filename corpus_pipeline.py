"""Turns a table of raw documents into a training mix, stage by stage.

    from corpus_pipeline import run
    mix = run(spark, "s3a://bucket/store")

``run`` reads ``documents``, ``labels`` and ``benchmark`` under the given folder. Every stage writes
its documents as Parquet to the cluster's shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm import decontaminate, jaccard, lines, mixture, quality
from pomona.llm.jobs import read
from pomona.llm.tables import written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")  # of ``documents``


def pack(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, and all others in ``extra``, so that no operator's names clash with theirs."""
    extra = [c for c in docs.columns if c not in COLUMNS]
    return docs.select(*COLUMNS, (F.struct(*extra) if extra else F.lit(True)).alias("extra"))


def unpack(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[c if c in COLUMNS else F.col("extra")[c].alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    judged = quality.quality_posteriors(pack(docs), read(spark, sf_dir, "labels"), keep=(*COLUMNS[1:], "extra"))
    return unpack(judged.where("kept"), docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the lines whose template recurs across different documents."""
    shorter = lines.drop_template_lines(pack(docs))
    n_chars = F.when(F.size("dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return unpack(shorter.withColumn("n_chars", n_chars), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of repeated rows one stays; different texts under one id are judged together.
    """
    groups = jaccard.jaccard_components(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    kept = pack(docs).join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    return unpack(kept.dropDuplicates(["doc_id", "text"]), docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.find_leaks(pack(docs), read(spark, sf_dir, "benchmark"))
    return unpack(found.where(F.size("leaks") == 0), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document once per copy taken, numbered by ``epoch`` from 1.

    An ``epoch`` column that ``docs`` has already is replaced.
    """
    packed = pack(docs).withColumn("copy", F.xxhash64("text"))
    taken = (mixture.mix_sources(packed, keep=("copy",)).groupBy("doc_id", "copy").agg(F.sum("copies").alias("copies"))
             .where("copies > 0").withColumnsRenamed({"doc_id": "id", "copy": "own"}))
    once = packed.dropDuplicates(["doc_id", "copy"]).join(
        taken, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("own")))
    others = [c if c in COLUMNS else F.col("extra")[c].alias(c) for c in docs.columns if c != "epoch"]
    return once.select(*others, F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("epoch"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
