"""Mix sources to target weights: how often each document goes into a training mix.

Every source gets a budget of words. Its documents are put in a random but fixed order, and the
running sum of their sizes is cut where the budget ends; a budget beyond the source's size repeats
the source in whole epochs first. Running sums are taken in two levels: over ranges of the random
key, then inside each range, so no source has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pomona.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
ROWS_IN_RANGE = 1_000


def source_targets(sizes: DataFrame, weight: Column, max_epochs: int) -> DataFrame:
    """Target words of each source (``source``, ``source_size``, ``documents``).

    The sources share the sum of all sizes by ``weight``, a column over ``place``, the source's
    place by name from 0 with null last. No target exceeds ``max_epochs`` times its source's size;
    what is cut off there goes to the others by weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    # Raise a common rate until the words are given out: sources fill up in the order of size per
    # weight, and the rate is final at the first that stays below its cap.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rated = (sizes.withColumn("place", F.row_number().over(named) - 1)
             .withColumn("weight", weight.cast("double"))
             .withColumn("cap", (F.col("source_size") * max_epochs).cast("double"))
             .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             .withColumn("open", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("rate", F.col("left") / F.col("open")))
    settled = F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))
    rate = F.first(settled, ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rated.withColumn("target", F.least("cap", F.coalesce(rate, F.lit(0.0)) * F.col("weight"))).select(
        "source", "source_size", "documents", "target")


def mix_sources(docs: DataFrame, weight: Column | None = None, max_epochs: int = 3, seed: int = 17,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``, ``source``) with what the mix takes.

    Returns doc_id, size (words), source_size, target (its source's words), copies (times the
    document is taken) and taken (words taken, ``copies`` times ``size``), and the columns named in
    ``keep``. By default the sources weigh 1, 2, 3 in turn. Taken words differ from a source's
    target by at most half of one document. The order depends on ``seed``, id and size only, so
    reruns agree; equal rows are interchangeable. Null and empty texts have size 0 and are taken in
    whole epochs only; a null source is a source of its own.
    """
    weight = F.col("place") % 3 + 1 if weight is None else weight
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = written(docs.select("doc_id", "source", size.alias("size"), *keep).withColumn(
        "key", F.xxhash64("doc_id", "size", F.lit(seed))), "sizes")
    sources = source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")), weight, max_epochs)

    # The source table has a row per source; ranges of the key cut large sources evenly.
    parts = F.ceil(F.col("documents") / ROWS_IN_RANGE)
    part = F.floor((F.shiftrightunsigned("key", 33) / F.lit(float(1 << 31))) * parts)
    placed = sized.withColumnRenamed("source", "own").join(
        sources, F.col("own").eqNullSafe(F.col("source"))).drop("own").withColumn("part", part)
    ranges = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("source").alias("s"), F.col("part").alias("p"),
                           F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("earlier"))
    inside = (Window.partitionBy("source", "part").orderBy(F.shiftrightunsigned("key", 33), "key", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("earlier") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    cut = (F.col("size") > 0) & (before + F.col("size") / 2 <= rest)
    return (placed.join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .withColumn("epochs", epochs)
            .withColumn("copies", (F.col("epochs") + cut.cast("long")).cast("long"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "copies", *keep))
