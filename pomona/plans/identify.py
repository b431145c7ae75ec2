"""Identification jobs: nearest stored images, votes, exemplars and self-consistency."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.functions import paths as P
from pomona.functions import vectors as V
from pomona.operators import catalog as C
from pomona.operators import cells
from pomona.operators import neighbours as N
from pomona.operators import service_log as S
from pomona.operators.index import update_index
from pomona.operators.topk import Apart
from pomona.plans.catalog import training_catalog
from pomona.plans.features import dense_shards
from pomona.session import cut
from pomona.sources.tables import read_table
from pomona.sources.versions import output_folder

DIM = 100


def references(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labelled stored vectors of 100 values with a non-zero norm: the search's
    references.
    """
    return N.reference_set(dense_shards(spark, root), DIM)


def numbered_references(spark: SparkSession, root: str) -> DataFrame:
    """The references, each with a ``probe_id`` of its own, for searches among themselves."""
    return cut(references(spark, root).withColumn("probe_id", F.monotonically_increasing_id()))


def valid_probes(spark: SparkSession, root: str) -> DataFrame:
    """Probes whose vector is non-null, has 100 non-null values and a non-zero norm."""
    probes = read_table(spark, root, "probe_vectors")
    return probes.where(V.is_usable("pca_features", DIM)).select(
        "probe_id", F.col("pca_features").alias("vec"))


def knn_neighbours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` stored images nearest each valid probe by cosine distance, ranked from 1 (ties
    by path).
    """
    return N.knn(valid_probes(spark, root), references(spark, root), k, DIM)


def knn_classify(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """One row per probe: the majority label of its ``k`` nearest stored images (ties to the
    best rank), the vote share, the neighbours, or an error for invalid probes or an empty
    store.
    """
    probes = read_table(spark, root, "probe_vectors").select("probe_id", "pca_features")
    return N.classify(probes, references(spark, root), k, DIM)


def approx_knn_neighbours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Approximate ``k`` nearest stored images per valid probe, with exact distances, from an
    inverted-file search that scans only the cells nearest each probe. The cells are a stored index,
    which is fitted once and then only follows changes of the stored images."""
    refs = references(spark, root)
    index = update_index(refs, output_folder(spark, root, "reference_index"))
    return cells.approx_knn(valid_probes(spark, root), refs, k, index=index)


def nearest_rule_classify(spark: SparkSession, root: str) -> DataFrame:
    """Each valid probe's single best match: its label and cosine similarity as confidence."""
    return N.nearest_rule(N.knn(valid_probes(spark, root), references(spark, root), 1, DIM))


def leave_one_out_accuracy(spark: SparkSession, root: str, k: int = 5,
                           approximate: bool = False) -> DataFrame:
    """Per category: references, how many the vote of their ``k`` nearest other references
    puts back in their own category (same path excluded), and the accuracy.

    The exact check rules out most pairs by cells of similar images; ``approximate=True`` only
    searches the cells nearest each image, for collections where that is still too much.
    """
    refs = numbered_references(spark, root)
    probes = refs.select("probe_id", "vec", F.col("path").alias("own_path"), F.col("label").alias("own_label"))
    neighbours = (cells.approx_knn(probes, refs, k, exclude="own_path") if approximate
                  else N.knn(probes, refs, k, DIM, exclude="own_path"))
    voted = N.vote(neighbours)
    judged = probes.select("probe_id", "own_label").join(voted, "probe_id", "left")
    return (judged.groupBy(F.col("own_label").alias("label"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_if(F.col("prediction") == F.col("own_label")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("items")))


def refusal_thresholds(spark: SparkSession, root: str, thresholds: int = 50) -> DataFrame:
    """From which distance on an identification should be refused: hundredths of distance from 1.

    Each stored image is tested twice as a new photo: against all other images, and as if its category
    were missing from the collection. Per threshold: ``items``, and how many of them lie within it of their
    nearest image in either test (``known_accepted``, ``unknown_accepted``). A good threshold accepts most known
    photos and few unknown ones. Rows of one path are never compared with each other.
    """
    refs = numbered_references(spark, root)
    nearest = cells.nearest_distances(refs)
    tested = nearest.select(F.explode(F.array(*[
        F.struct(F.round(name, 12).alias("distance"), F.lit(name == "unknown").alias("unknown"))
        for name in ("known", "unknown")])).alias("_t")).select("_t.*").where(F.col("distance") < cells.FARTHEST)
    above = F.ceil(F.col("distance") * 100)  # rounding can lift it past the threshold that the distance equals
    first = F.greatest(F.when(F.col("distance") <= (above - 1) / 100, above - 1).otherwise(above), F.lit(1))
    counts = tested.groupBy(first.alias("threshold")).agg(
        F.count_if(~F.col("unknown")).alias("known"), F.count_if("unknown").alias("unknown"))
    none = F.lit(0).cast("long")
    steps = spark.range(1, thresholds + 1).select(F.col("id").alias("threshold"), none.alias("known"), none.alias("unknown"))
    until = Window.orderBy("threshold").rangeBetween(Window.unboundedPreceding, 0)  # a row per threshold
    return (steps.unionByName(counts.where(F.col("threshold") <= thresholds)).groupBy("threshold").agg(
        F.sum("known").alias("known"), F.sum("unknown").alias("unknown")).select(
        F.col("threshold").cast("int").alias("threshold"), F.lit(refs.count()).alias("items"),
        F.sum("known").over(until).alias("known_accepted"), F.sum("unknown").over(until).alias("unknown_accepted")))


def nearest_earlier_probe(spark: SparkSession, root: str) -> DataFrame:
    """For every valid submitted photo, the most similar one submitted before it.

    An earlier answer could have served a photo whose ``distance`` (9 decimals) is near 0. Of equally
    similar photos the latest counts, then the one with the larger id; ``same_source`` tells whether both
    came from the same file. A photo without earlier ones gets nulls.
    """
    photos = read_table(spark, root, "probe_vectors").unionByName(read_table(spark, root, "resubmitted_probes"))
    photos = cut(photos.where(V.is_usable("pca_features", DIM)).select(
        "probe_id", "source", F.col("pca_features").alias("vec"), F.unix_micros("submitted_at").alias("at")))

    def falling(column: str):  # texts of equal length whose order is that of falling numbers
        return F.lpad((F.lit(2 ** 63 - 1).cast("decimal(20,0)") - F.col(column)).cast("string"), 20, "0")

    # Ties between references go to the smaller path, so it starts with the latest time.
    refs = photos.select(F.concat(falling("at"), falling("probe_id")).alias("path"), falling("at").alias("label"), "vec")
    later = Apart(("own_at",), lambda at, paths, labels: labels <= at, decimals=9)
    found = N.knn(photos.select("probe_id", "vec", falling("at").alias("own_at")), refs, 1, DIM, exclude=later)
    earlier = photos.select(F.concat(falling("at"), falling("probe_id")).alias("path"), F.col("probe_id").alias("earlier_probe_id"),
                            F.col("source").alias("earlier_source"))
    matched = found.select("probe_id", "path", (F.round("distance", 9) + 0.0).alias("distance")).join(earlier, "path")
    return photos.select("probe_id", "source").join(matched, "probe_id", "left").select(
        "probe_id", "earlier_probe_id", "distance", (F.col("source") == F.col("earlier_source")).alias("same_source"))


def probe_distance_daily(spark: SparkSession, root: str) -> DataFrame:
    """How far arriving photos lie from the collection, per UTC day of arrival.

    For every valid probe, the cosine distance to its nearest stored image; per day the
    probes matched, the mean, the nearest-rank median and 90th percentile, and the largest
    distance. Rising distances mean new photos drift away from what the collection holds.
    """
    probes = read_table(spark, root, "probe_vectors").where(V.is_usable("pca_features", DIM))
    nearest = N.knn(probes.select("probe_id", F.col("pca_features").alias("vec")),
                    references(spark, root), 1, DIM)
    dated = probes.select("probe_id", P.utc_day("submitted_at").alias("day")).join(
        nearest.select("probe_id", "distance"), "probe_id")
    stats = dated.groupBy("day").agg(F.count(F.lit(1)).alias("probes"),
                                     F.avg("distance").alias("mean_distance"),
                                     F.max("distance").alias("max_distance"))
    pct = S.nearest_rank_percentiles(dated, "day", "distance",
                                     {"p50_distance": 50, "p90_distance": 90})
    return stats.join(pct, "day", "left").select("day", "probes", "mean_distance", "p50_distance",
                                                 "p90_distance", "max_distance")


def served_local_agreement(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Checks the identification service against the batch vote on the same photos.

    For every answered call (copies once) whose photo key is a stored reference image, the
    batch prediction is the vote of that image's ``k`` nearest other references (same path
    excluded, as in the leave-one-out check). One row per such call and stored vector:
    ``call_id, source_key, served_prediction, local_prediction, agrees``.
    """
    answered = (S.parse_responses(read_table(spark, root, "inference_calls"), "source_key")
                .where(F.col("status") == "ok")
                .select("call_id", "source_key", F.col("prediction").alias("served_prediction")))
    refs = numbered_references(spark, root)
    asked = answered.select(F.col("source_key").alias("_key")).distinct()
    probes = (refs.withColumn("_key", P.key_of_uri("path")).join(asked, "_key", "left_semi")
              .select("probe_id", "vec", F.col("path").alias("own_path"), "_key"))
    voted = N.vote(N.knn(probes.select("probe_id", "vec", "own_path"), refs, k, DIM,
                         exclude="own_path"))
    local = probes.select("probe_id", "_key").join(
        voted.select("probe_id", F.col("prediction").alias("local_prediction")), "probe_id", "left")
    return (answered.join(local, answered["source_key"] == local["_key"])
            .select("call_id", "source_key", "served_prediction", "local_prediction",
                    (F.col("served_prediction") == F.col("local_prediction")).alias("agrees")))


def unlisted_probe_sources(spark: SparkSession, root: str) -> DataFrame:
    """Probes whose source photo is neither in the listing nor an upload, so requests that point
    at deleted or unknown photos."""
    listed = read_table(spark, root, "bucket_objects").select(F.col("path").alias("source"))
    uploaded = read_table(spark, root, "uploads").select(F.concat(F.lit("uploads/"), "file_name"))
    probes = read_table(spark, root, "probe_vectors")
    return probes.join(listed.union(uploaded), "source", "left_anti").select("probe_id", "submitted_at", "source")


def probe_source_repeats(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Photos submitted more than once and how their identifications differ, to spot unstable
    answers.

    One row per source: ``probes``, ``identified`` ones, their distinct ``predictions`` and the
    smallest and largest confidence.
    """
    probes = read_table(spark, root, "probe_vectors").union(read_table(spark, root, "resubmitted_probes"))
    repeated = (probes.where("source IS NOT NULL").groupBy("source").agg(F.count(F.lit(1)).alias("probes"))
                .where("probes > 1"))
    asked = cut(probes.join(repeated, "source", "left_semi").select(
        F.monotonically_increasing_id().alias("probe_id"), "source", "pca_features"))
    classified = N.classify(asked, references(spark, root), k, DIM).drop("top5", "error")
    answers = asked.select("probe_id", "source").join(classified, "probe_id")
    return answers.groupBy("source").agg(
        F.count(F.lit(1)).alias("probes"), F.count("prediction").alias("identified"),
        F.array_sort(F.collect_set("prediction")).alias("predictions"),
        F.min("confidence").alias("min_confidence"), F.max("confidence").alias("max_confidence"))


def category_centroids(spark: SparkSession, root: str) -> DataFrame:
    """A profile of each category in the reduced space, to spot mislabelled or mixed ones.

    Over the references (distinct labelled usable stored vectors): the component-wise mean
    vector of each category, its images, and the mean and largest cosine distance of its
    images to that mean, with the farthest image (ties to the larger path). Means combine
    partially before their shuffle; each image then meets its category's single mean row.
    """
    refs = references(spark, root)
    centroids = refs.groupBy("label").agg(
        Summarizer.mean(array_to_vector("vec")).alias("_c")).select(
        "label", vector_to_array("_c").alias("centroid"))
    scored = refs.join(centroids, "label").select(
        "label", "path", V.cosine_distance("vec", "centroid").alias("distance"))
    profile = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("images"), F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
        F.max_by("path", F.struct("distance", "path")).alias("farthest_path"))
    return profile.join(centroids, "label").select(
        "label", "images", "mean_distance", "max_distance", "farthest_path", "centroid")


def prediction_exemplars(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """First ``n`` listed objects of each probe's predicted category, images kept."""
    predicted = knn_classify(spark, root).where(F.col("prediction").isNotNull())
    listed = C.first_per_group(training_catalog(spark, root).where("label IS NOT NULL"), n)
    shown = listed.where("is_image").select(F.col("label").alias("prediction"), "position", "path")
    return predicted.select("probe_id", "prediction").join(shown, "prediction").select(
        "probe_id", "position", "path")


_REFS = """
WITH dense AS (
  SELECT path, label,
    CASE WHEN pca_features IS NULL THEN NULL
         WHEN pca_features.type = 1 THEN pca_features.values
         WHEN pca_features.type = 0 THEN
           list_transform(range(pca_features.size),
             lambda i: coalesce(pca_features.values[list_position(pca_features.indices, i::INTEGER)], 0.0))
    END AS vec
  FROM feature_vectors),
refs AS (
  SELECT DISTINCT path, label, vec FROM dense
  WHERE label IS NOT NULL AND vec IS NOT NULL AND len(vec) = 100 AND list_count(vec) = 100
    AND list_sum(list_transform(vec, lambda x: x * x)) > 0),
probes AS (
  SELECT probe_id, pca_features AS vec FROM probe_vectors
  WHERE pca_features IS NOT NULL AND len(pca_features) = 100 AND list_count(pca_features) = 100
    AND list_sum(list_transform(pca_features, lambda x: x * x)) > 0),
scored AS (
  SELECT p.probe_id, r.path, r.label,
    1 - list_dot_product(p.vec, r.vec) / (sqrt(list_dot_product(p.vec, p.vec)) * sqrt(list_dot_product(r.vec, r.vec))) AS distance
  FROM probes p, refs r),
nb AS (
  SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY round(distance, 12), path) AS rank,
         path, label, distance
  FROM scored QUALIFY rank <= 5)
"""

KNN_NEIGHBOURS_SQL = _REFS + "SELECT probe_id, rank, path, label, distance FROM nb"

NEAREST_RULE_CLASSIFY_SQL = _REFS + """
SELECT probe_id, label AS prediction, 1 - distance AS confidence FROM nb WHERE rank = 1
"""

KNN_CLASSIFY_SQL = _REFS + """
, votes AS (
  SELECT probe_id, label, count(*) AS votes, min(rank) AS best FROM nb GROUP BY probe_id, label),
pick AS (
  SELECT probe_id, label AS prediction, votes FROM votes
  QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY votes DESC, best) = 1),
found AS (SELECT probe_id, count(*) AS n,
          list({'rank': rank, 'label': label, 'distance': distance} ORDER BY rank) AS top5
          FROM nb GROUP BY probe_id),
has_refs AS (SELECT count(*) > 0 AS any_ref FROM refs)
SELECT pv.probe_id, pick.prediction, pick.votes / found.n AS confidence,
       coalesce(found.top5, []) AS top5,
       CASE WHEN pv.probe_id NOT IN (SELECT probe_id FROM probes) THEN 'invalid_vector'
            WHEN pick.prediction IS NULL THEN 'no_references' END AS error
FROM probe_vectors pv LEFT JOIN pick USING (probe_id) LEFT JOIN found USING (probe_id)
"""

REFUSAL_THRESHOLDS_SQL = _REFS + """
, pairs AS (
  SELECT a.path, a.label, a.vec, round(1 - list_dot_product(a.vec, b.vec)
           / (sqrt(list_dot_product(a.vec, a.vec)) * sqrt(list_dot_product(b.vec, b.vec))), 12) AS distance,
         a.label <> b.label AS other
  FROM refs a JOIN refs b ON a.path <> b.path),
nearest AS (SELECT min(distance) AS known, min(distance) FILTER (WHERE other) AS unknown FROM pairs GROUP BY path, label, vec)
SELECT t::INT AS threshold, (SELECT count(*) FROM refs) AS items,
  (SELECT count(*) FROM nearest WHERE known <= t / 100) AS known_accepted,
  (SELECT count(*) FROM nearest WHERE unknown <= t / 100) AS unknown_accepted
FROM range(1, 51) r(t)
"""

NEAREST_EARLIER_PROBE_SQL = """
WITH photos AS (
  SELECT * FROM (FROM probe_vectors UNION ALL BY NAME FROM resubmitted_probes)
  WHERE pca_features IS NOT NULL AND len(pca_features) = 100 AND list_count(pca_features) = 100
    AND list_sum(list_transform(pca_features, lambda x: x * x)) > 0),
scored AS (
  SELECT a.probe_id, b.probe_id AS earlier_probe_id, a.source = b.source AS same_source, b.submitted_at,
    round(1 - list_dot_product(a.pca_features, b.pca_features) / (sqrt(list_dot_product(a.pca_features, a.pca_features))
      * sqrt(list_dot_product(b.pca_features, b.pca_features))), 9) AS distance
  FROM photos a LEFT JOIN photos b ON b.submitted_at < a.submitted_at)
SELECT probe_id, earlier_probe_id, distance, same_source FROM scored
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY distance, submitted_at DESC, earlier_probe_id DESC) = 1
"""

PROBE_DISTANCE_DAILY_SQL = _REFS + """
, first AS (SELECT nb.probe_id, nb.distance, (timezone('UTC', pv.submitted_at))::DATE AS day
            FROM nb JOIN probe_vectors pv USING (probe_id) WHERE nb.rank = 1),
r AS (SELECT day, distance, row_number() OVER (PARTITION BY day ORDER BY distance) AS rn,
             count(*) OVER (PARTITION BY day) AS n FROM first)
SELECT day, count(*) AS probes, avg(distance) AS mean_distance,
       min(distance) FILTER (WHERE rn * 100 >= 50 * n) AS p50_distance,
       min(distance) FILTER (WHERE rn * 100 >= 90 * n) AS p90_distance,
       max(distance) AS max_distance
FROM r GROUP BY day
"""

CATEGORY_CENTROIDS_SQL = _REFS + """
, cells AS (SELECT label, i, avg(vec[i]) AS m FROM refs, range(1, 101) t(i) GROUP BY label, i),
cent AS (SELECT label, list(m ORDER BY i) AS centroid FROM cells GROUP BY label),
d AS (SELECT r.label, r.path,
        1 - list_dot_product(r.vec, c.centroid)
          / (sqrt(list_dot_product(r.vec, r.vec)) * sqrt(list_dot_product(c.centroid, c.centroid)))
          AS distance
      FROM refs r JOIN cent c USING (label))
SELECT d.label, count(*) AS images, avg(distance) AS mean_distance, max(distance) AS max_distance,
       first(path ORDER BY distance DESC, path DESC) AS farthest_path, any_value(c.centroid) AS centroid
FROM d JOIN cent c USING (label) GROUP BY d.label
"""

UNLISTED_PROBE_SOURCES_SQL = """
SELECT probe_id, submitted_at, source FROM probe_vectors p
WHERE NOT EXISTS (SELECT 1 FROM bucket_objects o WHERE o.path = p.source)
  AND NOT EXISTS (SELECT 1 FROM uploads u WHERE 'uploads/' || u.file_name = p.source)
"""
