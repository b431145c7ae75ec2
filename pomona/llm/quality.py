"""Document quality by hierarchical empirical Bayes: the text itself, its site and its section.

A logistic model of the text's surface gives each document's own probability of being good. Sites
and their sections add what is known about their other documents: a section's rate is shrunk
towards its site's, and a site's towards the global rate, the more so the fewer documents it has
and the less sites differ. The shrinkage is estimated from the data by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.tables import written
from pomona.llm.toxicity import fit_logistic
from pomona.llm.words import distinct_within, find_words, hash_spans, lists, lower_case, text_slices

_BYTE = np.arange(256)
_KINDS = {
    "upper": (_BYTE >= 65) & (_BYTE <= 90),
    "digits": (_BYTE >= 48) & (_BYTE <= 57),
    "stops": np.isin(_BYTE, list(b".,;:")),
    "symbols": np.isin(_BYTE, list(b"#*$%&|<>{}[]\\^~=_+@/")),
    "calls": np.isin(_BYTE, list(b"!?")),
    "lines": _BYTE == 10,
}
N_FEATURES = len(_KINDS) + 5


def surface(texts) -> np.ndarray:
    """Shares of kinds of characters, word lengths, repetition and length of each text."""
    words, data = find_words(texts), texts.data
    n, counts = len(texts), np.maximum(words.counts, 1)
    size = np.maximum(np.diff(texts.offsets), 1)
    text = words.text
    columns = []
    for kind in _KINDS.values():
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        columns.append(np.sqrt((sums[texts.offsets[1:]] - sums[texts.offsets[:-1]]) / size))
    length = (words.ends - words.starts).astype(float)
    mean = np.bincount(text, length, n) / counts
    spread = np.sqrt(np.maximum(np.bincount(text, length ** 2, n) / counts - mean ** 2, 0))
    distinct = distinct_within(hash_spans(lower_case(data), words.starts, words.ends), words.counts)[1]
    # Texts repeat common words more the longer they are, so the share is taken against the length.
    columns += [mean / 10, spread / 10, np.log(np.maximum(distinct, 1)) / np.log(counts + 1.0),
                np.log1p(words.counts) / 10, (words.counts < 20).astype(float)]
    return np.column_stack(columns)


def _surfaces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            part = batch.slice(texts.first, len(texts))
            x = surface(texts)
            yield pa.record_batch({"doc_id": part.column("doc_id"), "site": part.column("site"),
                                   "section": part.column("section"), "row": part.column("row"),
                                   "x": lists(x.ravel(), np.full(len(x), N_FEATURES), pa.float64())})


def _logit(p):
    return F.log(p / (1 - p))


def _moments(rates: DataFrame, prior: str, count: str, total: str) -> tuple[float, float, float]:
    """Moments of group rates around their prior: observed spread, and that expected by chance."""
    rate = F.col(total) / F.col(count)
    row = rates.agg(F.sum(F.col(count) * F.pow(rate - F.col(prior), 2)), F.sum(F.col(prior) * (1 - F.col(prior))),
                    F.sum(count)).first()
    return tuple(float(v or 0) for v in row)


def _strength(observed: float, chance: float, documents: float) -> float:
    """Documents that the prior of a group counts for: many when groups differ as by chance."""
    between = max((observed - chance) / max(documents, 1.0), 1e-4)
    return float(np.clip(0.2 / between, 5, 2000))


def quality_posteriors(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                       max_training_rows: int = 20_000, threshold: float = 0.5, keep: tuple[str, ...] = ()) -> DataFrame:
    """Probability that each document of ``docs`` (``doc_id``, ``text``, ``site``, ``section``) is good.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) teach the text model; at most ``max_training_rows``
    labelled documents, chosen by a hash of their id, are used. Returns doc_id, site_rate,
    section_rate (shrunk shares of good documents), text_probability, probability and kept
    (probability at least ``threshold``), and the columns named in ``keep``. Sections are those of
    one site. Null and empty texts are judged like very short ones. Null sites and sections are
    groups of their own. Without labels, everything is kept.
    """
    base = docs.select("doc_id", "text", F.col(site).cast("string").alias("site"),
                       F.col(section).cast("string").alias("section"), F.struct("doc_id", *keep).alias("row"))
    measured = written(base.mapInArrow(_surfaces, "doc_id long, site string, section string, "
                                       f"row {base.schema['row'].dataType.simpleString()}, x array<double>"), "surface")
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows))
    sample = measured.select("doc_id", "x").join(F.broadcast(chosen), "doc_id").select("x", "y").toArrow()
    if sample.num_rows:
        x = np.array(sample.column("x").to_pylist())
        centre, scale = x.mean(0), x.std(0) + 1e-3
        w = fit_logistic(np.column_stack([(x - centre) / scale, ((x - centre) / scale) ** 2]),
                         (sample.column("y").to_numpy() > 0).astype(float))
    else:
        centre, scale, w = np.zeros(N_FEATURES), np.ones(N_FEATURES), np.append(np.zeros(2 * N_FEATURES), 10.0)

    z = F.lit(float(w[-1]))
    for i in range(N_FEATURES):
        v = (F.col("x")[i] - F.lit(float(centre[i]))) / F.lit(float(scale[i]))
        z = z + v * F.lit(float(w[i])) + v * v * F.lit(float(w[N_FEATURES + i]))
    p = 1 / (1 + F.exp(-F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))))
    judged = measured.withColumn("p", p).drop("x")

    sections = written(judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("good")), "sections")
    documents, good = sections.agg(F.sum("n"), F.sum("good")).first()
    overall = min(max((good or 0.5) / (documents or 1), 1e-3), 1 - 1e-3)
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good")).withColumn("prior", F.lit(overall))
    a = _strength(*_moments(sites, "prior", "site_n", "site_good"))
    sites = sites.withColumn("site_rate", (F.col("site_good") + a * overall) / (F.col("site_n") + a)).select(
        F.col("site").alias("s"), "site_rate")
    rated = sections.join(sites, F.col("site").eqNullSafe(F.col("s")))
    b = _strength(*_moments(rated, "site_rate", "n", "good"))
    rated = rated.select("s", F.col("section").alias("t"), "site_rate",
                         ((F.col("good") + b * F.col("site_rate")) / (F.col("n") + b)).alias("section_rate"))
    joined = judged.join(rated, F.col("site").eqNullSafe(F.col("s")) & F.col("section").eqNullSafe(F.col("t")))
    clip = F.least(F.greatest("section_rate", F.lit(1e-3)), F.lit(1 - 1e-3))
    odds = _logit(F.col("p")) + _logit(clip) - float(np.log(overall / (1 - overall)))
    return (joined.withColumn("probability", 1 / (1 + F.exp(-odds)))
            .select("row.*", "site_rate", "section_rate", F.col("p").alias("text_probability"), "probability",
                    (F.col("probability") >= threshold).alias("kept")))
