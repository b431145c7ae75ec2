from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CHANCE = random.Random(5)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = ["row", "extra", "copy", "copies", "id", "own", "first", "kept", "dropped", "leaks", "size", "n", "label"]


def prose(n: int) -> str:
    """Made-up words in lines of ten."""
    words = ["".join(CHANCE.choice("aeioulnrst") for _ in range(5)) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, n, 10))


def store(spark, folder, docs, labels, benchmark) -> str:
    tables = {"documents": docs, "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame(benchmark, "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def clashing(docs):
    return docs.withColumns({name: F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                             for name in CLASHING})


def test_each_stage_takes_effect(spark, tmp_path):
    """Ids from 100 are bad, near copies of 0 to 9, or hold a benchmark item; the others are clean."""
    clean = {i: prose(120) for i in range(60)}
    item = prose(30).replace("\n", " ") + ". " + prose(6) + "."
    texts = {i: f"{t}\nshared by user {i} on the old forum" if i < 30 else t for i, t in clean.items()}
    texts |= {100 + i: prose(120).replace(" ", " $$$ ") for i in range(30)}
    texts |= {200 + i: clean[i] + " end" for i in range(10)}
    texts |= {300 + i: f"{prose(60)}\n{item}\n{prose(40)}" for i in range(3)}
    docs = clashing(spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()], SCHEMA))
    root = store(spark, tmp_path, docs, [(i, int(not 100 <= i < 200), 0) for i in texts], [(1, item)])
    rows = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id: r.text for r in rows} == clean and len(rows) == len(clean)
    assert all(r.epoch == 1 and r.n_chars == len(r.text) for r in rows)
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in CLASHING)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_odd_rows_and_empty_tables(spark, odd_docs, tmp_path, name, stage):
    docs = clashing(odd_docs.withColumn("n_chars", F.length("text").cast("long")))
    root = store(spark, tmp_path, docs, [], [])
    last = stage is corpus_pipeline.mix
    given = {(r.doc_id, r.text) for r in docs.collect()}
    out = stage(spark, docs, root)
    assert out.columns == docs.columns + ["epoch"] * last
    got = {(r.doc_id, r.text) for r in out.collect()}
    assert got <= given
    if name in ("quality classifier", "line dedup", "benchmark decontamination"):  # nothing to learn or to find
        assert got == given
    if name == "n-gram Jaccard join":  # documents 4 and 5 have equal words
        assert given - got == {(5, "same  WORDS\there now")}
    assert stage(spark, docs.limit(0), root).collect() == []
