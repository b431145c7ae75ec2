from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from pomona.llm.infilling import fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text, seed=42):
    """Units, form, prefix and middle lengths and output, written out step by step."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return len(units), "plain", None, None, text
    if d % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_plain_python_and_restores_every_text(spark):
    shapes = ["a b c d e f", "  lead and trail \n\t", "é ñ 😀 à la carte", "one", "holds <S> a mark", " \n", "", None,
              "x" * 5000 + " y", "many words " * 3000, "< S> <PS> P> <M"]
    docs = [(i, shapes[i % len(shapes)], i) for i in range(400)] + [(None, "no id but words", 1), (5, shapes[5], 5)]
    df = fill_in_middle(spark.createDataFrame(docs, "doc_id long, text string, n int"))
    rows = df.withColumn("original", restored(F.col("text"), F.col("form"))).collect()
    got = sorted((repr(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, r.text, r.original) for r in rows)
    assert got == sorted((repr(i), *plainly(i, t), t or "") for i, t, _ in docs)
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert fill_in_middle(odd_docs).count() == odd_docs.count()
    assert fill_in_middle(no_docs).collect() == []


def test_other_marks_and_shares(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some . words <P> here").alias("text"))
    marks = ("[.", ".*", "|")
    out = fill_in_middle(docs, plain_percent=0, spm_percent=0, marks=marks)
    rows = out.select("form", restored(F.col("text"), F.col("form"), marks).alias("original")).distinct().collect()
    assert [tuple(r) for r in rows] == [("psm", "some . words <P> here")]
