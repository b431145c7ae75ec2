"""Rearrange texts for infilling: a model sees what stands before and after a gap, then the gap.

A text is cut at two random places into prefix, middle and suffix. Each part follows a mark, either
in the order prefix, suffix, middle (psm) or suffix, prefix, middle (spm).
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"  # a word with the white space before it
UNITS = regex.compile(f"({UNIT})*+")
MARKS = ("<P>", "<S>", "<M>")


@F.pandas_udf(StructType([StructField(name, LongType()) for name in ("n", "first", "second")]))
def gap(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Units of each text and the characters before and up to the end of its gap.

    One match takes the whole text and keeps the end of every unit; ``one`` and ``other`` modulo the
    number of places choose among them.
    """
    rows = []
    for t, a, b in zip(text, one, other):
        ends = UNITS.fullmatch(t).ends(1)
        first, second = sorted((a % (len(ends) + 1), b % (len(ends) + 1)))
        rows.append((len(ends), ends[first - 1] if first else 0, ends[second - 1] if second else 0))
    return pd.DataFrame(rows, columns=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 42, plain_percent: int = 50, spm_percent: int = 80,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``text`` rearranged, and how it was done.

    Adds ``n`` (units), ``form`` (plain, psm or spm), and ``prefix_chars`` and ``middle_chars`` in
    code points, both null where the text stays plain. Columns of these names that ``docs`` has
    already are replaced. About ``plain_percent`` of the texts stay as they are, and so does every
    text that holds one of ``marks`` (prefix, suffix, middle); ``spm_percent`` of the others are spm.
    Choices hang on ``seed`` and the id alone, so reruns agree and repeated rows come out equal; a null
    id counts as an empty one. A null text becomes an empty one, which stays plain. A text is matched
    whole, which takes about 60 bytes of memory for each of its words.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains(text, F.lit(mark))
    form = (F.when((text == "") | marked | (draws[2] % 100 >= 100 - plain_percent), "plain")
            .when(draws[3] % 100 < spm_percent, "spm").otherwise("psm"))
    cut = docs.withColumns({"text": text, "form": form, "__gap": gap(text, draws[0], draws[1])})
    first, second = F.col("__gap.first"), F.col("__gap.second")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    before, after, inside = (F.lit(m) for m in marks)
    moved = F.col("form") != "plain"
    return cut.withColumns({
        "text": F.when(~moved, F.col("text"))
        .when(F.col("form") == "psm", F.concat(before, prefix, after, suffix, inside, middle))
        .otherwise(F.concat(after, suffix, before, prefix, inside, middle)),
        "n": F.col("__gap.n"), "prefix_chars": F.when(moved, first), "middle_chars": F.when(moved, second - first),
    }).drop("__gap")


def restored(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original of a text that :func:`fill_in_middle` rearranged into ``form``."""
    parts = F.split(text, "|".join(rf"\Q{m}\E" for m in marks), -1)
    return (F.when(form == "plain", text).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
