"""Exact Jaccard join of documents on word n-grams by T-occurrence search.

Two documents link when their n-gram sets overlap in ``percent`` per cent of their union. For a
document of n n-grams any partner shares at least T = ceil(percent * n / 100) of them, so it stands
in at least one of the n - T + 1 shortest inverted lists. Following DivideSkip, only those short
lists are merged; what they bring up is looked up in the long lists by binary search.

1. Documents with equal sets become one set, however many there are.
2. The n-grams meet by hash in one shuffle. Only those that two sets share go on: an n-gram of one
   set has an inverted list of length one and finds nothing. Sets left with no list to merge are
   done.
3. Sets with a short list in common form candidate groups, found as connected components. The
   search runs inside a group. Groups beyond ``block`` sets are searched block by block, then by
   pairs of blocks. There a set outside the group's largest component only meets a block that has
   one of its short lists, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.components import components
from pomona.llm.tables import discard, written
from pomona.llm.words import (distinct_within, find_words, hash_spans, lists, lower_case, mix,
                              text_slices, windows)

GRAMS_IN_TASK = 2_000_000  # n-grams that meet in one group of the shuffle
PILOTS = 16  # sets of a large group that every block sees, so that blocks connect early


def gram_sets(texts, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of each text, their number, and an identity of the whole set."""
    found = find_words(texts)
    hashes = hash_spans(lower_case(texts.data), found.starts, found.ends)
    grams, counts = distinct_within(*windows(hashes, found.counts, words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0xA5A5A5A5)))])
    borders = np.concatenate([[0], np.cumsum(counts)])
    sets = mix((sums[borders[1:]] - sums[borders[:-1]]) + counts.astype(np.uint64))
    return grams, counts, sets.view(np.int64)


def _measure(words: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                _, counts, sets = gram_sets(texts, words)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(texts.first, len(texts)),
                                       "n": pa.array(counts, pa.int64()),
                                       "set": pa.array(sets, mask=counts == 0)})
    return measure


PACKED = {"sets": np.int64, "sizes": np.int32, "counts": np.int32, "values": np.uint64}
PACKED_SCHEMA = "part int, " + ", ".join(f"{name} binary" for name in PACKED)
SHORT = 6  # bytes of an n-gram's hash that are dealt; the part it goes to tells it apart further


def _bytes(values: np.ndarray, short: bool) -> bytes:
    return values.view(np.uint8).reshape(-1, 8)[:, :SHORT].tobytes() if short else values.tobytes()


def _values(data: pa.Buffer, short: bool) -> np.ndarray:
    if not short:
        return np.frombuffer(data, np.uint64)
    values = np.zeros((data.size // SHORT, 8), np.uint8)
    values[:, :SHORT] = np.frombuffer(data, np.uint8).reshape(-1, SHORT)
    return values.view(np.uint64)[:, 0]


def _pack(part: np.ndarray, text: np.ndarray, values: np.ndarray, sets: np.ndarray, sizes: np.ndarray,
          short: bool = False) -> pa.RecordBatch:
    """A row per part with its values grouped by set; ``text`` is each value's place in ``sets``."""
    order = np.lexsort((text, part))
    part, text, values = part[order], text[order], values[order]
    parts, first = np.unique(part, return_index=True)
    rows = {name: [] for name in PACKED}
    for a, b in zip(first, np.append(first[1:], len(part))):
        here, counts = np.unique(text[a:b], return_counts=True)
        for name, value in (("sets", sets[here]), ("sizes", sizes[here]), ("counts", counts)):
            rows[name].append(value.astype(PACKED[name]).tobytes())
        rows["values"].append(_bytes(values[a:b], short))
    return pa.record_batch({"part": pa.array(parts, pa.int32())} | {k: pa.array(v, pa.binary()) for k, v in rows.items()})


def _unpack(batches: Iterator[pa.RecordBatch], short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sets, their sizes, each value's place among the sets, and the values, of all rows of a part."""
    held = {name: [] for name in PACKED}
    for batch in batches:
        for name, kind in PACKED.items():
            held[name] += [_values(v.as_buffer(), short) if name == "values" else np.frombuffer(v.as_buffer(), kind)
                           for v in batch.column(name)]
    sets, sizes, counts, values = (np.concatenate(held.pop(name)) for name in PACKED)
    sets, first, place = np.unique(sets, return_index=True, return_inverse=True)
    return sets, sizes[first], np.repeat(place, counts), values


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) * parts >> 32


def _deal(words: int, parts: int):
    """Cut the n-gram sets by n-gram hash: one row per part and slice of texts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                grams, counts, sets = gram_sets(texts, words)
                text = np.repeat(np.arange(len(counts)), counts)
                first = np.zeros(len(counts), bool)
                first[np.unique(sets, return_index=True)[1]] = True  # equal sets of the slice go once
                keep = first[text]
                yield _pack(_part(grams[keep], parts), text[keep], grams[keep], sets, counts, short=True)
    return deal


def _shared(parts: int):
    """Of the n-grams that meet, those that two or more sets hold, as ordered keys, dealt by set.

    A key has the length of the n-gram's inverted list in its top 16 bits, so that ascending keys
    run from short lists to long ones.
    """
    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, sizes, text, grams = _unpack(batches, short=True)
        order = np.lexsort((text, grams))
        grams, text = grams[order], text[order]
        once = np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))[:len(grams)]
        grams, text = grams[once], text[once]  # equal sets of several slices
        start = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        length = np.diff(np.append(start, len(grams)))
        each = np.repeat(length, length)
        keys = (np.minimum(each, 32767).astype(np.uint64) << np.uint64(48)) | (grams & np.uint64((1 << 48) - 1))
        keys, text = keys[each > 1], text[each > 1]
        yield _pack(_part(mix(sets.view(np.uint64)), parts)[text], text, keys, sets, sizes)
    return share


def _gather(percent: int):
    """Each set's shared n-grams, short lists first, and how many short lists have to be merged.

    The lists of n-grams that a set has alone are the shortest, and bring up nothing. A set with no
    other short list links with nothing.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, sizes, text, keys = _unpack(batches)
        keys = keys[np.lexsort((keys, text))].view(np.int64)
        counts = np.bincount(text, minlength=len(sets))
        sizes = sizes.astype(np.int64)
        short = np.minimum(sizes - -(-sizes * percent // 100) + 1 - (sizes - counts), counts)
        keep = short > 0
        keys, borders = keys[np.repeat(keep, counts)], np.concatenate([[0], np.cumsum(counts[keep])])
        rows = np.flatnonzero(keep)
        for a in range(0, len(rows), 10_000):
            own = rows[a:a + 10_000]
            yield pa.record_batch({
                "set": sets[own], "n": sizes[own], "short": pa.array(short[own], pa.int32()),
                "keys": lists(keys[borders[a]:borders[a + len(own)]], counts[own], pa.int64())})
    return gather


def find_links(sets: np.ndarray, sizes: np.ndarray, keys: list[np.ndarray], percent: int,
               labels: np.ndarray, asks: np.ndarray, sides: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all linked sets of a block whose labels differ, by T-occurrence search.

    ``keys`` are each set's shared n-grams, short lists first. Only pairs with a set that ``asks``
    are compared, and none whose sets are connected already or on the same side.
    """
    m = len(sets)
    order = np.lexsort((sets, sizes))
    sets, sizes, labels = sets[order], sizes[order].astype(np.int64), labels[order].copy()
    asks, sides = asks[order], sides[order]
    counts = np.array([len(keys[i]) for i in order])
    flat = np.concatenate([keys[i] for i in order]) if m else np.zeros(0, np.int64)
    text = np.repeat(np.arange(m), counts)
    rank = np.unique(flat, return_inverse=True)[1]
    by_list = np.lexsort((text, rank))
    postings, members = (rank * m + text)[by_list], text[by_list]
    starts = np.searchsorted(rank[by_list], np.arange(rank.max(initial=-1) + 2))
    place = np.empty(len(flat), np.int64)
    place[by_list] = np.arange(len(flat))
    borders = np.concatenate([[0], np.cumsum(counts)])
    needed = -(-sizes * percent // 100)
    short = np.clip(sizes - needed + 1 - (sizes - counts), 0, counts)
    lowest = np.searchsorted(sizes, needed)
    links = []
    for x in range(m):
        a, b = borders[x], borders[x] + short[x]
        if a == b:
            continue
        merged = np.concatenate([members[starts[r]:p] for r, p in zip(rank[a:b], place[a:b])])
        merged = merged[(merged >= lowest[x]) & (labels[merged] != labels[x]) & (sides[merged] != sides[x])]
        if not asks[x]:
            merged = merged[asks[merged]]
        if not len(merged):
            continue
        found, seen = np.unique(merged, return_counts=True)
        long = rank[b:borders[x + 1]] * m
        for y, count in sorted(zip(found.tolist(), seen.tolist()), key=lambda c: -c[1]):
            least = -(-(sizes[x] + sizes[y]) * percent // (100 + percent))
            if labels[y] == labels[x] or count + len(long) < least:
                continue
            probes = long + y
            at = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
            if count + np.count_nonzero(postings[at] == probes) >= least:
                links.append((int(sets[x]), int(sets[y])))
                labels[labels == labels[y]] = labels[x]
    return links


def _search(percent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(list(batches))
        flat = held.column("keys").combine_chunks()
        flat = flat if isinstance(flat, pa.Array) else flat.chunk(0)
        borders, values = flat.offsets.to_numpy(), flat.values.to_numpy()
        keys = [np.sort(values[a:b]) for a, b in zip(borders[:-1], borders[1:])]
        labels = np.unique(held.column("label").to_numpy(), return_inverse=True)[1]
        links = find_links(held.column("set").to_numpy(), held.column("n").to_numpy(), keys, percent,
                           labels, held.column("asks").to_numpy(zero_copy_only=False), held.column("side").to_numpy())
        yield pa.record_batch({"a": pa.array([x for x, _ in links], pa.int64()),
                               "b": pa.array([y for _, y in links], pa.int64())})
    return search


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80, block: int = 4096) -> DataFrame:
    """Connected components of the documents whose word n-gram sets are similar enough.

    ``docs`` needs doc_id and text; other columns are ignored. Words are lower-cased (A-Z) and
    split at white space; a text of fewer than ``words`` words is one n-gram. Returns doc_id,
    n_shingles and component_id, the smallest doc_id reachable over links. Null and wordless texts
    link with nothing. Every input row gives a row: repeated rows link with each other, and a
    component of null ids only has a null component_id.
    """
    measured = written(docs.select("doc_id", "text").mapInArrow(
        _measure(words), "doc_id long, n long, set long"), "gram-sets")
    parts = 1 + (measured.agg(F.sum("n")).first()[0] or 0) // GRAMS_IN_TASK
    sets = written(docs.select("text").mapInArrow(_deal(words, parts), PACKED_SCHEMA)
                   .groupBy("part").applyInArrow(_shared(parts), PACKED_SCHEMA)
                   .groupBy("part").applyInArrow(_gather(percent), "set long, n long, short int, keys array<long>"),
                   "shared-grams")

    probes = sets.select("set", F.explode(F.slice("keys", 1, F.col("short"))).alias("key"))
    first = written(probes.groupBy("key").agg(F.min("set").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "first-sets")
    groups = components(probes.join(first, "key").select(F.col("set").alias("a"), F.col("first").alias("b")))
    groups = groups.select(F.col("node").alias("set"), F.col("component").alias("group"))
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / block).alias("parts"))
    groups = written(groups.join(sizes, "group").withColumn(
        "part", F.pmod(F.xxhash64("set"), "parts")), "candidate-groups")
    search, schema = _search(percent), "a long, b long"
    grouped = sets.select("set", "n", "keys").join(groups, "set")
    pilot = (F.col("parts") > 1) & (F.pmod(F.xxhash64("set", F.lit(1)), F.col("parts") * (block // PILOTS)) == 0)
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    own = grouped.withColumns({"label": F.col("set"), "asks": F.lit(True), "side": F.col("set")})
    pilots = own.where(pilot).withColumn("to", everywhere).where("to != part").drop("part").withColumnRenamed("to", "part")
    links = written(own.unionByName(pilots).groupBy("group", "part").applyInArrow(search, schema), "similar")

    large = groups.where("parts > 1")
    if not large.isEmpty():
        found = components(links)
        label = F.coalesce("component", "set")
        large = large.join(found, large.set == found.node, "left").withColumn("label", label).drop("node", "component")
        main = (large.groupBy("group", "label").count().groupBy("group")
                .agg(F.max_by("label", F.struct("count", "label")).alias("main")))
        large = written(large.join(main, "group").withColumn("asks", F.col("label") != F.col("main")).drop("main"),
                        "large-groups")
        # Similar sets have a short list in common. Written first, so that Spark can split the join on a frequent one.
        lists_of = written(probes.join(large, "set").select("set", "key", "part", "asks"), "short-lists")
        blocks = written(lists_of.groupBy("key", F.col("part").alias("other")).agg(F.max("asks").alias("asked")), "list-blocks")
        meets = (lists_of.join(blocks, "key").where("part != other and (asks or asked)")
                 .select("set", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).distinct())
        met = sets.select("set", "n", "keys").join(large.withColumnRenamed("part", "side"), "set").join(meets, "set")
        links = links.unionByName(met.groupBy("group", "low", "high").applyInArrow(search, schema))

    found = components(links)
    discard(sets, first, groups)
    rows = (measured.join(found, measured.set == found.node, "left")
            .withColumn("component", F.coalesce("component", "set")))
    least = written(rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")),
                    "component-ids")
    return rows.join(least, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
