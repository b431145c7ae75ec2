"""A stored index for nearest-neighbour search that follows a changing collection.

References are kept by cell (see :mod:`pomona.operators.cells`), so a search doesn't fit cells first. New
references go to the cell nearest them. Only cells that have become too full or lost references are
dissolved: their remaining rows are fitted into new cells and written again.

Every update adds one version with the rows that it wrote and the cells that are left. A row counts while
its cell exists, so nothing is changed in place: searches that run meanwhile keep their version, and an
update that stops halfway leaves none.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators.cells import Cells, build_cells, default_cells, measured, place
from pomona.session import cut
from pomona.sources.versions import newest_published, publish

ROWS = "path string, label string, vec array<double>, cell int"
CELLS = "cell int, centre array<double>, radius double, full long, since long"
KEPT_VERSIONS = 50  # after so many, all rows are written again, so that a search reads few files


def _cells(spark: SparkSession, version: str | None) -> list:
    return [] if version is None else spark.read.schema(CELLS).parquet(f"{version}/cells").orderBy("cell").collect()


def _loaded(spark: SparkSession, folder: str, version: str | None, held: list) -> Cells | None:
    if not held:
        return None
    numbers = range(held[0].since, int(version.rsplit("/", 1)[1]) + 1)
    rows = spark.read.schema(ROWS).parquet(*[f"{folder}/{n:019d}/rows" for n in numbers])
    alive = F.broadcast(spark.createDataFrame([(r.cell,) for r in held], "cell int"))  # at most MAX_CELLS
    return Cells(rows.join(alive, "cell", "left_semi"), np.array([r.centre for r in held]),
                 np.array([r.radius for r in held]), np.array([r.cell for r in held]))


def load_index(spark: SparkSession, folder: str) -> Cells | None:
    """The index in ``folder`` for the searches of :mod:`pomona.operators.cells`; None if it holds nothing."""
    version = newest_published(spark, folder)
    return _loaded(spark, folder, version, _cells(spark, version))


def update_index(refs: DataFrame, folder: str, full: int = 4096) -> Cells | None:
    """Bring the index in ``folder`` in line with ``refs`` (distinct ``path, label, vec``), and return it.

    A cell is full with ``full`` rows, or four times its fair share of a larger collection. One that was
    fitted with more, since its rows are hardly apart, is full again when they have doubled.
    """
    spark, row = refs.sparkSession, ["path", "label", "vec"]
    newest = newest_published(spark, folder)
    held = _cells(spark, newest)
    old, number = _loaded(spark, folder, newest, held), int(newest.rsplit("/", 1)[1]) + 1 if newest else 0
    total, refs = refs.count(), refs.select(*row)
    full = max(full, 4 * total // default_cells(total))
    kept, since, cells = [], number, []
    if old:
        lost = {r.cell for r in old.refs.join(refs, row, "left_anti").select("cell").distinct().collect()}
        added = cut(place(old, refs.join(old.refs, row, "left_anti")))
        reach = {r.cell: r.radius for r in measured(added, old).itertuples()}
        sizes = {r.cell: r["count"] for r in old.refs.unionByName(added).groupBy("cell").count().collect()}
        kept = [r for r in held if r.cell not in lost and sizes[r.cell] <= r.full]
        if len(kept) == len(held) and not reach:
            return old
        staying = F.broadcast(spark.createDataFrame([(r.cell,) for r in kept], "cell int"))
        cells = [(r.cell, r.centre, max(r.radius, reach.get(r.cell, 0.0)), r.full) for r in kept]
        if number - held[0].since < KEPT_VERSIONS:
            since, unchanged = held[0].since, added.join(staying, "cell", "left_semi")
        else:
            unchanged = old.refs.unionByName(added).join(staying, "cell", "left_semi")
        loose = old.refs.unionByName(added).join(staying, "cell", "left_anti").join(refs, row, "left_semi").select(*row)
    else:
        unchanged, loose = spark.createDataFrame([], ROWS), refs
    loose = cut(loose)
    new = build_cells(loose, -(-loose.count() * default_cells(total) // max(total, 1)) or 1)
    rows = unchanged.select(*row, "cell")
    if new:
        first = max((r.cell for r in held), default=-1) + 1
        sizes = {r.cell: r["count"] for r in new.refs.groupBy("cell").count().collect()}
        cells += [(first + int(c), centre.tolist(), float(radius), max(full, 2 * sizes[c]))
                  for c, centre, radius in zip(new.ids, new.centres, new.radius)]
        rows = rows.unionByName(new.refs.withColumn("cell", F.col("cell") + first))
    version = f"{folder}/{number:019d}"
    rows.write.mode("overwrite").parquet(f"{version}/rows")
    spark.createDataFrame([(*cell, since) for cell in cells], CELLS).coalesce(1).write.mode("overwrite").parquet(f"{version}/cells")
    publish(spark, version)
    return load_index(spark, folder)
