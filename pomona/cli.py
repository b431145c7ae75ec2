"""Run one job over a store and write its result, e.g. from ``spark-submit``.

    spark-submit --py-files pomona.zip -m pomona knn_classify \\
        --root s3a://bucket/store --out s3a://bucket/results/knn_classify

The session comes from the cluster (``SparkSession.builder.getOrCreate``), with Spark's web
UI off (batch runs keep their event logs instead); the recommended settings of
:mod:`pomona.session` are applied where the session leaves them unset.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from pomona.plans import (batch, catalog, classifier, featurize, features, folders, identify, images,
                          reduction, service, uploads)
from pomona.session import RECOMMENDED_CONF

PLAN_MODULES = (catalog, features, identify, images, reduction, featurize, classifier, service,
                uploads, batch, folders)


def jobs() -> dict:
    """Every job of :mod:`pomona.plans`: public functions returning a DataFrame that take
    ``(spark, root)`` first, the root of a store, or ``(spark, folder)``, a tree of files."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if (list(sig.parameters)[:2] in (["spark", "root"], ["spark", "folder"])
                    and sig.return_annotation in (DataFrame, "DataFrame")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="pomona", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--root", required=True, help="folder holding the store's tables, or the files of a folder job")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"pomona {args.job}")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.isModifiable(key) and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    result: DataFrame = available[args.job](spark, args.root)
    result.write.mode("overwrite").format(args.format).save(args.out)
