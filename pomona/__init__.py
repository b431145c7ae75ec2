"""pomona: Spark-native analytics for large image collections and their feature vectors.

The package is a set of DataFrame -> DataFrame operators (``pomona.operators``), column
expressions (``pomona.functions``), readers and writers (``pomona.sources``), ready-made
batch jobs over a store's tables (``pomona.plans``) and continuous jobs
(``pomona.streaming``). Everything composes with ``DataFrame.transform`` and runs on any
Spark cluster; paths are Hadoop-compatible URIs passed in by the caller.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let Spark's serializer send pomona's code with each task, so executors need not have
    the package installed; an installed copy works the same way."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
