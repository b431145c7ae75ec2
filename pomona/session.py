"""Session helpers: a tuned local session for tests and tools, and shared-folder lookup."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every pomona job expects: AQE for runtime re-planning and skew splitting,
# UTC as the session zone so dates and hours are UTC calendar units, Arrow batches of
# at most 512 rows, since image rows are wide (a batch of 512 one-megabyte photos is
# already half a gigabyte in a Python worker), and the RocksDB state store, since the
# catalog stream keeps one state entry per object key.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "pomona",
                  extra: dict | None = None) -> SparkSession:
    """A local-mode session with pomona's recommended settings (tests, laptops)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session hands at most 512 rows at a time to Python from now on (fewer if it is set so).

    Spark's default of 10,000 wide rows, such as pictures or network features, takes hundreds of
    megabytes in each Python worker. The setting counts when a query runs, so it stays.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= int(RECOMMENDED_CONF[key]):
        conf.set(key, RECOMMENDED_CONF[key])
    return df


def _checkpoint_setting(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return (spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir())


def checkpoint_folder(spark: SparkSession) -> str:
    """Where lineage cuts go: ``spark.checkpoint.dir`` when the session names one, else a
    ``_checkpoints`` folder under the SQL warehouse location. On a cluster either must be
    storage that every machine shares. Spark's default warehouse is not, so a warehouse in a local
    folder is an error there."""
    path = _checkpoint_setting(spark)
    if path:
        return path.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and re.match(r"(file:)?/", warehouse):
        raise ValueError("set spark.checkpoint.dir to storage that all machines of the cluster share")
    return warehouse + "/_checkpoints"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder for lineage cuts and intermediate tables (see
    :func:`checkpoint_folder`); Spark's checkpoint folder is set to it if it is not yet."""
    path = checkpoint_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder, its lineage cut there, so
    later passes, and tasks rerun after an executor is lost, read it back instead of
    recomputing it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set (tests).

    ``spark.checkpoint.dir`` is fixed when the session starts, so the fallback is applied
    through ``SparkContext.setCheckpointDir``.
    """
    if not _checkpoint_setting(spark):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def tables_dir(spark: SparkSession) -> str:
    """Folder for tables that jobs write: ``pomona.tables.dir`` or the SQL warehouse."""
    path = spark.conf.get("pomona.tables.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/pomona-{name}-{uuid.uuid4().hex}"


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_path` named and this run filled."""
    if not path.startswith(f"{shared_dir(spark)}/pomona-"):
        raise ValueError(f"not a scratch folder: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
