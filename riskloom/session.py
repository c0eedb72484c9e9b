"""Session helpers: a configured local session and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "riskloom", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job relies on.

    Times are UTC, adaptive execution is on, and the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every stored and parsed time is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  A local session without it gets a
    fresh folder.  On a cluster that would scatter files over the machines, so there
    the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="riskloom-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once to a new folder under the shared root and read it back.

    This cuts the lineage with a single computation (a checkpoint would run the
    plan twice) and survives the loss of executors.  The folder is removed when the
    application ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    remove_at_end(spark, path)
    return spark.read.parquet(path)


def remove_at_end(spark: SparkSession, path: str) -> None:
    """Have the folder ``path``, which this application has made, removed when the application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(folder)


def lasting_folder(spark: SparkSession, tables: str, name: str) -> str:
    """The folder under the shared root where jobs over the folder ``tables`` keep ``name`` from run to run."""
    owner = hashlib.sha1(tables.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark).rstrip('/')}/lasting-{owner}/{name}"


def read_stored(spark: SparkSession, path: str, schema, file_format: str = "parquet"):
    """The table at ``path``, or no rows if nothing has been stored there yet."""
    try:
        return spark.read.schema(schema).format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
