"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC event time, adaptive execution for skewed
# shuffles, Arrow for the few Python stages.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "eddyline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's base settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None (for example over Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:  # a Connect session has no SparkContext
        return None


def _checkpoint_setting(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not value and sc is not None:
        value = sc.getConf().get("spark.checkpoint.dir", None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, or the warehouse folder where it names none."""
    return _checkpoint_setting(spark) or spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when unset."""
    root = _checkpoint_setting(spark)
    if root is None:
        root = fallback
        spark.conf.set("spark.checkpoint.dir", root)
    sc = _context(spark)
    if sc is not None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run."""
    return f"{checkpoint_root(spark)}/eddyline/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """``df`` written as a table below the shared folder, and read from there.

    ``by`` names a text column whose values each get a folder of their own.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.partitionBy(*[by] if by else []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Executors run the few Python stages (pandas functions) and must import
    ``eddyline``; when the package is not installed on them, a zip of it is
    added with ``addPyFile``, which Spark distributes to every executor.
    """
    sc = _context(spark)
    if sc is None:  # remote sessions ship code through the server's own setup
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil
    import tempfile

    # Only this process reads the zip from here; Spark sends it to the executors.
    target = tempfile.mkdtemp(prefix="eddyline-lib-")
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(target, "eddyline"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="eddyline")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
