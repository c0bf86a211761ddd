"""Session helpers: recommended settings and a reliable checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that the jobs are written for. AQE coalesces small shuffles,
# splits skewed join partitions and re-plans joins from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the recommended runtime settings that are still unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The SparkContext checkpoint directory is set from it when unset, so
    ``DataFrame.checkpoint`` writes to shared storage. Raises when neither
    is configured: a machine-local fallback would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage"
        )
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(root, f"mercato-{name}-{uuid.uuid4().hex}")


def table_path_of(spark: SparkSession, base: str, name: str) -> str:
    """The place under the shared root for a table or model that jobs keep for the data in ``base``.

    It is the same in every run, so that a new build replaces the previous one
    and other jobs find it.
    """
    import hashlib

    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(root, "mercato-tables", hashlib.md5(base.rstrip("/").encode()).hexdigest()[:12], name)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Python UDFs refer to library functions by module name, so executors need
    the package. A zip of it is built in memory, written once per
    application to the shared checkpoint root and added with ``addPyFile``,
    so it also reaches executors where the package is not installed.
    """
    import io
    import zipfile

    import mercato

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(mercato.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = os.path.join(scratch_path(spark, "pyfiles"), "mercato.zip")
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
