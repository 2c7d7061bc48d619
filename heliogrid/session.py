"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import hashlib
import io
import logging
import os
import sys
import zipfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Name of the folder, under the warehouse, that holds this package's tables.
DEFAULT_FOLDER = "heliogrid"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on.

    Grid ``time`` values are day labels at 00:00 UTC, so the session zone must
    be UTC for month and day arithmetic to be right. Adaptive execution lets
    Spark coalesce small shuffles and split skewed join partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ship_code(spark, "heliogrid")
    return spark


_SHIPPED: set[tuple[str, str]] = set()


def _package_zip(package_dir: str, name: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in sorted(os.walk(package_dir)):
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    arc = os.path.join(name, os.path.relpath(full, package_dir))
                    info = zipfile.ZipInfo(arc, date_time=(2000, 1, 1, 0, 0, 0))
                    with open(full, "rb") as src:
                        zf.writestr(info, src.read())
    return buf.getvalue()


def ship_code(spark: SparkSession, package: str) -> None:
    """Make a Python package importable in executor tasks, once per application.

    The package's sources are zipped into the warehouse (shared storage on a
    cluster), keyed by content, and added with ``addPyFile``; tasks running
    the package's pandas functions can then import it wherever they run.
    """
    sc = spark.sparkContext
    key = (sc.applicationId, package)
    if key in _SHIPPED:
        return
    module = sys.modules.get(package) or __import__(package)
    package_dir = os.path.dirname(module.__file__)
    data = _package_zip(package_dir, package)
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = workspace(spark) + f"/_code/{package}-{digest}.zip"
    jvm = sc._jvm
    try:
        hpath = jvm.org.apache.hadoop.fs.Path(target)
        fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            out = fs.create(hpath, True)
            try:
                out.write(bytearray(data))
            finally:
                out.close()
        sc.addPyFile(hpath.toString())
    except Exception as exc:  # the package may already be installed on the workers
        log.warning("could not ship %s to the executors (%s); tasks will import the installed copy", package, exc)
    _SHIPPED.add(key)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder used to cut lineage, setting it only when unset.

    The cluster names it in ``spark.checkpoint.dir``; when nothing is configured
    the folder goes under the warehouse, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, source: str | None = None, root: str | None = None) -> str:
    """Folder for the tables a job writes.

    An explicit ``root`` wins. Otherwise tables go under the session's
    warehouse, in a sub-folder keyed by the input location so that jobs over
    different inputs never share tables or stream checkpoints.
    """
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + DEFAULT_FOLDER
    if source is None:
        return base
    digest = hashlib.sha1(str(source).encode("utf-8")).hexdigest()[:12]
    return f"{base}/{digest}"


def build_session(master: str | None = None, app_name: str = "heliogrid") -> SparkSession:
    """Create or reuse a session with the package's settings, for command-line use."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())
