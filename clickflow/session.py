"""Session settings and shared storage locations.

Jobs that store tables or stream state need a folder every executor can
reach. They take it from ``spark.checkpoint.dir`` (the cluster's shared
checkpoint folder). Only a local-mode session without that setting gets a
fresh temporary folder, so tests and laptops work out of the box.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: UTC time keys, AQE to coalesce small
# shuffles and split skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "clickflow", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (dots as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir``; a local-mode session without it gets a
    new temporary folder, set as its checkpoint folder. On a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickflow-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the checkpoint folder for one run's table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by local-mode Python workers.

    Jobs that run Python on executors (grouped-state functions) call this
    with no argument to ship ``clickflow`` itself. In local mode the package
    is zipped once per Spark context and added with ``addPyFile``. On a
    cluster nothing is done: submit the package with ``--py-files`` or
    install it on every node.
    """
    import os
    import zipfile

    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    shipped = getattr(sc, "_clickflow_shipped", set())
    if package_dir in shipped:
        return
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="clickflow-pyfiles-"), os.path.basename(package_dir) + ".zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    shipped.add(package_dir)
    sc._clickflow_shipped = shipped
