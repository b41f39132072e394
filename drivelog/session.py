"""Session settings and shared output locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; apply them when building a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str = "local[*]", app: str = "drivelog", **conf: str) -> SparkSession:
    """A session with the recommended settings (and ``conf`` overrides)."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, each application gets a fresh folder; on a
    cluster an unset value is an error, since a machine-local folder would not be shared.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        # The setting itself can't change while Spark runs.
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="drivelog-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd"))
    return _LOCAL_ROOTS[app]


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/drivelog-output/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes the ``drivelog`` package importable in executor Python workers (once per app).

    Jobs that run Python in tasks pickle functions of this package by reference. The package is
    zipped in a temporary folder of the driver, and ``addPyFile`` sends it to every executor, so
    no shared file system is involved.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="drivelog-py-"), "drivelog.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join("drivelog", os.path.relpath(full, pkg)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
