"""Session settings and shared storage locations.

Every job pins the session time zone to UTC, because day partitions (``ds``)
and commit hours are defined in UTC. Jobs that must write intermediate tables
or streaming checkpoints put them under the shared folder the cluster names in
``spark.checkpoint.dir``; only when that setting is missing (a local session,
a test) is a private folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on; returns the same session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables.

    Read from the running context or from ``spark.checkpoint.dir``. When neither
    is set, a single-machine session gets a private folder; on a cluster this is
    an error, as executors could not read each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


_OWN_FOLDERS: set[str] = set()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared folder."""
    folder = f"{shared_dir(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"
    _OWN_FOLDERS.add(folder)
    return folder


def delete_own_files(spark: SparkSession, files: DataFrame) -> int:
    """Delete the files that column ``path`` names and that lie in folders this process made; returns their number.

    Any other file is an error, before a single one is deleted.
    """
    own = [re.sub(r"^file:/+", "/", folder) + "/" for folder in _OWN_FOLDERS]
    path = F.regexp_replace("path", "^file:/+", "/")
    inside = reduce(or_, (path.startswith(folder) for folder in own), F.lit(False)) & ~path.contains("/../")
    foreign = files.where(~inside).first()
    if foreign:
        raise PermissionError(f"not made by this run: {foreign['path']}")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    deleted = 0
    for row in files.select("path").toLocalIterator():
        target = hadoop.Path(row["path"])
        deleted += target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, False)
    return deleted


def ship_with_tasks(module_name: str) -> None:
    """Send a module's Python functions to executors by value.

    Functions that run inside tasks (pandas group functions, state functions,
    data source readers) are pickled by reference by default, which needs the
    package installed on every executor. Registering their module by value
    makes jobs runnable when the package is only on the driver's path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
