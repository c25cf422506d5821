"""Session-level helpers: where jobs may keep files, and fresh namespaces.

Jobs that store tables or checkpoints need a folder every executor can reach.
That folder is the cluster's ``spark.checkpoint.dir``.  Only when the setting
is absent and the session runs in local mode (tests, a laptop) does the library
make its own folder; on a cluster it refuses rather than write to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        d = spark.sparkContext.getCheckpointDir()
        if d:
            return d
    except Exception:
        pass
    d = spark.conf.get("spark.checkpoint.dir", None)
    return d or None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by jobs of this library."""
    d = _configured_checkpoint_dir(spark)
    if d:
        return d.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    d = tempfile.mkdtemp(prefix="starloom-")
    spark.sparkContext.setCheckpointDir(d)
    return _configured_checkpoint_dir(spark).rstrip("/")


def session_for_many_files(spark: SparkSession) -> SparkSession:
    """A session with the same settings and catalog that lists folders in a few tasks for each core.

    Spark's default is one task for each of up to ten thousand folders, which takes longer than reading small files.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)
    return own


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder, on whatever storage it lies; only for folders that the calling function has just written."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def run_together(spark: SparkSession, tasks: Sequence[Callable[[], object]], at_once: int = 4) -> list:
    """Run Spark jobs side by side, so that small ones need not wait for large ones; returns their results in order.

    All tasks run to their end.  If some fail, the first error is raised then.
    """
    with ThreadPoolExecutor(at_once) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(t)) for t in tasks]
    return [f.result() for f in started]


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a namespace (schema) if absent, optionally at an explicit location."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(name)}"
    if location:
        sql += f" LOCATION {quote_str(location)}"
    spark.sql(sql)
    return name


def fresh_namespace(spark: SparkSession, prefix: str) -> str:
    """A new namespace in the catalog's warehouse, where its tables outlive all checkpoints."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    create_namespace(spark, name)
    return name
