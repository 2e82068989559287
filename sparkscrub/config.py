"""Session-level settings shared by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Folders handed out by ``fresh_dir`` in this process.
CREATED: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage files write below this folder, so the data
    survives the loss of any executor.  The setting is read from the session,
    falling back to a folder set with ``SparkContext.setCheckpointDir``, and
    then to one below ``spark.sql.warehouse.dir``, which is shared as well.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/intermediate-tables"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, named after ``label``."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    CREATED.append(path)
    return path


def remove_intermediate(spark: SparkSession, since: int = 0, keep: Collection[str] = ()) -> int:
    """Delete the intermediate tables that this process wrote, once nothing reads them any more.

    A job passes ``since``, the length of ``CREATED`` when it began, to delete
    only its own tables, and in ``keep`` the labels of those still needed.
    Returns how many folders there were.  Other folders are left alone.
    """
    removed = 0
    for path in CREATED[since:]:
        if path.rsplit("/", 1)[1].rsplit("-", 1)[0] not in keep:
            CREATED.remove(path)
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            removed += fs.delete(target, True)
    return removed


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as parquet below the shared folder and read it back.

    Used where one intermediate table feeds several branches: the branches
    then scan the written table instead of recomputing its lineage, and a
    lost executor costs a re-read, not a re-run.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
