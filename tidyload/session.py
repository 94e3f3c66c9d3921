"""Where jobs keep intermediate and output folders.

Jobs that need a folder of their own (CSV targets of a built-in job, stream
checkpoints, lineage cuts) put it under the cluster's shared checkpoint folder,
the one named by ``spark.checkpoint.dir``. A machine-local temporary folder is
never used, because executors on other hosts could not see it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session: ``spark.checkpoint.dir`` or the context's checkpoint dir."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder is configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/tidyload/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table under the shared root, so that later steps read it instead of computing it again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_database(spark: SparkSession, name: str = "tidyload_work") -> str:
    """A catalog database whose tables live under the shared root; created when missing.

    The location is unique to the application, so a session-scoped catalog never
    meets table folders left by an earlier application; a persistent catalog
    keeps the location it first recorded.
    """
    app = spark.sparkContext.applicationId
    location = f"{shared_root(spark)}/tidyload/warehouse/{app}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Set the context's checkpoint folder to ``fallback`` only when the session has none."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fallback)
