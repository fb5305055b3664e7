"""Intermediate results stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted when the application exits."""
    folder = f"{_shared_root(spark)}/tillhouse-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the `with` block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, parent: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch folder, or to a new subfolder of `parent`, and read it back.

    This truncates the lineage and gives the optimizer size statistics.
    """
    folder = (
        f"{parent}/{uuid.uuid4().hex}"
        if parent
        else create_scratch_folder(df.sparkSession, "rows")
    )
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
