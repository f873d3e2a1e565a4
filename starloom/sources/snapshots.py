"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.session import fresh_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back.

    This cuts the lineage with files that every executor can read, so a lost
    executor costs a re-read and never a recomputation of earlier stages.
    """
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    out = df.sparkSession.read.schema(df.schema).parquet(folder)
    out._written_folder = folder
    return out


def discard(*tables: DataFrame) -> None:
    """Delete the files of frames that ``written`` returned, once all that was derived from them is written too."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table._written_folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
