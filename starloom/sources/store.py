"""Catalog tables whose data lives in versioned folders on shared storage.

Replacing a table never touches the data readers are using.  Each write goes
to a new folder under ``root/<table>/``; only once the write has finished is
the catalog table pointed at it, with one metadata operation.  A job that
replaces several tables writes them all first and repoints them afterwards,
so a failure (a bad date, a lost executor that exhausts its retries, a
killed driver) leaves every table as it was, and a rerun simply writes new
folders.  Readers therefore never see a table with part of its rows.

Earlier versions stay on storage; this module never deletes anything, so
retention is left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Table property holding the row count of the current version.
ROW_COUNT_PROPERTY = "starloom.row_count"


class TableStore:
    """Tables of one namespace in the Spark catalog, backed by Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_namespace'")

    def qualified(self, name: str) -> str:
        """The catalog name of table ``name``, quoted."""
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        """Whether table or view ``name`` exists in the namespace."""
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        """Table or view ``name`` as a lazy DataFrame."""
        return self.spark.table(self.qualified(name))

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def write_version(self, name: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` to a new folder of table ``name``; return the folder and its row count.

        The count is observed while writing, so the data is read once.
        """
        folder = self._new_folder(name)
        seen = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(folder)
        return folder, int(seen.get["rows"])

    def point(self, name: str, folder: str, rows: int | None = None) -> None:
        """Make table ``name`` read ``folder``: create the table, or move its location.

        ``rows``, the row count observed while writing, is kept as a table
        property, so planning decisions can use it without a job.
        """
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        else:
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{folder}'")
        if rows is not None:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('{ROW_COUNT_PROPERTY}' = '{int(rows)}')")

    def recorded_rows(self, name: str) -> int | None:
        """The row count recorded when the current version of ``name`` was written, if any."""
        props = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        found = [r["value"] for r in props if r["key"] == ROW_COUNT_PROPERTY]
        return int(found[0]) if found and found[0].isdigit() else None

    def replace_all(self, frames: dict[str, DataFrame]) -> dict[str, int]:
        """Replace several tables: write every one, then repoint them in the given order.

        The writes are independent Spark jobs, submitted together so they
        share the cluster; the tables are repointed only after all of them
        have finished, and not at all if any failed.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
            futures = {name: pool.submit(self.write_version, name, df) for name, df in frames.items()}
            written = {name: future.result() for name, future in futures.items()}
        for name, (folder, rows) in written.items():
            self.point(name, folder, rows)
        return {name: rows for name, (_, rows) in written.items()}

    def replace(self, name: str, df: DataFrame) -> int:
        """Replace one table whole; return its row count."""
        return self.replace_all({name: df})[name]

    def replace_divided(self, df: DataFrame, by: str, tables: dict[str, tuple[str, T.StructType]]) -> None:
        """Replace several tables from one write of ``df``, which is divided by the values of column ``by``.

        ``tables`` gives for each value, as text, a table's name and columns.  A
        value that no row has leaves its table empty.
        """
        folder = self._new_folder("-".join(name for name, _ in tables.values()))
        df.write.mode("errorifexists").partitionBy(by).parquet(folder)
        for value, (name, schema) in tables.items():
            self.declare(name, schema)
            self.point(name, f"{folder}/{by}={value}")

    def replace_partitioned(self, name: str, df: DataFrame, by: str, kind: str) -> None:
        """Replace view ``name``, whose rows are stored in one folder per value of column ``by``, of type ``kind``.

        Rows without a value have a folder of their own.  Each version is a
        catalog table that never changes, and the view moves to the new one in
        one step.  Every task writes its own rows, a file per value, so ``df``
        should have the rows of a value in few tasks.
        """
        folder = self._new_folder(name)
        df.write.mode("errorifexists").partitionBy(by).parquet(folder)
        version = f"{name}_{folder.rsplit('/', 1)[-1].replace('-', '_')}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != by)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(version)} ({columns}, `{by}` {kind}) USING parquet PARTITIONED BY (`{by}`) LOCATION '{folder}'"
        )
        self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(version)}")
        self.publish_view(name, f"SELECT * FROM {self.qualified(version)}")

    def declare(self, name: str, schema: T.StructType) -> None:
        """Create table ``name`` empty with ``schema`` if it does not exist yet (metadata only)."""
        if not self.exists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns}) USING parquet "
                f"LOCATION '{self._new_folder(name)}' TBLPROPERTIES ('{ROW_COUNT_PROPERTY}' = '0')"
            )

    def publish_view(self, name: str, select_sql: str) -> None:
        """Create or replace catalog view ``name`` as ``select_sql``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {select_sql}")

    def drop_view(self, name: str) -> None:
        """Drop view ``name`` if it exists."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]], name_column: str = "table_name") -> DataFrame:
    """A small (name, row_count) frame from counts observed by a job."""
    schema = T.StructType(
        [T.StructField(name_column, T.StringType()), T.StructField("row_count", T.LongType())]
    )
    return spark.createDataFrame([(n, int(c)) for n, c in counts], schema)
