"""Readers for the raw CRM and ERP extracts.

An extract is read by its declared column names: columns bind by name, extra
columns are ignored, and a missing column fails the read before anything is
written.  Parquet extracts keep their types; CSV extracts are read as text
(never with schema inference) and cast after the null-token rule, so 'NA' in a
numeric column reads as NULL rather than failing the cast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.tokens import NULL_TOKENS, is_null_token, null_tokens
from starloom.schemas import EXTRACT_COLUMNS


class MissingColumnError(ValueError):
    """An extract lacks a declared column."""


# File names the CRM and ERP systems give their CSV extracts.
SYSTEM_FILE_NAMES = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_cust_az12": "CUST_AZ12.csv",
    "erp_loc_a101": "LOC_A101.csv",
    "erp_px_cat_g1v2": "PX_CAT_G1V2.csv",
}


@dataclass(frozen=True)
class ExtractSource:
    """Where the extracts of one delivery live.

    ``root`` is a folder (any Hadoop file system) holding one file or folder
    per extract.  By default each is named after the extract
    (``crm_cust_info.parquet`` or ``crm_cust_info.csv``); ``file_names`` maps
    extract names to other file names, such as ``SYSTEM_FILE_NAMES``.
    """

    root: str
    format: str = "parquet"
    file_names: tuple[tuple[str, str], ...] = ()

    @classmethod
    def system_delivery(cls, root: str) -> "ExtractSource":
        """CSV extracts under the names the source systems give them (``cust_info.csv``, ...)."""
        return cls(root, "csv", tuple(SYSTEM_FILE_NAMES.items()))

    def path(self, name: str) -> str:
        named = dict(self.file_names)
        file_name = named.get(name, f"{name}.{self.format}")
        return f"{self.root.rstrip('/')}/{file_name}"

    def stream_path(self, name: str) -> str:
        """A glob naming the extract, whether it is one file or a folder of files.

        A streaming file source needs a folder or a pattern, not a file path.
        """
        path = self.path(name)
        return f"{path[:-1]}[{path[-1]}]"


def as_source(source: ExtractSource | str) -> ExtractSource:
    return source if isinstance(source, ExtractSource) else ExtractSource(str(source))


def _raw(spark: SparkSession, source: ExtractSource, name: str) -> DataFrame:
    path = source.path(name)
    if source.format == "parquet":
        return spark.read.parquet(path)
    if source.format == "csv":
        return spark.read.csv(path, header=True, inferSchema=False, enforceSchema=False, escape='"', multiLine=False)
    raise ValueError(f"unsupported extract format: {source.format}")


def bind_extract(raw: DataFrame, name: str, as_text: bool) -> DataFrame:
    """Select the declared columns of extract ``name`` by name, null tokens NULL, cast to declared types."""
    present = set(raw.columns)
    missing = [c for c, _ in EXTRACT_COLUMNS[name] if c not in present]
    if missing:
        raise MissingColumnError(f"extract {name} lacks declared column(s): {', '.join(missing)}")
    cols = []
    for col_name, dtype in EXTRACT_COLUMNS[name]:
        c = F.col(col_name)
        if as_text:
            c = null_tokens(c)
        elif isinstance(dtype, T.StringType):
            c = null_tokens(c.cast("string"))
        cols.append(c.cast(dtype).alias(col_name))
    return raw.select(cols)


def read_extract(spark: SparkSession, source: ExtractSource | str, name: str) -> DataFrame:
    """One extract with its declared columns and types, null tokens already NULL."""
    src = as_source(source)
    return bind_extract(_raw(spark, src, name), name, as_text=src.format == "csv")


def read_extracts(
    spark: SparkSession, source: ExtractSource | str, names: list[str]
) -> dict[str, DataFrame]:
    """Resolve every named extract before returning any of them.

    Resolving lists the files and checks the columns, so a missing file or
    column raises here, before a caller writes a single table.
    """
    return {name: read_extract(spark, source, name) for name in names}


def token_null_counts(spark: SparkSession, source: ExtractSource | str, name: str) -> DataFrame:
    """One row: the extract's name, its row count and how many text cells were null tokens."""
    src = as_source(source)
    raw = _raw(spark, src, name)
    bind_extract(raw, name, as_text=src.format == "csv")  # same column check as a load
    text_cols = [
        c for c, dtype in EXTRACT_COLUMNS[name] if src.format == "csv" or isinstance(dtype, T.StringType)
    ]
    hits = [F.when(is_null_token(F.col(c).cast("string"), NULL_TOKENS), 1).otherwise(0) for c in text_cols]
    per_row = hits[0]
    for h in hits[1:]:
        per_row = per_row + h
    return raw.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(per_row).cast("long"), F.lit(0).cast("long")).alias("token_nulls"),
    )
