"""Locating and reading the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.schemas import AD_LOG_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """A data folder holds one Parquet dataset per table, named ``<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """One table of a data folder, optionally with a declared schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan the typed bid log with its fixed 85-column schema."""
    return spark.read.schema(AD_LOG_SCHEMA).parquet(path)


def read_lines(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """Read text lines with their stored position as ``(line, pos)``.

    Parquet datasets with a ``line`` column keep their row order through the
    file's row index; plain text files use the byte offset of the split and
    the row's rank within it.  ``pos`` orders lines as stored.
    """
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
        pos = F.struct(F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("row"))
        return df.select(F.col(line_col).alias("line"), pos.alias("pos"))
    df = spark.read.text(path)
    pos = F.struct(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("row"))
    return df.select(F.col("value").alias("line"), pos.alias("pos"))


def read_geocode_responses(spark: SparkSession, path: str) -> DataFrame:
    """Geocoder answers stored as JSON text, one answer per line, as ``(body, status,
    areas, pois)``: parsed in stages so that malformed lines and non-object list
    items are skipped rather than failing the job."""
    from adpulse.functions.json import parse_response
    lines = spark.read.text(path).select(F.col("value").alias("body"))
    r = lines.select("body", parse_response("body").alias("r"))
    return r.select("body", F.col("r.ok_status").alias("ok_status"), F.col("r.areas").alias("areas"),
                    F.col("r.pois").alias("pois"))
